"""Test that streaming results match batch results after a restart and micro-batch replay."""

from collections.abc import Callable
from datetime import timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.brute_force import archive_rows, income_band, read_clean, rmse
from tests.comparing import assert_matches_sql, assert_same_rows, records, run_sql
from tests.made_up import make_edge_case_archives
from tractwise.districts import INCOME, FEATURE_COLUMNS, VALUE
from tractwise.plans import valuation_sql
from tractwise.plans.dataset import Dataset
from tractwise.plans.valuation import fit_valuation_model
from tractwise.session import session_settings
from tractwise.sources.batch_tables import BatchTables
from tractwise.sources.storage import Folder
from tractwise.streaming import accuracy, archives, drift, scoring
from tractwise.streaming.feeds import Pace

pytestmark = pytest.mark.usefixtures("few_state_partitions")

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


@pytest.fixture
def few_state_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture(scope="module")
def model(spark, odd_dir, tmp_path_factory) -> str:
    fitted_model = fit_valuation_model(Dataset.read(spark, odd_dir))
    return Folder(spark, str(tmp_path_factory.mktemp("saved"))).save(
        "model", fitted_model
    )


class OutOfOrderFeeds:
    """Source directories that receive the edge-case feeds in three randomly shuffled chunks."""

    def __init__(self, data_dir: str, root: Path) -> None:
        self.data_dir = data_dir
        self.requests = str(root / "requests")
        self.reports = str(root / "reports")

    def deliver(self, chunk_index: int) -> None:
        for name, source_dir in (
            ("new_districts", self.requests),
            ("reported_values", self.reports),
        ):
            table = pq.read_table(f"{self.data_dir}/{name}.parquet")
            row_indices = np.random.default_rng(0).permutation(len(table))[
                chunk_index::3
            ]
            Path(source_dir).mkdir(exist_ok=True)
            pq.write_table(
                table.take(row_indices), f"{source_dir}/{chunk_index}.parquet"
            )


@pytest.fixture
def feeds(odd_dir, tmp_path) -> OutOfOrderFeeds:
    return OutOfOrderFeeds(odd_dir, tmp_path)


def run_with_crash(
    start_query: Callable, write_chunk: Callable[[int], None], folder: Folder
) -> None:
    """Run two batches, delete the second's checkpoint commit, and restart with more input."""
    write_chunk(0)
    write_chunk(1)
    start_query().awaitTermination()
    commits_dir = Path(folder.path("checkpoint/commits"))
    (commits_dir / "1").unlink()
    (commits_dir / ".1.crc").unlink()
    write_chunk(2)
    restarted_query = start_query()
    restarted_query.awaitTermination()
    assert [progress.batchId for progress in restarted_query.recentProgress] == [1, 2]


def test_archives_are_loaded_exactly_once(spark, odd_dir, tmp_path, folder):
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()
    (source_dir / "99.tgz").touch()

    def write_chunk(chunk_index: int) -> None:
        for index, content in list(enumerate(make_edge_case_archives()))[
            chunk_index::3
        ]:
            (source_dir / f"{5 - index}.tgz").write_bytes(content or b"?")

    def start_query():
        return archives.start_archive_ingest(
            spark, str(source_dir), folder.root, Pace(4)
        )

    run_with_crash(start_query, write_chunk, folder)
    result = archives.read_ingested(spark, folder.root)
    assert_same_rows(records(result.rows), archive_rows(odd_dir))
    assert result.quarantine.where("line IS NULL").count() == 7


def test_each_request_is_scored_once(spark, odd_dir, model, feeds, folder):
    def start_query():
        return scoring.start_scoring(
            spark, feeds.requests, model, folder.root, ONE_FILE_PER_BATCH
        )

    run_with_crash(start_query, feeds.deliver, folder)
    scores_df = scoring.read_scores(spark, folder.root)
    assert_matches_sql(scores_df, valuation_sql.SCORED_REQUESTS, odd_dir)


def test_deduplication_state_uses_rocksdb_without_eviction(spark, model, feeds, folder):
    feeds.deliver(0)
    query = scoring.start_scoring(spark, feeds.requests, model, folder.root)
    query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert state.numRowsTotal == pd.read_parquet(feeds.requests).request_id.nunique()
    assert "rocksdbPutCount" in state.customMetrics


def test_late_request_does_not_overwrite_newer_valuation(
    spark, odd_dir, model, feeds, folder
):
    def start_query():
        return scoring.start_current_valuations(
            spark, feeds.requests, model, folder.root, ONE_FILE_PER_BATCH
        )

    run_with_crash(start_query, feeds.deliver, folder)
    valuations_df = scoring.read_current_valuations(spark, folder.root)
    assert_matches_sql(valuations_df, valuation_sql.LATEST_VALUATIONS, odd_dir)


def test_input_profile_counts_each_request_once(spark, odd_dir, feeds, folder):
    def start_query():
        return drift.start_input_profile(
            spark, feeds.requests, folder.root, ONE_FILE_PER_BATCH
        )

    run_with_crash(start_query, feeds.deliver, folder)
    inputs = read_clean(odd_dir, "new_districts").drop_duplicates("request_id")[
        list(FEATURE_COLUMNS)
    ]
    expected = [
        (name, x.count(), x.isna().sum(), x.mean(), x.std(), x.min(), x.max())
        for name, x in inputs.items()
    ]
    assert_same_rows(records(drift.read_input_profile(spark, folder.root)), expected)
    assert BatchTables(folder.child("profile")).batches() == [0, 1, 2]


@pytest.mark.parametrize("files", [0, 1])
def test_empty_feed_profile_includes_all_features(spark, odd_dir, feeds, folder, files):
    Path(feeds.requests).mkdir()
    if files:
        empty_table = pq.read_schema(f"{odd_dir}/new_districts.parquet").empty_table()
        pq.write_table(empty_table, f"{feeds.requests}/0.parquet")
    drift.start_input_profile(spark, feeds.requests, folder.root).awaitTermination()
    expected = [(name, 0, 0, None, None, None, None) for name in FEATURE_COLUMNS]
    assert_same_rows(records(drift.read_input_profile(spark, folder.root)), expected)


def test_band_audit_aggregates_late_requests_by_event_date(
    spark, odd_dir, feeds, folder
):
    def start_query():
        return drift.start_band_audit(
            spark, feeds.requests, odd_dir, folder.root, ONE_FILE_PER_BATCH
        )

    run_with_crash(start_query, feeds.deliver, folder)
    baseline = (
        read_clean(odd_dir, "districts")[INCOME]
        .map(income_band)
        .value_counts(normalize=True)
    )
    requests = read_clean(odd_dir, "new_districts").drop_duplicates("request_id")
    expected = []
    for day, daily_requests in requests.groupby(requests.requested_at.dt.date):
        for band, n in daily_requests[INCOME].map(income_band).value_counts().items():
            share = n / len(daily_requests)
            expected.append(
                (
                    day,
                    band,
                    n,
                    share,
                    baseline[band],
                    100 * share / baseline[band] - 100,
                )
            )
    assert_same_rows(records(drift.read_band_audit(spark, folder.root)), expected)


def test_joined_pairs_are_counted_once_regardless_of_arrival_order(
    spark, odd_dir, model, feeds, folder
):
    def start_query():
        inputs = feeds.requests, feeds.reports, model
        return accuracy.start_error_tracking(
            spark, *inputs, folder.root, ONE_FILE_PER_BATCH
        )

    run_with_crash(start_query, feeds.deliver, folder)
    scored = run_sql(valuation_sql.SCORED_REQUESTS, odd_dir).to_pandas().dropna()
    pairs = pd.merge(
        scored, read_clean(odd_dir, "reported_values").drop_duplicates().dropna()
    )
    pairs = pairs[
        (pairs.reported_at - pairs.requested_at).between(
            timedelta(0), timedelta(days=7)
        )
    ]
    expected = [
        (
            day,
            len(p),
            p[VALUE].mean(),
            p.prediction.mean(),
            rmse(p[VALUE], p.prediction),
        )
        for day, p in pairs.groupby(pairs.requested_at.dt.tz_convert("UTC").dt.date)
    ]
    assert_same_rows(records(accuracy.read_daily_errors(spark, folder.root)), expected)


def test_rows_read_per_batch_do_not_grow_with_history(
    spark, model, feeds, folder, monkeypatch
):
    feeds.deliver(0)
    row_counts = []
    original_sum_new_pairs = accuracy._sum_new_pairs

    def spy_sum_new_pairs(entries_df):
        row_counts.append(entries_df.count())
        return original_sum_new_pairs(entries_df)

    monkeypatch.setattr(accuracy, "_sum_new_pairs", spy_sum_new_pairs)
    for copy_ids in ([], range(1, 10), [10]):
        for path in (feeds.requests, feeds.reports):
            for copy_id in copy_ids:
                table = pq.read_table(f"{path}/0.parquet")
                for name in {"row_id", "request_id", "report_id"} & set(
                    table.column_names
                ):
                    offset_ids = pc.add(table[name], copy_id * 10**6)
                    table = table.drop_columns(name).append_column(name, offset_ids)
                pq.write_table(table, f"{path}/{copy_id}.parquet")
        inputs = feeds.requests, feeds.reports, model
        accuracy.start_error_tracking(spark, *inputs, folder.root).awaitTermination()
    first_count, history_count, last_count = row_counts
    assert history_count > 8 * first_count
    assert last_count == pytest.approx(first_count, rel=0.1)
