import gzip
import random

import pytest

from tests.brute_force import archive_lines, archive_rows
from tests.comparing import assert_same_rows, records
from tests.made_up import VALID_LINE, HEADER, tar_bytes
from tractwise.districts import ATTRIBUTE_SCHEMA
from tractwise.sources.archives import LINEAGE_COLUMNS, load_archives, report_archives
from tractwise.sources.storage import read_table


@pytest.fixture
def archives(spark, odd_dir):
    return read_table(spark, odd_dir, "district_archives")


@pytest.mark.parametrize("block_bytes", [40, 2**20])
def test_parsed_rows_are_independent_of_block_size(archives, odd_dir, block_bytes):
    result = load_archives(archives, ATTRIBUTE_SCHEMA, block_bytes)
    assert_same_rows(records(result.rows), archive_rows(odd_dir))


def test_malformed_lines_and_unreadable_archives_are_quarantined(
    archives, odd_dir, folder
):
    quarantine_df = load_archives(archives, ATTRIBUTE_SCHEMA).store(folder).quarantine
    unreadable_df = quarantine_df.filter(
        "startswith(reason, 'unreadable_archive')"
    ).select("archive_id")
    assert sorted(records(unreadable_df)) == [(i,) for i in range(-4, 2)]
    malformed_df = quarantine_df.filter(
        "line IS NOT NULL AND reason IS NOT NULL"
    ).select(*LINEAGE_COLUMNS)
    assert_same_rows(
        records(malformed_df),
        [lineage for *lineage, fields in archive_lines(odd_dir) if not fields],
    )


def test_corrupt_archives_do_not_fail_job_or_emit_partial_rows(frame):
    # Synthetic archives, truncated or randomly corrupted before or after compression.
    rng = random.Random(3)
    csv_bytes = f"{HEADER}\n{VALID_LINE}\n".encode()
    raw = tar_bytes([("a.csv", csv_bytes), ("é" * 90 + ".csv", csv_bytes)]).rstrip(
        b"\0"
    ) + bytes(1024)
    compressed = gzip.compress(raw)

    def corrupt_byte(data: bytes) -> bytes:
        offset = rng.randrange(len(data))
        return data[:offset] + bytes([rng.randrange(256)]) + data[offset + 1 :]

    truncated = [compressed[:size] for size in range(len(compressed))]
    truncated += [gzip.compress(raw[:size]) for size in range(0, len(raw) - 512, 37)]
    corrupted = [
        a
        for _ in range(1500)
        for a in (corrupt_byte(compressed), gzip.compress(corrupt_byte(raw)))
    ]
    archives_df = frame(
        "archive_id bigint, content binary", enumerate([*truncated, *corrupted])
    )
    result = load_archives(archives_df, ATTRIBUTE_SCHEMA)
    status_by_id = dict(records(report_archives(result).select("archive_id", "status")))
    assert len(status_by_id) == len(truncated) + len(corrupted)
    assert {status_by_id[archive_id] for archive_id in range(len(truncated))} == {
        "unreadable"
    }
    assert {status_by_id[archive_id] for archive_id, *_ in records(result.rows)} == {
        "ok"
    }


def test_report_includes_every_archive(archives, odd_dir):
    is_valid = [
        fields is not None
        for archive_id, *_, fields in archive_lines(odd_dir)
        if archive_id == 5
    ]
    expected = [
        *((i, "ok", 15, 12, 2, sum(is_valid), is_valid.count(False)) for i in (5, 4)),
        (3, "no_csv", 1, 0, 0, 0, 0),
        (2, "no_csv", 0, 0, 0, 0, 0),
        *((i, "unreadable", *[None] * 5) for i in range(-4, 2)),
    ]
    assert_same_rows(
        records(report_archives(load_archives(archives, ATTRIBUTE_SCHEMA))), expected
    )


@pytest.mark.usefixtures("many_partitions")
def test_large_archive_is_parsed_across_partitions(frame):
    text = f"{HEADER}\n" + f"{VALID_LINE}\n" * 4000
    content = gzip.compress(tar_bytes([("all.csv", text.encode())]))
    archive_df = frame("archive_id bigint, content binary", [(1, content)])
    df = load_archives(archive_df, ATTRIBUTE_SCHEMA, block_bytes=2000).rows
    partition_counts_df = (
        df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    sizes = [n for _, n in records(partition_counts_df)]
    assert sum(sizes) == 4000
    assert max(sizes) < 1000
