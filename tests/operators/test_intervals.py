import random
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tests.comparing import assert_same_rows, records
from tractwise.operators.intervals import sum_following_events

HOUR = timedelta(hours=1)


def test_sums_match_range_join(frame):
    rng = random.Random(2)
    epoch = datetime(1970, 1, 1, tzinfo=UTC)

    def sample_key_and_timestamp() -> tuple:
        offset = timedelta(
            minutes=20 * rng.randrange(-12, 12), microseconds=rng.choice([0, 1, -1])
        )
        return rng.choice([1, 1, 1, None, rng.randrange(20)]), epoch + offset

    anchors = [sample_key_and_timestamp() for _ in range(300)]
    events = [(*sample_key_and_timestamp(), rng.randrange(1, 100)) for _ in range(300)]
    result_df = sum_following_events(
        frame("k int, t timestamp, n int", [(*anchor, 1) for anchor in anchors]),
        frame("k int, t timestamp, x int", events),
        key="k",
        time="t",
        within=HOUR,
    )

    expected = [
        (
            key,
            start,
            n,
            sum(x for k, t, x in events if k == key and start <= t <= start + HOUR),
        )
        for (key, start), n in Counter(anchors).items()
        if key is not None
    ]
    assert_same_rows(records(result_df), expected)


@pytest.mark.usefixtures("many_partitions")
def test_skewed_key_is_distributed_across_partitions(spark):
    n = 100_000
    events_df = spark.range(n).selectExpr(
        "1 AS k", "timestamp_millis(30 * id) AS t", "1 AS x"
    )
    result_df = sum_following_events(events_df.drop("x"), events_df, "k", "t", HOUR)
    partition_stats = (
        result_df.groupBy(spark_partition_id()).agg(count("*"), F.sum("x")).collect()
    )
    assert sum(match_count for *_, match_count in partition_stats) == n * (n + 1) // 2
    assert max(row_count for _, row_count, _ in partition_stats) < n / 5
