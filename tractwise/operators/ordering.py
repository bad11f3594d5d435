"""Row numbering under an explicit sort order, without a window over a whole table or group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from tractwise.functions.sql import array, literal, quote
from tractwise.sources.storage import checkpoint

POSITION = "position"
GROUP_SIZE = "group_size"

# Slices that end before this position use a top-k selection, which avoids a global sort.
TOP_K_ROWS = 100_000


def with_position(rows: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Sort ``rows`` and add a consecutive, zero-based ``position`` column.

    Rows are numbered within each sorted partition. Only one count per partition is collected to
    the driver to compute the global offsets.
    """
    sorted_df = _sort_with_monotonic_ids(rows, order)
    partition_stats = {
        row["_part"]: row for row in _summarize_runs(sorted_df, ["_part"]).collect()
    }
    offsets = [0] * (max(partition_stats, default=0) + 1)
    preceding_rows = 0
    for partition_id, stats in sorted(partition_stats.items()):
        offsets[partition_id] = preceding_rows - stats["_first"]
        preceding_rows += stats["_rows"]
    position_expr = f"_serial + {array(map(literal, offsets))}[_part] AS {POSITION}"
    return sorted_df.selectExpr(*map(quote, rows.columns), position_expr)


def with_group_position(
    rows: DataFrame, group: str, order: Sequence[str | Column]
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, and the ``group_size``.

    Sorting by group and order spreads a large group across multiple partitions. The only window
    runs over one count per group and partition. Null keys form their own group.
    """
    keyed_df = rows.selectExpr("*", f"struct({quote(group)}) AS _group")
    sorted_df = _sort_with_monotonic_ids(keyed_df, [quote(group), *order])
    group_window = Window.partitionBy("_group")
    preceding_rows = F.sum("_rows").over(group_window.orderBy("_part")) - col("_rows")
    offsets_df = _summarize_runs(sorted_df, ["_part", "_group"]).withColumns(
        {"_before": preceding_rows, GROUP_SIZE: F.sum("_rows").over(group_window)}
    )
    return sorted_df.join(offsets_df, ["_part", "_group"]).selectExpr(
        *map(quote, rows.columns),
        f"_serial - _first + _before AS {POSITION}",
        GROUP_SIZE,
    )


def with_running_totals(
    rows: DataFrame, group: str, order: Sequence[str | Column], columns: Sequence[str]
) -> DataFrame:
    """Add a cumulative sum ``<name>_so_far`` and a group total ``<name>_total`` for each column.

    Sums are computed per non-null group. No window holds more than one partition's rows.
    """
    sorted_df = _sort_with_monotonic_ids(rows, [quote(group), *order])
    keys = ["_part", quote(group)]
    group_window = Window.partitionBy(quote(group))
    local_window = Window.partitionBy(*keys).orderBy("_serial")
    offsets, totals, running_totals = {}, {}, {}
    for i, name in enumerate(columns):
        total = F.sum(quote(name))
        offsets[f"_before{i}"] = total.over(group_window.orderBy("_part")) - col(
            quote(name)
        )
        totals[f"{name}_total"] = total.over(group_window)
        running_totals[f"{name}_so_far"] = col(f"_before{i}") + total.over(local_window)
    sums_df = sorted_df.groupBy(*keys).agg(
        *(F.sum(quote(name)).alias(name) for name in columns)
    )
    joined_df = sorted_df.join(
        sums_df.withColumns(offsets | totals).drop(*columns), ["_part", group]
    )
    return joined_df.withColumns(running_totals).drop("_part", "_serial", *offsets)


def with_stored_position(parquet_df: DataFrame, key: str) -> DataFrame:
    """Add ``position`` to a Parquet table that was written sorted by a unique ``key``.

    Uses the row index from the file metadata, so it needs one count per file and no further sort.
    """
    indexed_df = parquet_df.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _row"
    )
    agg_exprs = (f"min({quote(key)}) AS _first", "count(*) AS _n")
    files_df = indexed_df.groupBy("_file").agg(*map(expr, agg_exprs))
    offsets_df = files_df.selectExpr(
        "_file", "sum(_n) OVER (ORDER BY _first) - _n AS _before"
    )
    position_expr = f"_before + _row AS {POSITION}"
    return indexed_df.join(offsets_df, "_file").selectExpr(
        *map(quote, parquet_df.columns), position_expr
    )


def slice_rows(
    rows: DataFrame, order: Sequence[str], start: int, stop: int
) -> DataFrame:
    """Return the rows at positions ``[start, stop)``, with ``position`` as the first column."""
    if not 0 <= start <= stop:
        raise ValueError(f"a slice needs 0 <= start <= stop, not {start} and {stop}")
    if stop <= TOP_K_ROWS:
        top_k_df = (
            rows.orderBy(*order).limit(stop).coalesce(1).sortWithinPartitions(*order)
        )
        indexed_df = top_k_df.withColumn(POSITION, monotonically_increasing_id())
    else:
        indexed_df = with_position(rows, order)
    sliced_df = indexed_df.filter(f"{POSITION} >= {start} AND {POSITION} < {stop}")
    return sliced_df.selectExpr(POSITION, *map(quote, rows.columns))


def head(rows: DataFrame, order: Sequence[str], count: int = 5) -> DataFrame:
    """Return the first ``count`` rows by ``order``, with ``position`` as the first column."""
    return slice_rows(rows, order, 0, count)


def _sort_with_monotonic_ids(
    rows: DataFrame, order: Sequence[str | Column]
) -> DataFrame:
    # Range partition boundaries are resampled on every evaluation. Checkpoint so that the counts
    # and the rows use the same boundaries, even after an executor is lost.
    return checkpoint(
        rows.orderBy(*order).selectExpr(
            "*",
            "spark_partition_id() AS _part",
            "monotonically_increasing_id() AS _serial",
        )
    )


def _summarize_runs(sorted_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return sorted_df.groupBy(*keys).agg(
        expr("count(*) AS _rows"), expr("min(_serial) AS _first")
    )
