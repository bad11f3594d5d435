"""Content checksums for identifying previously seen tables."""

from pyspark.sql import DataFrame

from tractwise.functions.sql import quote


def checksum(df: DataFrame) -> str:
    """Compute a checksum of all values in one pass, independent of row order and partitioning."""
    # Spark's hash skips nulls, so also hash a null indicator for each column.
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in map(quote, df.columns))
    n_rows, hash_sum = df.selectExpr(
        "count(*)", f"sum(xxhash64({hash_args})::DECIMAL(28))"
    ).first()
    return f"{n_rows}-{int(hash_sum or 0) % 2**64:016x}"
