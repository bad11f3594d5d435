"""Ordinal encoding for string columns of any cardinality."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tractwise.functions.sql import quote
from tractwise.operators.ordering import POSITION, with_position

CODE = "code"
BROADCAST_BYTES = 32 * 2**20

# A category is a hot key if it occurs in at least 1 in N rows, so there are at most N hot keys.
FREQUENT_ONE_IN = 2000

_ENTRY_OVERHEAD_BYTES = 64


def list_categories(df: DataFrame, column: str) -> DataFrame:
    """Return distinct non-null values with their count and zero-based ``code`` in code point order."""
    column_sql = quote(column)
    counts_df = (
        df.filter(f"{column_sql} IS NOT NULL")
        .groupBy(column_sql)
        .agg(expr("count(*) AS n"))
    )
    return with_position(counts_df, [column_sql]).selectExpr(
        column_sql, f"int({POSITION}) AS {CODE}", "n"
    )


def with_codes(
    df: DataFrame,
    categories_df: DataFrame,
    column: str,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add each row's ``code`` from :func:`list_categories`, or null if its value has no match.

    The lookup table is broadcast if its estimated size is at most ``broadcast_bytes``. Otherwise a
    shuffle join is used, salting hot keys and nulls across partitions to avoid skew.
    """
    column_sql = quote(column)
    estimated_bytes, total_rows = categories_df.selectExpr(
        f"coalesce(sum(octet_length({column_sql}) + {_ENTRY_OVERHEAD_BYTES}), 0)",
        "sum(n)",
    ).first()
    if estimated_bytes <= broadcast_bytes:
        encoded_df = df.join(
            broadcast(categories_df.select(column_sql, CODE)), column, "left"
        )
    else:
        encoded_df = _salted_join(df, categories_df, column, total_rows)
    return encoded_df.selectExpr(*map(quote, df.columns), CODE)


def _salted_join(
    df: DataFrame, categories_df: DataFrame, column: str, total_rows: int
) -> DataFrame:
    column_sql = quote(column)
    # Broadcast hashes of the hot keys to bound the broadcast in bytes as well as rows.
    hot_keys_df = broadcast(
        categories_df.filter(f"n * {FREQUENT_ONE_IN} >= {total_rows}")
        .groupBy(expr(f"xxhash64({column_sql}) AS _hash"))
        .agg(expr(f"int(ceil(sum(n) * {FREQUENT_ONE_IN} / {total_rows})) AS _salts"))
    )

    def with_salt_counts(input_df: DataFrame) -> DataFrame:
        hashed_df = input_df.selectExpr("*", f"xxhash64({column_sql}) AS _hash")
        salt_count_sql = (
            f"coalesce(_salts, if({column_sql} IS NULL, {FREQUENT_ONE_IN}, 1))"
        )
        return hashed_df.join(hot_keys_df, "_hash", "left").withColumn(
            "_salts", expr(salt_count_sql)
        )

    salted_df = with_salt_counts(df).selectExpr(
        "*", "int(pmod(xxhash64(*), _salts)) AS _salt"
    )
    replicated_df = with_salt_counts(categories_df).selectExpr(
        column_sql, CODE, "explode(sequence(0, _salts - 1)) AS _salt"
    )
    return salted_df.join(replicated_df, [column, "_salt"], "left")
