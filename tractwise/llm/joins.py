"""Broadcast and salted joins for handling skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

BROADCAST_BYTES = 8 << 20

# Limits for salted joins: the maximum number of hot keys and the minimum target bucket size.
_MAX_HOT_KEYS = 1 << 16
_MIN_ROWS_PER_SALT = 128

_DIGEST = "__key_digest"
_PARTS = "__key_parts"
_SALT = "__key_salt"


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Mark a materialised table for broadcast if its estimated size is within ``BROADCAST_BYTES``."""
    size_bytes = table.agg(_estimate_table_bytes(table)).first()[0]
    return broadcast(table) if size_bytes <= BROADCAST_BYTES else table


def skew_aware_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    count_col: str,
    salt_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a materialised ``table`` whose ``count_col`` counts the rows per key.

    The table is broadcast if its estimated size is small. Otherwise, hot keys are salted by hashing
    ``salt_by``, and their table rows are replicated to every salt bucket. A hot key accounts for
    over 1/65,536 of all rows, which caps the broadcast list of hot keys at 65,536 entries.
    """
    size_bytes, total_rows = table.agg(
        _estimate_table_bytes(table), F.sum(count_col)
    ).first()
    if size_bytes <= BROADCAST_BYTES:
        return rows.join(broadcast(table), key, how)

    rows_per_salt = max(_MIN_ROWS_PER_SALT, total_rows // _MAX_HOT_KEYS + 1)
    hot_keys = (
        table.filter(col(count_col) > rows_per_salt)
        .groupBy(xxhash64(key).alias(_DIGEST))
        .agg(ceil(F.max(count_col) / rows_per_salt).alias(_PARTS))
    )
    num_salts = coalesce(_PARTS, lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.withColumn(_DIGEST, xxhash64(key)).join(
            broadcast(hot_keys), _DIGEST, "left"
        )
        return with_salt_counts.withColumn(_SALT, salt).drop(_DIGEST, _PARTS)

    salted_rows = add_salt(rows, pmod(xxhash64(salt_by), num_salts))
    return salted_rows.join(
        add_salt(table, explode_range(num_salts)), [key, _SALT], how
    ).drop(_SALT)


def explode_range(count: Column) -> Column:
    """Generate one row for each integer from 0 to ``count - 1``."""
    return explode(sequence(lit(0).cast("long"), count - 1))


def _estimate_table_bytes(table: DataFrame) -> Column:
    return coalesce(F.sum(_estimate_value_bytes(struct("*"), table.schema)), lit(0))


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the number of bytes a value occupies in a row."""
    slot_bytes = lit(8).cast("long")
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            slot_bytes,
        )
    if isinstance(kind, StringType | BinaryType):
        return slot_bytes + coalesce(octet_length(value), lit(0))
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        return slot_bytes + slot_bytes * coalesce(array_size(value), lit(0))
    if isinstance(kind, ArrayType):
        total_bytes = aggregate(
            value,
            slot_bytes,
            lambda acc, element: acc + _estimate_value_bytes(element, kind.elementType),
        )
        return coalesce(total_bytes, slot_bytes)
    return slot_bytes
