"""Column selection, cleaning and derivation. Every transformation here is a projection."""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from tractwise.functions.numeric import finite_or_null, safe_ratio
from tractwise.functions.sql import array, literal, quote

LABEL = "label"


def require_columns(rows: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` unless ``rows`` has all the named columns."""
    missing = [name for name in names if name not in rows.columns]
    if missing:
        raise ValueError(f"missing columns {missing}; the table has {rows.columns}")


def select_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the named columns in the given order."""
    require_columns(rows, names)
    return rows.selectExpr(*map(quote, names))


def drop_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the named columns. Unlike ``DataFrame.drop``, raise an error if any is missing."""
    require_columns(rows, names)
    return rows.drop(*names)


def with_expressions(rows: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Like ``withColumns`` for SQL expressions: replace columns in place and append new ones."""
    existing_exprs = {name: quote(name) for name in rows.columns}
    new_exprs = {name: f"{sql} AS {quote(name)}" for name, sql in expressions.items()}
    return rows.selectExpr(*{**existing_exprs, **new_exprs}.values())


def null_non_finite(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every floating-point column."""
    float_fields = [
        f for f in rows.schema if isinstance(f.dataType, DoubleType | FloatType)
    ]
    return with_expressions(
        rows,
        {
            f.name: f"{f.dataType.simpleString()}({finite_or_null(quote(f.name))})"
            for f in float_fields
        },
    )


def replace_invalid(
    rows: DataFrame, column: str, condition: str, replacement: float | str | None
) -> DataFrame:
    """Set ``column`` to a constant where the SQL ``condition`` is false or null."""
    cleaned_sql = f"if({condition}, {quote(column)}, {literal(replacement)})"
    return with_expressions(rows, {column: cleaned_sql})


def with_ratios(rows: DataFrame, ratios: Iterable[Sequence[str]]) -> DataFrame:
    """Append a ratio column for each ``(name, numerator, denominator)``."""
    return with_expressions(
        rows,
        {
            name: safe_ratio(quote(numerator), quote(denominator))
            for name, numerator, denominator in ratios
        },
    )


def stack_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot finite values to ``(series, value)``, where ``series`` is the index in ``columns``."""
    values_sql = array(finite_or_null(quote(name)) for name in columns)
    return rows.selectExpr(f"posexplode({values_sql}) AS (series, value)").filter(
        "value IS NOT NULL"
    )


class LabelledRows(NamedTuple):
    """A DataFrame of key, features and ``label``, with the feature names in schema order."""

    rows: DataFrame
    numeric: list[str]
    categorical: list[str]


def separate_label(
    rows: DataFrame, key: str, label: str, hidden: Sequence[str] = ()
) -> LabelledRows:
    """Split columns into numeric features, categorical features and label, dropping ``hidden``."""
    feature_schema = drop_columns(rows, [key, label, *hidden]).schema
    numeric = [
        field.name
        for field in feature_schema
        if isinstance(field.dataType, NumericType)
    ]
    categorical = [
        field.name for field in feature_schema if isinstance(field.dataType, StringType)
    ]
    selected_df = select_columns(rows, [key, *numeric, *categorical, label])
    labelled_df = null_non_finite(selected_df).withColumnRenamed(label, LABEL)
    return LabelledRows(labelled_df, numeric, categorical)
