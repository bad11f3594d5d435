"""Vocabularies for string columns of any cardinality, indexed in code point order."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tractwise.functions.sql import literal, quote
from tractwise.operators.categories import CODE, list_categories, with_codes
from tractwise.operators.columns import with_expressions
from tractwise.session import create_local_dataframe
from tractwise.sources.storage import Folder

# Vocabularies within these limits use a map literal instead of a join. The codes are identical.
MAX_INLINE_VALUES = 64
MAX_INLINE_BYTES = 256


class Vocabulary(NamedTuple):
    """The ``size`` distinct values of ``column``, inline in ``listed`` or in a Parquet ``table``."""

    column: str
    size: int
    listed: list[str] | None
    table: str | None

    @classmethod
    def learn(cls, df: DataFrame, column: str) -> "Vocabulary":
        """Build a vocabulary from a column's non-null values.

        A vocabulary too large to inline is written to the shared folder.
        """
        values_df = df.selectExpr(f"string({quote(column)}) AS value").filter(
            "value IS NOT NULL"
        )
        short_values_df = values_df.selectExpr(
            f"if(octet_length(value) > {MAX_INLINE_BYTES}, NULL, value) AS value"
        )
        inline_values = [
            row.value
            for row in short_values_df.distinct()
            .orderBy("value")
            .take(MAX_INLINE_VALUES + 1)
        ]
        if len(inline_values) <= MAX_INLINE_VALUES and None not in inline_values:
            return cls(column, len(inline_values), inline_values, None)
        folder = Folder.for_output(df.sparkSession, None)
        stored_df = folder.write("vocabulary", list_categories(values_df, "value"))
        return cls(column, stored_df.count(), None, folder.current("vocabulary"))

    def entries(self, spark: SparkSession) -> DataFrame:
        """Return a lookup table of each ``value`` and its ``code``."""
        if self.table:
            return spark.read.parquet(self.table)
        return create_local_dataframe(
            spark, enumerate(self.listed), f"{CODE} int, value string"
        )

    def with_index(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add each row's category code. Null and unseen values get a null code."""
        value_sql = f"string({quote(self.column)})"
        if self.table:
            packed_df = df.selectExpr(f"{value_sql} AS value", "struct(*) AS row")
            encoded_df = with_codes(packed_df, self.entries(df.sparkSession), "value")
            passthrough_exprs = (
                f"row.{quote(name)}" for name in df.columns if name != output_column
            )
            return encoded_df.selectExpr(
                *passthrough_exprs, f"{CODE} AS {quote(output_column)}"
            )
        entries_sql = ", ".join(
            f"{literal(value)}, {code}" for code, value in enumerate(self.listed)
        )
        index_sql = (
            f"try_element_at(CAST(map({entries_sql}) AS MAP<STRING, INT>), {value_sql})"
        )
        return with_expressions(df, {output_column: index_sql})

    def required_sql(self, index: str) -> str:
        """Return SQL that evaluates to ``index`` and fails the job on a null or unseen value."""
        message = literal(f"{self.column} is null or was not seen in training")
        return f"coalesce({index}, raise_error({message}))"

    def spelling_sql(self, index: str) -> str:
        """Return SQL for the one-hot encoding as a string, such as ``01000``."""
        return (
            f"concat(repeat('0', {index}), '1', repeat('0', {self.size - 1} - {index}))"
        )

    def indicators_sql(self, index: str) -> str:
        """Return SQL for the one-hot encoding as an array."""
        leading_zeros = index
        trailing_zeros = f"{self.size - 1} - {index}"
        return f"concat(array_repeat(0D, {leading_zeros}), array(1D), array_repeat(0D, {trailing_zeros}))"
