"""The ``slots`` column: model inputs as an array of doubles, with names in the column metadata.

Arrays are supported by Spark's code generation and convert to NumPy without a copy. MLlib vectors
offer neither, so they are built only for the estimators and tables that need them.

The trailing slots may be one-hot indicators for vocabularies. In that case, ``compact_slots`` holds
the other slots in ``values`` and one category code per vocabulary in ``codes``. Consumers use this
form wherever possible to avoid materializing the zeros of a large vocabulary.
"""

import json
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml import Transformer
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.functions.sql import array, literal, quote
from tractwise.ml.stage import Stage
from tractwise.ml.vocabulary import Vocabulary
from tractwise.operators.categories import CODE
from tractwise.operators.columns import with_expressions
from tractwise.session import create_local_dataframe

SLOTS = "slots"
COMPACT_SLOTS = "compact_slots"
FEATURES = "features"
PREDICTION = "prediction"

_LAYOUT_KEY = "slot_layout"


class SlotLayout(NamedTuple):
    """Slot order: the named ``plain`` slots, followed by one indicator per vocabulary value."""

    plain: list[str]
    vocabularies: list[Vocabulary]

    @classmethod
    def of(cls, df: DataFrame) -> "SlotLayout":
        """Read the layout from the ``slots`` column metadata."""
        plain, vocabularies = json.loads(df.schema[SLOTS].metadata[_LAYOUT_KEY])
        return cls(plain, [Vocabulary(*fields) for fields in vocabularies])

    @property
    def width(self) -> int:
        return len(self.plain) + sum(vocab.size for vocab in self.vocabularies)

    @property
    def blocks(self) -> list[range]:
        """The range of slot indices for each vocabulary."""
        blocks, start = [], len(self.plain)
        for vocab in self.vocabularies:
            blocks.append(range(start, start + vocab.size))
            start += vocab.size
        return blocks

    @property
    def listed_names(self) -> dict[int, str]:
        """The slot names available without reading a vocabulary table, keyed by slot index."""
        names = dict(enumerate(self.plain))
        for vocab, block in zip(self.vocabularies, self.blocks, strict=True):
            for slot, value in zip(block, vocab.listed or (), strict=False):
                names[slot] = f"{vocab.column}={value}"
        return names

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a lookup table mapping each ``slot`` index to its ``feature`` name."""
        names_df = create_local_dataframe(
            spark, self.listed_names.items(), "slot int, feature string"
        )
        for vocab, block in zip(self.vocabularies, self.blocks, strict=True):
            if vocab.table:
                feature_sql = f"{literal(vocab.column + '=')} || value"
                entries_df = vocab.entries(spark).selectExpr(
                    f"{block.start} + {CODE}", feature_sql
                )
                names_df = names_df.union(entries_df)
        return names_df


def with_slots(
    df: DataFrame,
    slots: Mapping[str, str],
    indicators: Mapping[str, Vocabulary] | None = None,
) -> DataFrame:
    """Build the ``slots`` column from named SQL expressions and one-hot encoded code columns."""
    indicators = {col: vocab for col, vocab in (indicators or {}).items() if vocab.size}
    values = [f"double({expr})" for expr in slots.values()]
    if any(vocab.table for vocab in indicators.values()):
        blocks = (vocab.indicators_sql(col) for col, vocab in indicators.items())
        dense_sql = f"concat({array(values)}, {', '.join(blocks)})"
    else:
        codes = (
            (col, code)
            for col, vocab in indicators.items()
            for code in range(vocab.size)
        )
        dense_sql = array(
            [*values, *(f"double({col} <=> {code})" for col, code in codes)]
        )

    columns = {SLOTS: dense_sql}
    if indicators:
        columns[COMPACT_SLOTS] = (
            f"struct({array(values)} AS values, {array(indicators)} AS codes)"
        )
    layout_json = json.dumps(SlotLayout(list(slots), list(indicators.values())))
    slots_df = with_expressions(df.drop(COMPACT_SLOTS), columns)
    return slots_df.withMetadata(SLOTS, {_LAYOUT_KEY: layout_json})


def compact_slots_sql(df: DataFrame) -> tuple[str, dict[str, range]]:
    """Return SQL for the plain slots array and a mapping from code expressions to slot ranges."""
    if COMPACT_SLOTS not in df.columns:
        return SLOTS, {}
    blocks = enumerate(SlotLayout.of(df).blocks)
    return f"{COMPACT_SLOTS}.values", {
        f"{COMPACT_SLOTS}.codes[{i}]": block for i, block in blocks
    }


def assemble_slots(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build the ``slots`` column from numeric columns that need no preprocessing."""
    return with_slots(df, {name: quote(name) for name in columns})


def slot_count(df: DataFrame) -> int:
    """Return the number of slots recorded in the column metadata."""
    return SlotLayout.of(df).width


def slot_names(df: DataFrame, indices: Sequence[int] | None = None) -> list[str]:
    """Return the slot names at ``indices`` (default: all), for labelling per-slot model values."""
    layout = SlotLayout.of(df)
    names, selected = layout.listed_names, (
        range(layout.width) if indices is None else indices
    )
    if not all(slot in names for slot in selected):
        names_df = layout.table(df.sparkSession)
        names = dict(
            (
                names_df.filter(names_df.slot.isin(indices)) if indices else names_df
            ).collect()
        )
    return [names[slot] for slot in selected]


def with_sparse_indicators(
    df: DataFrame, index_sql: str, size: int, output_col: str
) -> DataFrame:
    """Add a one-hot MLlib vector of length ``size``, with its active index set by ``index_sql``."""
    if size < 2:
        return df.withColumn(
            output_col, array_to_vector(F.expr(f"array(double({index_sql} + 1))"))
        )
    # Declare the cardinality in the metadata so that fitting the encoder does not scan the data.
    metadata = {"ml_attr": {"type": "nominal", "num_vals": size}}
    indexed_df = with_expressions(df, {"_index": index_sql}).withMetadata(
        "_index", metadata
    )
    encoder = OneHotEncoder(inputCol="_index", outputCol=output_col, dropLast=False)
    encoded_df = encoder.fit(indexed_df).transform(indexed_df).drop("_index")
    return encoded_df.withMetadata(output_col, _vector_metadata(size, {}))


def expand_vector_column(df: DataFrame, column: str = FEATURES) -> DataFrame:
    """Replace a :class:`Vectorizer` output column with one column per named slot."""
    attributes = df.schema[column].metadata["ml_attr"]["attrs"]["numeric"]
    array_df = df.withColumn(SLOTS, vector_to_array(quote(column))).drop(column)
    exprs = {
        attribute["name"]: f"{SLOTS}[{attribute['idx']}]" for attribute in attributes
    }
    return with_expressions(array_df, exprs).drop(SLOTS)


class Vectorizer(Stage, Transformer):
    """Adds a ``features`` MLlib vector built from the slots, with slot names as ML attributes.

    If a vocabulary is table-backed, the vector is sparse and that vocabulary's slots are unnamed.
    """

    def _transform(self, df: DataFrame) -> DataFrame:
        layout, (values_sql, codes) = SlotLayout.of(df), compact_slots_sql(df)
        if codes and any(vocab.table for vocab in layout.vocabularies):
            part_cols = [f"_part{i}" for i in range(len(codes) + 1)]
            df = df.drop(FEATURES).withColumn(
                part_cols[0], array_to_vector(F.expr(values_sql))
            )
            df = df.withMetadata(part_cols[0], _vector_metadata(len(layout.plain), {}))
            for part_col, (code_sql, block) in zip(
                part_cols[1:], codes.items(), strict=True
            ):
                df = with_sparse_indicators(df, code_sql, len(block), part_col)
            df = (
                VectorAssembler(inputCols=part_cols, outputCol=FEATURES)
                .transform(df)
                .drop(*part_cols)
            )
        else:
            df = df.withColumn(FEATURES, array_to_vector(SLOTS))
        return df.withMetadata(
            FEATURES, _vector_metadata(layout.width, layout.listed_names)
        )


def _vector_metadata(size: int, names: Mapping[int, str]) -> dict:
    attributes = [{"idx": slot, "name": name} for slot, name in names.items()]
    return {
        "ml_attr": {"num_attrs": size}
        | ({"attrs": {"numeric": attributes}} if names else {})
    }
