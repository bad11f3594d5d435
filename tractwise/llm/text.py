"""Utilities for processing batches of texts as UTF-8 bytes in Python workers."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, regexp_count
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tractwise.functions.sql import quote

SPACE = ord(" ")

# Texts are processed in batches of about this size, which bounds every temporary array.
TEXT_BATCH_BYTES = 1 << 20
_ROW_OVERHEAD = 256

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

TextMetricsFn = Callable[[list[bytes]], Sequence]


def column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots."""
    return col(quote(name))


def utf8(name: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(column(name).cast("binary"), lit(b""))


def word_count(name: str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(column(name), lit(r"\S+")), lit(0)).cast("long")


def build_normalisation_table(separators: Iterable[int]) -> bytes:
    """Build a ``bytes.translate`` table that lowercases A-Z and maps separators to spaces."""
    separator_set = set(separators)
    return bytes(
        SPACE if byte in separator_set else byte for byte in bytes(range(256)).lower()
    )


WHITESPACE_NORMALISATION_TABLE = build_normalisation_table(b"\t\n\v\f\r")


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit the session's Arrow batches to 4 MiB, unless a size is already configured.

    Spark's default suits short rows. With whole documents, the in-flight copies of one batch
    use on the order of a hundred megabytes per task, all of it off-heap.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return df


def batch_texts(
    texts: pa.Array, batch_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[list[bytes]]:
    """Yield batches of about ``batch_bytes`` bytes, in order and without splitting any text."""
    batch, size = [], 0
    for text in texts:
        batch.append(text.as_py())
        size += len(batch[-1]) + _ROW_OVERHEAD
        if size >= batch_bytes:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def with_text_metrics(
    df: DataFrame,
    text_col: str,
    metrics_fn: TextMetricsFn,
    schema: str,
    batch_bytes: int = TEXT_BATCH_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, computed by ``metrics_fn``.

    ``metrics_fn`` takes a list of texts and returns one sequence per output column. Only the text
    column is sent to Python, and only once, regardless of the number of output columns.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(output_schema))

    def compute_batch_metrics(batch: list[bytes]) -> pa.StructArray:
        arrays = [
            (
                values.cast(field.type)
                if isinstance(values, pa.Array)
                else pa.array(values, field.type)
            )
            for values, field in zip(metrics_fn(batch), arrow_fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    @arrow_udf(output_schema)
    def compute_text_metrics(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute_batch_metrics(batch) for batch in batch_texts(texts, batch_bytes)]
        )

    metrics = compute_text_metrics(utf8(text_col))
    return limit_arrow_batch_size(df).withColumns(
        {name: metrics[name] for name in output_schema.names}
    )


class Words(NamedTuple):
    """The words of a batch of texts, flattened in order."""

    values: pa.LargeBinaryArray
    # The words of text i are values[offsets[i]:offsets[i + 1]].
    offsets: np.ndarray
    # For each word: the index of its text, and its byte range within that text.
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_words(
    texts: list[bytes], normalisation_table: bytes = WHITESPACE_NORMALISATION_TABLE
) -> Words:
    """Tokenise texts into normalised words without allocating a Python object per word."""
    data = np.frombuffer(
        b" ".join([b"", *texts, b""]).translate(normalisation_table), np.uint8
    )
    in_word = data != SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(data[in_word]),
    ]
    values = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)

    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    offsets = np.searchsorted(starts, text_starts)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
    base_offsets = text_starts[text_indices]
    return Words(
        values, offsets, text_indices, starts - base_offsets, ends - base_offsets
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive lengths to start offsets, followed by the final end offset."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def to_list_array(
    lengths: Sequence[int] | np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Split flat values into an Arrow array of lists with the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
