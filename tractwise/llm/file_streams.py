"""Parse files of any size in Python by streaming bytes from Spark's file systems.

Spark's ``binaryFile`` source loads a whole file as a single value, which is then copied several
times. The text source passes arbitrary bytes through unchanged, one line at a time, so files are
read as text and reassembled from their lines.
"""

import io
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tractwise.llm.scratch import materialise_result
from tractwise.llm.text import limit_arrow_batch_size
from tractwise.session import session_settings

FileStreams = Iterator[tuple[str, io.BufferedReader]]

# CRLF occurs in every WARC record, and about once per 64 KiB in compressed data.
_LINE_END = b"\r\n"

# Hadoop would fail the job on a corrupt gzip file, so decompression is left to the parser.
_GZIP_PASSTHROUGH_OPTIONS = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": ".gz",
    # The same setting, under the name used by Spark's bundled shaded Hadoop client.
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": ".gz",
}
_ONE_TASK_PER_FILE_CONF = {
    "spark.sql.files.maxPartitionBytes": "1p",
    "spark.sql.files.openCostInBytes": "1p",
}


def parse_files(
    spark: SparkSession,
    path: str,
    parse: Callable[[FileStreams], Iterator[pa.RecordBatch]],
    schema: StructType,
) -> DataFrame:
    """Recursively parse the non-empty files under ``path`` and materialise the resulting rows.

    ``parse`` receives each file's path and an open stream, which it need not fully consume. Gzip
    files stay compressed. Spark decompresses other formats, like ``.bz2``, and fails on corrupt ones.
    """
    lines = (
        spark.read.options(**_GZIP_PASSTHROUGH_OPTIONS)
        .text(path, lineSep=_LINE_END.decode(), recursiveFileLookup=True)
        .selectExpr(
            "_metadata.file_path", "_metadata.file_size", "binary(value) AS line"
        )
    )
    parsed = limit_arrow_batch_size(lines).mapInArrow(
        lambda batches: parse(_iter_file_streams(batches)), schema
    )
    with session_settings(spark, _ONE_TASK_PER_FILE_CONF):
        return materialise_result(parsed)


def _iter_file_streams(batches: Iterator[pa.RecordBatch]) -> FileStreams:
    for (path, size), file_chunks in groupby(
        _iter_file_chunks(batches), itemgetter(0, 1)
    ):
        yield unquote(path), io.BufferedReader(
            _ChunkStream(_restore_line_endings(map(itemgetter(2), file_chunks), size))
        )


def _iter_file_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, int, bytes]]:
    """Yield the path, file size and concatenated lines for each file in each batch."""
    for batch in batches:
        paths, sizes, lines = batch.columns
        for start, end in pairwise([0, *pc.run_end_encode(paths).run_ends.to_pylist()]):
            chunk = _LINE_END.join(lines[start:end].to_pylist())
            yield paths[start].as_py(), sizes[start].as_py(), chunk


def _restore_line_endings(
    chunks: Iterable[bytes], remaining_bytes: int
) -> Iterator[bytes]:
    """Append the stripped line ending to each chunk, unless the chunk already ends the file."""
    for chunk in chunks:
        restored = chunk if len(chunk) == remaining_bytes else chunk + _LINE_END
        remaining_bytes -= len(restored)
        yield restored


class _ChunkStream(io.RawIOBase):
    def __init__(self, chunks: Iterator[bytes]) -> None:
        self._chunks, self._rest = chunks, memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        remaining = self._rest or memoryview(next(self._chunks, b""))
        num_bytes = min(len(buffer), len(remaining))
        buffer[:num_bytes], self._rest = remaining[:num_bytes], remaining[num_bytes:]
        return num_bytes
