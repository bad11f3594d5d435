"""Load the CSV members of gzip-compressed tar archives.

Python handles only decompression, which is sequential for gzip, and streams the output in blocks.
The blocks are then shuffled, so the far costlier work of splitting, validating and writing lines
is balanced across tasks even when archive sizes are skewed. Members are never extracted to disk.
"""

import gzip
import tarfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import IO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tractwise.functions.sql import quote
from tractwise.sources.csv_lines import (
    LINE,
    LINE_NO,
    REASON,
    explode_lines,
    parse_lines,
)
from tractwise.sources.delivery import ARCHIVE, KIND, QUARANTINED, ROW, Delivery
from tractwise.sources.inbox import Inbox

ARCHIVE_ID = "archive_id"
LINEAGE_COLUMNS = (ARCHIVE_ID, "member_no", LINE_NO)

BLOCK_BYTES = 256 * 2**10

# Spark reads each file as a single value, limited to this many bytes (2 GiB by default).
_MAX_FILE_SIZE_SETTING = "spark.sql.sources.binaryFile.maxLength"

_MEMBER_COUNTS = ("n_members", "n_csv", "n_unsafe")
_ARCHIVE_READ_ERRORS = (tarfile.TarError, gzip.BadGzipFile, zlib.error, EOFError)

# A chunk is either a block of lines from a member or the archive's single summary record.
_CHUNK_SCHEMA = pa.schema(
    [
        (ARCHIVE_ID, pa.int64()),
        ("member_no", pa.int32()),
        ("first_line", pa.int64()),
        ("text", pa.string()),
        ("fault", pa.string()),
        *((name, pa.int32()) for name in _MEMBER_COUNTS),
    ]
)


def scan_archives(
    inbox: Inbox, stream_reader: DataStreamReader | None = None
) -> DataFrame:
    """Scan the inbox's readable files as batch or streaming input for :func:`load_archives`.

    Archives of every size are read through Spark's own file systems and credentials.
    """
    files = inbox.scan_bytes(stream_reader) if stream_reader else inbox.files
    readable = files.where(f"length <= {inbox.spark.conf.get(_MAX_FILE_SIZE_SETTING)}")
    return readable.selectExpr(f"{inbox.id_sql} AS {ARCHIVE_ID}", "content")


def skipped_archives(inbox: Inbox) -> DataFrame:
    """Return the files that :func:`scan_archives` skips, for :func:`load_archives` to quarantine."""
    skipped = inbox.unread(int(inbox.spark.conf.get(_MAX_FILE_SIZE_SETTING))).coalesce(
        1
    )
    return skipped.selectExpr(f"id AS {ARCHIVE_ID}", "reason AS fault")


def load_archives(
    archives: DataFrame, schema: StructType, block_bytes: int = BLOCK_BYTES
) -> Delivery:
    """Parse the data lines of every CSV member and validate them against ``schema``.

    Each row of ``archives`` has a unique ``archive_id`` and either binary ``content`` or a ``fault``
    explaining its absence. Missing, corrupt or truncated archives are quarantined in full. CSV
    members are regular files matching ``*.csv`` (case-insensitive). ``member_no`` is their 0-based
    index and ``line_no`` is the 1-based line number within a member.
    """

    def unpack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sources = (source for batch in batches for source in batch.to_pylist())
        chunks = (
            chunk
            for source in sources
            for chunk in _unpack_archive(source, block_bytes)
        )
        return _batch_chunks(chunks, 16 * block_bytes)

    input_columns = [
        name for name in (ARCHIVE_ID, "content", "fault") if name in archives.columns
    ]
    chunks = archives.select(*input_columns).mapInArrow(
        unpack_partition, from_arrow_schema(_CHUNK_SCHEMA)
    )
    repartitioned = chunks.repartition(ARCHIVE_ID, "member_no", "first_line")
    parsed = parse_lines(explode_lines(repartitioned, "text", "first_line"), schema)
    records = parsed.selectExpr(
        *LINEAGE_COLUMNS,
        *map(quote, schema.names),
        f"coalesce(fault, {REASON}) AS {REASON}",
        f"nvl2({REASON}, {LINE}, NULL) AS {LINE}",
        *_MEMBER_COUNTS,
        f"""CASE WHEN coalesce(fault, {REASON}) IS NOT NULL THEN '{QUARANTINED}'
                 WHEN member_no IS NULL THEN '{ARCHIVE}' ELSE '{ROW}' END AS {KIND}""",
    )
    return Delivery(records, LINEAGE_COLUMNS, tuple(schema.names))


def report_archives(delivery: Delivery) -> DataFrame:
    """Return each archive's status with member and line counts, which are null if it is unreadable."""
    totals = delivery.records.groupBy(ARCHIVE_ID).agg(
        *(expr(f"max({name}) AS {name}") for name in _MEMBER_COUNTS),
        expr(f"count_if({KIND} = '{ROW}') AS n_good"),
        expr(f"count_if({KIND} = '{QUARANTINED}') AS n_quarantined"),
    )
    return totals.selectExpr(
        ARCHIVE_ID,
        "nvl2(n_csv, if(n_csv > 0, 'ok', 'no_csv'), 'unreadable') AS status",
        *_MEMBER_COUNTS,
        *(
            f"nvl2(n_csv, {name}, NULL) AS {name}"
            for name in ("n_good", "n_quarantined")
        ),
    )


class _StrictHeader(tarfile.TarInfo):
    """Raises on a missing or corrupt header, which ``tarfile`` would treat as end of archive."""

    @classmethod
    def fromtarfile(cls, archive: tarfile.TarFile) -> tarfile.TarInfo:
        try:
            return super().fromtarfile(archive)
        except tarfile.EOFHeaderError:
            raise
        except tarfile.HeaderError as error:
            raise tarfile.ReadError(str(error)) from error


@contextmanager
def _open_archive(source: dict) -> Iterator[tarfile.TarFile]:
    """Open an archive for a single sequential pass and verify the gzip checksum on exit."""
    with gzip.open(pa.BufferReader(source.get("content") or b"")) as gzip_file:
        with tarfile.open(
            None, "r|", gzip_file, bufsize=2**16, tarinfo=_StrictHeader
        ) as archive:
            yield archive
        while gzip_file.read(BLOCK_BYTES):
            pass


def _is_csv(member: tarfile.TarInfo) -> bool:
    return member.isfile() and member.name.lower().endswith(".csv")


def _is_unsafe(member: tarfile.TarInfo) -> bool:
    return member.name.startswith("/") or ".." in member.name.split("/")


def _unpack_archive(source: dict, block_bytes: int) -> Iterator[dict]:
    """Yield the summary, then the blocks. A validation pass ensures corrupt archives emit no rows."""
    archive_key = {ARCHIVE_ID: source[ARCHIVE_ID]}
    counts = dict.fromkeys(_MEMBER_COUNTS, 0)
    try:
        with _open_archive(source) as archive:
            for member in archive:
                counts["n_members"] += 1
                counts["n_csv"] += _is_csv(member)
                counts["n_unsafe"] += _is_unsafe(member)
    except _ARCHIVE_READ_ERRORS as error:
        yield archive_key | {
            "fault": f"unreadable_archive: {source.get('fault') or error}"
        }
        return
    yield archive_key | counts
    with _open_archive(source) as archive:
        for member_no, member in enumerate(filter(_is_csv, archive)):
            for first_line, text in _data_blocks(
                archive.extractfile(member), block_bytes
            ):
                yield archive_key | {
                    "member_no": member_no,
                    "first_line": first_line,
                    "text": text,
                }


def _data_blocks(member: IO[bytes], block_bytes: int) -> Iterator[tuple[int, str]]:
    """Skip the header and yield line-aligned text blocks, each with its starting line number."""
    header = member.readline().removeprefix(b"\xef\xbb\xbf")
    line_no = 2
    while header in (b"\n", b"\r\n"):
        header, line_no = member.readline(), line_no + 1
    while block := member.read(block_bytes) + member.readline():
        yield line_no, block.decode(errors="replace")
        line_no += block.count(b"\n")


def _batch_chunks(chunks: Iterator[dict], batch_bytes: int) -> Iterator[pa.RecordBatch]:
    buffer, buffer_size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffer_size += len(chunk.get("text", "")) + 64
        if buffer_size >= batch_bytes:
            yield pa.RecordBatch.from_pylist(buffer, _CHUNK_SCHEMA)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _CHUNK_SCHEMA)
