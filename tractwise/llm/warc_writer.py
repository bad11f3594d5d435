"""Write web pages as WARC archives, with revisit records and segmentation."""

import base64
import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, sha2, unhex, when

from tractwise.llm.joins import skew_aware_join
from tractwise.llm.scratch import scratch
from tractwise.llm.text import column, limit_arrow_batch_size, utf8
from tractwise.llm.warc_format import encode_chunked, compress_record
from tractwise.sources.storage import hadoop_path

PAGE_ID_FIELD = "Page-ID"

_HTTP_HEADERS = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_SAFE_CHARACTERS = "%:/?#[]@!$&'()*+,;="
_MAX_SEGMENT_BYTES = 8 << 20


def write_warc(
    pages: DataFrame,
    output_dir: str,
    *,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    min_revisit_bytes: int = 1000,
    segment_bytes: int = 16 << 10,
    chunk_bytes: int = 4 << 10,
    file_bytes: int = 128 << 20,
    date: datetime | None = None,
) -> None:
    """Write a record for every page to ``*.warc.gz`` files in ``output_dir``, which must not exist.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    key is written as a response record and the others as revisit records that refer to it.
    Responses use chunked transfer encoding with chunks of ``chunk_bytes``, and content beyond
    ``segment_bytes`` goes into continuation records. Each file holds at most ``file_bytes`` of
    content blocks, so a page's segments may span several files.

    Null html is written as an empty payload, and a null url as ``about:blank``. A page with a null
    key has no ``Page-ID`` field and is never the target of a revisit record. Duplicate rows produce
    duplicate records.
    """
    if not 0 < segment_bytes <= _MAX_SEGMENT_BYTES or chunk_bytes <= 0:
        raise ValueError(
            f"sizes must be positive, and a segment at most {_MAX_SEGMENT_BYTES} bytes"
        )
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    layout = _RecordLayout(timestamp, segment_bytes, chunk_bytes)

    df = limit_arrow_batch_size(pages).select(
        column(key).cast("long").alias("id"),
        utf8(url).alias("url"),
        utf8(html).alias("payload"),
    )
    df = df.withColumn("digest", unhex(sha2("payload", 256)))
    meets_min_size = octet_length("payload") >= min_revisit_bytes
    digests_df = df.groupBy("digest").agg(
        F.max(when(meets_min_size, col("id"))).alias("original"),
        count("*").alias("pages"),
    )
    with scratch(pages.sparkSession) as materialise:
        duplicates_df = materialise(digests_df.filter("pages > 1"))
        df = skew_aware_join(df, duplicates_df, "digest", "pages", col("id"), "left")
        members_df = df.select("id", "url", "payload", "original").mapInArrow(
            layout.members, "member binary"
        )
        # A gzip member under 16 MiB ends in a zero byte. Spark's text writer appends that byte as
        # its line separator, so the files are committed like any other output, on any file system.
        writer = members_df.select(col("member").cast("string")).write
        writer.option("maxRecordsPerFile", max(1, file_bytes // segment_bytes))
        writer.text(output_dir, compression="none", lineSep="\0")

    file_system, path = hadoop_path(pages.sparkSession, output_dir)
    for status in file_system.listStatus(path):
        name = status.getPath().getName()
        if name.endswith(".txt"):
            archive_path = path.suffix(f"/{name.removesuffix('.txt')}.warc.gz")
            if not file_system.rename(status.getPath(), archive_path):
                raise OSError(f"could not name {archive_path.toString()}")


@dataclass(frozen=True)
class _RecordLayout:
    date: str
    segment_bytes: int
    chunk_bytes: int

    def members(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = zip(*(values.to_pylist() for values in batch.columns))
            members = [
                compress_record(*record)
                for page in pages
                for record in self.records(*page)
            ]
            if any(member[-1] for member in members):
                raise ValueError("the fields of a record exceed 8 MiB")
            yield pa.record_batch(
                {"member": pa.array([m[:-1] for m in members], pa.binary())}
            )

    def records(
        self, page_id: int | None, url: bytes, payload: bytes, original_id: int | None
    ) -> Iterator[tuple[dict, bytes]]:
        """Yield (header fields, block) for a page's revisit, or its response and continuations."""
        digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        common_fields = {
            "WARC-Date": self.date,
            "WARC-Target-URI": quote(url, _URI_SAFE_CHARACTERS) or "about:blank",
        }
        response = {
            "WARC-Type": "response",
            "WARC-Record-ID": _record_id(page_id, digest),
            **common_fields,
            "WARC-Payload-Digest": digest,
            "Content-Type": "application/http;msgtype=response",
            PAGE_ID_FIELD: page_id,
        }
        if original_id not in (None, page_id):
            revisit = {
                "WARC-Type": "revisit",
                "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
                "WARC-Refers-To": _record_id(original_id, digest),
            }
            yield response | revisit, _HTTP_HEADERS
            return

        block = _HTTP_HEADERS + encode_chunked(payload, self.chunk_bytes)
        size = self.segment_bytes
        yield response | {
            "WARC-Segment-Number": 1 if len(block) > size else None
        }, block[:size]
        for segment_number, start in enumerate(range(size, len(block), size), 2):
            continuation = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": _record_id(page_id, digest, segment_number),
                **common_fields,
                "WARC-Segment-Origin-ID": response["WARC-Record-ID"],
                "WARC-Segment-Number": segment_number,
                "WARC-Segment-Total-Length": (
                    len(block) if start + size >= len(block) else None
                ),
            }
            yield continuation, block[start : start + size]


def _record_id(page_id: int | None, digest: str, segment_number: int = 1) -> str:
    """Return a deterministic ID, so task retries match and revisits can derive the original's."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}/{segment_number}').urn}>"
