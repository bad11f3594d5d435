"""Read WARC archives, reassemble segmented records and decode their payloads."""

import base64
import hashlib
import io
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    sequence,
    str_to_map,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tractwise.llm.file_streams import FileStreams, parse_files
from tractwise.llm.joins import skew_aware_join
from tractwise.llm.scratch import materialise_result
from tractwise.llm.warc_format import (
    WarcFormatError,
    Fields,
    extract_http_payload,
    read_records,
    parse_count,
)

STATUS_OK = "ok"

# ``content`` is a complete record's payload or a segment's raw block. Only segments set ``origin``.
_SEGMENT_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "fields": pa.string(),
        "content": pa.binary(),
        "status": pa.string(),
        "origin": pa.string(),
        "number": pa.int64(),
        "total_length": pa.int64(),
        "copies": pa.int64(),
    }
)
_BATCH_BYTES = 8 << 20


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzip archives under ``path``, returning one row per logical record.

    The columns are ``file``, ``record_id``, ``record_type``, ``target_uri``, ``refers_to``,
    ``fields`` (all headers, keyed by lowercase name), ``payload`` and ``status``. HTTP headers and
    chunked encoding are stripped from payloads; revisit records have no payload. Segments may be
    spread across files, out of order or duplicated. Only segments are shuffled. A record is
    returned once for each occurrence of its first or only part.

    Corrupt input is always reported and never fails the job. The payload is then null, and the
    status is one of ``missing_segment``, ``conflicting_segments``, ``wrong_total_length``,
    ``bad_http``, ``bad_chunks`` or ``wrong_digest`` instead of ``ok``. If the rest of a file is
    unreadable, a single row reports ``truncated``, ``bad_compression`` or ``not_a_record``.

    Files are streamed and may be of any size. A single record must fit in a task's memory.
    """
    schema = from_arrow_schema(_SEGMENT_SCHEMA)
    parsed_df = parse_files(spark, path, _parse_archives, schema)

    reassembled_df = (
        parsed_df.where("origin IS NOT NULL")
        .groupBy("origin", "number", "total_length", "fields", "content")
        .agg(F.min("file").alias("file"), count("*").alias("copies"))
        .repartition("origin")
        .sortWithinPartitions("origin", "number")
        .mapInArrow(_reassemble_records, schema)
        .withColumn("copies", explode(sequence(lit(1).cast("long"), "copies")))
    )
    fields = str_to_map("fields", lit("\n"), lit(":"))
    records = (
        parsed_df.where("origin IS NULL")
        .union(reassembled_df)
        .withColumn("fields", fields)
    )
    return records.select(
        "file",
        col("fields")["warc-record-id"].alias("record_id"),
        col("fields")["warc-type"].alias("record_type"),
        col("fields")["warc-target-uri"].alias("target_uri"),
        col("fields")["warc-refers-to"].alias("refers_to"),
        "fields",
        col("content").alias("payload"),
        "status",
    )


def with_originals(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the record that each revisit refers to.

    The struct is null for other record types, and when the original is missing from the archives.
    """
    target_id = when(col("record_type") == "revisit", col("refers_to"))
    records = records.drop("original").withColumn("__target", target_id)
    revisits = records.where("__target IS NOT NULL")
    originals = (
        records.select(
            col("record_id").alias("__target"), struct(*columns).alias("original")
        )
        .groupBy("__target")
        .agg(F.max("original").alias("original"))
        .join(
            revisits.groupBy("__target").agg(count("*").alias("__revisits")), "__target"
        )
    )
    record_id = col("record_id")
    resolved_df = skew_aware_join(
        revisits,
        materialise_result(originals),
        "__target",
        "__revisits",
        record_id,
        "left",
    )
    passthrough_df = records.where("__target IS NULL")
    return passthrough_df.unionByName(resolved_df, allowMissingColumns=True).drop(
        "__target", "__revisits"
    )


def _parse_archives(files: FileStreams) -> Iterator[pa.RecordBatch]:
    return _to_record_batches(
        row for file, archive in files for row in _read_segments(file, archive)
    )


def _read_segments(file: str, archive: io.BufferedReader) -> Iterator[dict]:
    try:
        for fields, block in read_records(archive):
            row = {"file": file, "fields": "\n".join(map(":".join, fields.items()))}
            is_continuation = fields.get("warc-type") == "continuation"
            origin_id = fields.get(
                "warc-segment-origin-id" if is_continuation else "warc-record-id"
            )
            segment_number = parse_count(fields.get("warc-segment-number"))
            if not is_continuation and "warc-segment-number" not in fields:
                yield row | _decode_record(fields, block)
            elif origin_id and segment_number:
                total_length = parse_count(fields.get("warc-segment-total-length"))
                segment_info = {
                    "origin": origin_id,
                    "number": segment_number,
                    "total_length": total_length,
                }
                yield row | segment_info | {"content": block}
            else:
                yield row | {"status": "missing_segment"}
    except WarcFormatError as error:
        yield {"file": file, "status": str(error)}


def _reassemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segments = (segment for batch in batches for segment in batch.to_pylist())
    origin_groups = groupby(segments, itemgetter("origin"))
    return _to_record_batches(
        record for _, group in origin_groups for record in _merge_segments(list(group))
    )


def _merge_segments(segments: list[dict]) -> Iterator[dict]:
    """Merge one origin's deduplicated segments into a record with the first segment's headers."""
    blocks = {segment["number"]: segment["content"] for segment in segments}
    last_segment = segments[-1]
    if any(segment["content"] != blocks[segment["number"]] for segment in segments):
        error_code = "conflicting_segments"
    elif len(blocks) != last_segment["number"] or last_segment["total_length"] is None:
        error_code = "missing_segment"
    elif sum(map(len, blocks.values())) != last_segment["total_length"]:
        error_code = "wrong_total_length"
    else:
        error_code = None

    for first_segment in segments:
        if first_segment["number"] != segments[0]["number"]:
            break
        fields = dict(
            line.split(":", 1) for line in first_segment["fields"].split("\n")
        )
        result = (
            {"status": error_code}
            if error_code
            else _decode_record(fields, b"".join(blocks.values()))
        )
        yield {
            name: first_segment[name] for name in ("file", "fields", "copies")
        } | result


def _decode_record(fields: Fields, block: bytes) -> dict:
    """Decode and validate a complete record, returning its payload and status."""
    if fields.get("warc-type") == "revisit":
        return {"status": STATUS_OK}
    try:
        is_http = fields.get("content-type", "").lower().startswith("application/http")
        payload = extract_http_payload(block) if is_http else block
    except WarcFormatError as error:
        return {"status": str(error)}
    algorithm, _, expected_digest = (
        fields.get("warc-payload-digest", "").lower().partition(":")
    )
    if algorithm in ("md5", "sha1", "sha256"):
        digest = hashlib.new(algorithm, payload).digest()
        encoded_digests = (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        )
        if expected_digest.rstrip("=") not in encoded_digests:
            return {"status": "wrong_digest"}
    return {"content": payload, "status": STATUS_OK}


def _to_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    pending, size = [], 0
    for row in rows:
        pending.append(row)
        size += len(row.get("content", b"")) + len(row.get("fields", row["file"]))
        if size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(pending, _SEGMENT_SCHEMA)
            pending, size = [], 0
    if pending:
        yield pa.RecordBatch.from_pylist(pending, _SEGMENT_SCHEMA)
