"""Load a folder of CSV files with an explicit schema or per-file schema inference.

Large files are split across tasks. Unreadable files are quarantined in full.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from tractwise.operators.columns import with_expressions
from tractwise.sources.csv_lines import (
    IS_HEADER,
    LINE,
    LINE_NO,
    REASON,
    TYPED_FIELDS,
    infer_line_schemas,
    parse_lines,
    type_fields,
    without_line_end,
)
from tractwise.sources.delivery import KIND, QUARANTINED, ROW, TABLE, Delivery
from tractwise.sources.inbox import Inbox
from tractwise.sources.storage import Folder

FILE_ID = "file_id"
SCHEMAS = "schemas"

_SPLIT_KEY = [FILE_ID, "split_start"]


def load_csv_folder(
    spark: SparkSession, input_dir: str, schema: StructType
) -> Delivery:
    """Parse the files under ``input_dir`` and validate every data line against ``schema``.

    A file's first non-empty line is its header. Fields are matched by position, ignoring the header
    names. Lines are not shuffled.
    """
    inbox = Inbox(spark, input_dir, ".csv")
    lines = parse_lines(_data_lines(_scan_lines(inbox)), schema)
    return Delivery(_as_records(lines, inbox), (FILE_ID,), tuple(schema.names))


def load_inferred_folder(
    spark: SparkSession, input_dir: str, output: Folder
) -> Delivery:
    """Infer the schema of each file under ``input_dir`` and write one typed record per field.

    Also writes ``schemas``. A line is quarantined if it is malformed, if its field count differs
    from the header's, or if the header is malformed.
    """
    inbox = Inbox(spark, input_dir, ".csv")
    lines = _with_line_numbers(_scan_lines(inbox))
    schemas = output.write(SCHEMAS, infer_line_schemas(lines, FILE_ID))
    file_schemas = schemas.groupBy(FILE_ID).agg(
        expr(
            "sort_array(collect_list(struct(position, column_name, inferred_type))) AS columns"
        )
    )
    # Joining on the split key keeps a large file spread across as many tasks as scanned it.
    split_schemas = lines.select(_SPLIT_KEY).distinct().join(file_schemas, FILE_ID)
    fields = type_fields(
        lines.join(split_schemas, _SPLIT_KEY, "left").filter(f"NOT {IS_HEADER}"),
        "columns",
    )
    records = _as_records(
        fields.select(FILE_ID, LINE_NO, *TYPED_FIELDS, REASON, LINE), inbox
    )
    return Delivery(records, (FILE_ID, LINE_NO), TYPED_FIELDS).store(output)


def inferred_file(output: Folder, file_id: int) -> DataFrame:
    """Pivot one file loaded by :func:`load_inferred_folder` into a table with its inferred schema."""
    columns = (
        output.read(SCHEMAS)
        .filter(col(FILE_ID) == file_id)
        .orderBy("position")
        .collect()
    )
    if not columns:
        raise ValueError(f"no file with a header has the id {file_id}")
    fields = (
        output.read(TABLE).filter(col(FILE_ID) == file_id).filter(f"{KIND} = '{ROW}'")
    )
    pivot_exprs = [
        f"max(if(position = {c.position}, {c.inferred_type}_value, NULL))"
        for c in columns
    ]
    pivoted = (
        fields.groupBy(LINE_NO)
        .agg(*map(expr, pivot_exprs))
        .orderBy(LINE_NO)
        .drop(LINE_NO)
    )
    return pivoted.toDF(*(column.column_name for column in columns))


def _scan_lines(inbox: Inbox) -> DataFrame:
    return inbox.scan(
        inbox.spark.read.format("text").option("lineSep", "\n")
    ).selectExpr(
        "_metadata.file_size AS file_size",
        "_metadata.file_block_start AS split_start",
        f"{inbox.id_sql} AS {FILE_ID}",
        f"make_valid_utf8({without_line_end('value')}) AS {LINE}",
    )


def _as_records(lines: DataFrame, inbox: Inbox) -> DataFrame:
    skipped = inbox.unread().selectExpr(
        f"id AS {FILE_ID}", f"'unread_file: ' || reason AS {REASON}"
    )
    return with_expressions(
        lines.unionByName(skipped, allowMissingColumns=True),
        {
            LINE: f"nvl2({REASON}, {LINE}, NULL)",
            KIND: f"nvl2({REASON}, '{QUARANTINED}', '{ROW}')",
        },
    )


def _data_lines(lines: DataFrame) -> DataFrame:
    """Return the non-empty lines after each file's header.

    A task can detect the header locally unless empty lines could fill the file's entire first
    split. These rare files fall back to line numbering.
    """
    min_split_bytes = _min_split_bytes(lines.sparkSession)
    blank_counts = (
        lines.filter(f"file_size > {min_split_bytes} AND {LINE} = ''")
        .groupBy(FILE_ID)
        .count()
    )
    # An empty line takes at most two bytes (CRLF), and a byte order mark takes three.
    ambiguous_files = blank_counts.filter(f"2 * count + 3 >= {min_split_bytes}")
    if ambiguous_files.isEmpty():
        return _skip_leading_header(lines)
    numbered = (
        _with_line_numbers(lines, ambiguous_files)
        .filter(f"NOT {IS_HEADER}")
        .select(FILE_ID, LINE)
    )
    return (
        _skip_leading_header(lines)
        .join(ambiguous_files, FILE_ID, "anti")
        .union(numbered)
    )


def _skip_leading_header(lines: DataFrame) -> DataFrame:
    non_empty = lines.filter(f"{LINE} != ''").select(*_SPLIT_KEY, LINE)
    return non_empty.mapInArrow(_drop_headers, f"{FILE_ID} bigint, {LINE} string")


def _drop_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the first line of each split at offset 0. Relies on tasks reading each split in order."""
    previous_key = np.array([[0, -1]])
    for batch in batches:
        split_keys = np.column_stack(
            [batch[FILE_ID].to_numpy(), batch["split_start"].to_numpy()]
        )
        padded_keys = np.concatenate([previous_key, split_keys])
        is_header = (padded_keys[1:] != padded_keys[:-1]).any(axis=1) & (
            split_keys[:, 1] == 0
        )
        previous_key = padded_keys[-1:]
        yield batch.select([FILE_ID, LINE]).filter(~is_header)


def _with_line_numbers(
    lines: DataFrame, selected_files: DataFrame | None = None
) -> DataFrame:
    """Return the non-empty lines with their per-file ``line_no`` and an ``is_header`` flag.

    The lines are materialized first, since split boundaries can differ between scans.
    """
    lines = lines.selectExpr(
        *_SPLIT_KEY, LINE, "monotonically_increasing_id() AS serial"
    )
    if selected_files is not None:
        lines = lines.join(selected_files, FILE_ID, "semi")
    materialized = Folder.for_output(lines.sparkSession, None).write("lines", lines)
    agg_exprs = (
        "count(*) AS n",
        "max(serial) AS last",
        f"min(if({LINE} = '', NULL, serial)) AS top",
    )
    file_window = f"PARTITION BY {FILE_ID}"
    split_offsets = (
        materialized.groupBy(_SPLIT_KEY)
        .agg(*map(expr, agg_exprs))
        .selectExpr(
            *_SPLIT_KEY,
            "top",
            f"sum(n) OVER ({file_window} ORDER BY split_start) - last AS shift",
        )
        .selectExpr(
            *_SPLIT_KEY, "shift", f"min(top + shift) OVER ({file_window}) AS header_no"
        )
    )
    lines_with_offsets = materialized.filter(f"{LINE} != ''").join(
        split_offsets, _SPLIT_KEY
    )
    return lines_with_offsets.selectExpr(
        *_SPLIT_KEY,
        LINE,
        f"serial + shift AS {LINE_NO}",
        f"serial + shift = header_no AS {IS_HEADER}",
    )


def _min_split_bytes(spark: SparkSession) -> int:
    """Return a lower bound, in bytes, on the split size Spark uses to read files."""
    sizes = []
    for name in ("maxPartitionBytes", "openCostInBytes"):
        setting = spark.conf.get(f"spark.sql.files.{name}").lower()
        number, unit = re.match(r"\s*(\d+)([kmgtp]?)", setting).groups()
        sizes.append(int(number) * 1024 ** " kmgtp".index(unit))
    return min(sizes)
