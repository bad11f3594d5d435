import random

import pytest
from pyspark.sql.types import StructType

from tests.brute_force import data_lines, parse_line
from tests.comparing import assert_same_rows, physical_plan, records
from tests.made_up import CSV_FILES, VALID_LINE, HEADER
from tractwise.districts import ATTRIBUTE_SCHEMA
from tractwise.session import session_settings
from tractwise.sources.csv_files import (
    inferred_file,
    load_csv_folder,
    load_inferred_folder,
)


@pytest.fixture
def files(tmp_path):
    input_dir = tmp_path / "région sud"
    input_dir.mkdir()
    return input_dir


def test_reserved_column_name_is_rejected(spark, files):
    with pytest.raises(ValueError, match="reserved"):
        load_csv_folder(spark, str(files), StructType.fromDDL("kind string"))


def test_folder_ingestion_is_idempotent(spark, files, folder):
    lines = []
    for file_id, text in enumerate(CSV_FILES):
        (files / f"{file_id}.csv").write_bytes((text or "").encode())
        lines += [
            (file_id, line, parse_line(line)) for _, line in data_lines(text or "")
        ]
    result = load_csv_folder(spark, str(files), ATTRIBUTE_SCHEMA)
    result.store(folder)
    stored = result.store(folder)
    assert_same_rows(
        records(stored.rows), [(i, *fields) for i, _, fields in lines if fields]
    )
    quarantined = records(stored.quarantine.select("file_id", "line"))
    empty_files = [(i, None) for i, text in enumerate(CSV_FILES) if not text]
    malformed_lines = [(i, line) for i, line, fields in lines if not fields]
    assert_same_rows(quarantined, malformed_lines + empty_files)


def test_large_file_is_partitioned_and_only_first_line_is_skipped(spark, files):
    (files / "headless.csv").write_text(f"{VALID_LINE}\r\n" * 500)
    settings = {
        "spark.sql.files.maxPartitionBytes": "4096",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, settings):
        df = load_csv_folder(spark, str(files), ATTRIBUTE_SCHEMA).rows
        assert df.rdd.getNumPartitions() > 4
        assert "Exchange" not in physical_plan(df)
        assert df.count() == 499


def test_header_is_detected_after_partitions_of_blank_lines(spark, files):
    (files / "1.csv").write_bytes(("\r\n" * 5000 + f"{VALID_LINE}\n" * 200).encode())
    (files / "2.csv").write_text(f"{VALID_LINE}\n" * 200)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        df = load_csv_folder(spark, str(files), ATTRIBUTE_SCHEMA).rows
        assert dict(records(df.groupBy("file_id").count())) == {1: 199, 2: 199}


def test_schema_is_inferred_per_file(spark, files, folder):
    lines = [
        "",
        "n,x,x",
        *(f'{i},{i}.5," a,{i}"' for i in range(900)),
        "1,2",
        '1,2,a"',
        "7,NA,8.0",
    ]
    (files / "1.csv").write_text("\n".join(lines))
    (files / "2.csv").write_text('"broken\n1')
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        result = load_inferred_folder(spark, str(files), folder)
    df = inferred_file(folder, 1)
    assert df.dtypes == [("n", "bigint"), ("x", "double"), ("x", "string")]
    assert df.collect() == [
        *((i, i + 0.5, f" a,{i}") for i in range(900)),
        (7, None, "8.0"),
    ]
    assert sorted(records(result.quarantine)) == [
        (1, 903, "field_count", "1,2"),
        (1, 904, "malformed_quotes", '1,2,a"'),
        (2, 2, "malformed_header", "1"),
    ]


def test_distinct_file_names_get_unique_ids(spark, files):
    names = ["7.csv", "07.csv", "7.CSV", "2024-north.csv", "2024-south.csv"]
    for name in names:
        (files / name).write_text(f"{HEADER}\n{VALID_LINE}")
    df = load_csv_folder(spark, str(files), ATTRIBUTE_SCHEMA).rows
    ids = {row.file_id for row in df.collect()}
    assert len(ids) == len(names)
    assert 7 in ids


def test_ingestion_enables_concurrent_writers_to_avoid_sort(
    spark, files, folder, monkeypatch
):
    def spy_write(self, name, *args):
        max_writers[name] = int(
            spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        )
        return original_write(self, name, *args)

    max_writers = {}
    original_write = type(folder).write
    monkeypatch.setattr(type(folder), "write", spy_write)
    # One line is deliberately missing a field so that it is quarantined.
    (files / "1.csv").write_text("a,b\n1,2\n3\n4,5\n")
    result = load_inferred_folder(spark, str(files), folder)
    assert (result.rows.count(), result.quarantine.count()) == (4, 1)
    assert max_writers["delivery"] > 3
