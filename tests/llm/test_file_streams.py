import gzip
import random
from hashlib import file_digest, sha256

import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from tests.comparing import records
from tractwise.llm.file_streams import parse_files
from tractwise.session import session_settings

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.mark.parametrize("most_tasks", ["1", "100"])
def test_preserves_arbitrary_bytes_with_small_batches(spark, tmp_path, most_tasks):
    rng = random.Random(3)
    # Synthetic bytes with many complete and partial line terminators.
    contents = {
        "line ends": bytes(rng.choices(b"\r\n\x00\xff", k=300_000)),
        "noise.gz": rng.randbytes(600_000),
        "packed.warc.gz": gzip.compress(rng.randbytes(200_000)),
        "é + 100%": b"open\r",
        "closed": b"closed\r\n",
        "blank": b"\r\n" * 200,
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)

    def hash_files(files):
        for path, stream in files:
            digest = file_digest(stream, "sha256").hexdigest()
            yield pa.record_batch(
                {"name": [path.rpartition("/")[2]], "digest": [digest]}
            )

    settings = {
        MAX_PARTITION_BYTES_KEY: "4096",
        "spark.sql.files.maxPartitionNum": most_tasks,
        "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
    }
    with session_settings(spark, settings):
        schema = StructType.fromDDL("name string, digest string")
        result_df = parse_files(spark, str(tmp_path), hash_files, schema)
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == "4096"
    expected = [
        (name, sha256(content).hexdigest()) for name, content in contents.items()
    ]
    assert sorted(records(result_df)) == sorted(expected)
