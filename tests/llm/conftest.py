from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.made_up import write_edge_case_corpus
from tractwise.llm import joins


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory) -> str:
    """Write a small corpus with null, empty, long and duplicate texts and colliding columns."""
    output_dir = tmp_path_factory.mktemp("corpus")
    write_edge_case_corpus(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(corpus_dir, tmp_path_factory) -> str:
    """Write empty tables with the same schemas as those in ``corpus_dir``."""
    output_dir = tmp_path_factory.mktemp("empty")
    for path in Path(corpus_dir).iterdir():
        pq.write_table(pq.read_schema(path).empty_table(), output_dir / path.name)
    return str(output_dir)


@pytest.fixture(scope="session")
def documents(corpus_dir) -> dict[int, dict]:
    rows = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}


@pytest.fixture
def nothing_broadcast(monkeypatch):
    """Set the broadcast threshold to zero so every size-checked table is too large to broadcast."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
