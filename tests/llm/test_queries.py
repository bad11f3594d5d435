"""Test the queries against their reference SQL and on empty tables."""

import pytest

from tests.comparing import assert_matches_sql
from tractwise.llm import queries, queries_sql

QUERIES_WITH_SQL = {
    queries.warc_round_trip: queries_sql.WARC_ROUND_TRIP,
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
    queries.near_duplicate_documents: queries_sql.NEAR_DUPLICATE_DOCUMENTS,
    queries.near_duplicate_embeddings: queries_sql.NEAR_DUPLICATE_EMBEDDINGS,
}
QUERIES_WITHOUT_SQL = [
    queries.personal_data,
    queries.language_model_scores,
    queries.source_mix,
    queries.document_languages,
    queries.toxic_documents,
]


@pytest.mark.parametrize("tables_in", ["data_dir", "corpus_dir"])
@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, tables_in):
    input_dir = request.getfixturevalue(tables_in)
    assert_matches_sql(query(spark, input_dir), QUERIES_WITH_SQL[query], input_dir)


@pytest.mark.parametrize(
    "query", [*QUERIES_WITH_SQL, *QUERIES_WITHOUT_SQL], ids=lambda query: query.__name__
)
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
