"""Check that corpus queries with a SQL equivalent return the same result as that SQL."""

import pytest

from cardsignal.llm import queries
from cardsignal.llm.corpus import CORPUS_SCHEMAS
from tests.comparing import assert_matches_sql

SQL_BY_QUERY = {
    queries.nearest_embeddings: queries.NEAREST_EMBEDDINGS_SQL,
    queries.benchmark_overlap: queries.BENCHMARK_OVERLAP_SQL,
    queries.near_duplicates: queries.NEAR_DUPLICATES_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(
        query(spark, data_dir), SQL_BY_QUERY[query], data_dir, CORPUS_SCHEMAS
    )
