"""Test that queries expressible in SQL return the same rows as their reference SQL in DuckDB."""

import duckdb
import pyarrow as pa
import pytest

from hashmark.llm import plain_sql, queries
from tests.support import assert_same_rows, get_data_dir

REFERENCE_SQL = {
    queries.repeated_passages: plain_sql.REPEATED_PASSAGES_SQL,
    queries.similar_documents: plain_sql.SIMILAR_DOCUMENTS_SQL,
    queries.similar_vectors: plain_sql.SIMILAR_VECTORS_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, query):
    data_dir = get_data_dir("sf0.01")
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        assert_same_rows(
            query(spark, data_dir), pa.table(connection.sql(REFERENCE_SQL[query]))
        )
