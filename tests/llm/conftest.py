"""Fixtures that expose the sample corpus as rows and as SQL views."""

import duckdb
import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_docs(sample_dir) -> list[dict]:
    """Return the sample documents sorted by ``doc_id``."""
    return (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )


@pytest.fixture(scope="session")
def corpus_sql(sample_dir) -> duckdb.DuckDBPyConnection:
    """Create an in-process DuckDB connection with views over the sample corpus."""
    conn = duckdb.connect()
    for name in ("documents", "pages"):
        conn.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
    return conn
