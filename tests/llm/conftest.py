"""Fixtures for the sample corpus."""

import duckdb
import pyarrow.parquet as pq
import pytest

from assaygrid.llm.corpus import SCHEMAS


@pytest.fixture(scope="session")
def documents(tables) -> list[dict]:
    """Return the sample documents sorted by ``doc_id``."""
    return pq.read_table(f"{tables}/documents.parquet").sort_by("doc_id").to_pylist()


@pytest.fixture(scope="session")
def corpus_database(tables):
    """Return a DuckDB connection with a view for each corpus table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{tables}/{name}.parquet").create_view(name)
    return connection
