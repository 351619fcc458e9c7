import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def folder(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def stored(folder) -> list[dict]:
    """The rows of the documents table, sorted by doc_id."""
    return pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pylist()
