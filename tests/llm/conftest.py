import pyarrow.parquet as pq
import pytest

from tests.support import get_sample_folder


@pytest.fixture
def corpus(frame):
    """Build a documents DataFrame from texts, with `doc_id` starting at 0."""
    return lambda *texts: frame("doc_id long, text string", *enumerate(texts))


@pytest.fixture(scope="session")
def sample():
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def sample_documents(sample):
    return pq.read_table(f"{sample}/documents.parquet").to_pylist()
