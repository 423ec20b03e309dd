import pytest

from tests.support.rows import read_rows


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure("spark.sql.shuffle.partitions", 3)
    configure("spark.sql.leafNodeDefaultParallelism", 2)


@pytest.fixture(scope="session")
def sample_texts(sample_store):
    return {row["doc_id"]: row["text"] for row in read_rows(sample_store, "documents")}


@pytest.fixture(scope="session")
def sample_labels(sample_store):
    return {row["doc_id"]: row for row in read_rows(sample_store, "labels")}
