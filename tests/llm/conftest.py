import pyarrow.parquet as pq
import pytest


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure(
        {"spark.sql.shuffle.partitions": 3, "spark.sql.leafNodeDefaultParallelism": 3}
    )


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample(data_dir) -> list[dict]:
    """Return the sample documents sorted by doc_id."""
    return pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()
