"""Intermediate results, kept in the shared folder `spark.checkpoint.dir` so that they outlive executors."""

import atexit
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hazeline.sources.folders import Folder


def _create_local_root(master: str) -> str:
    """Create a temporary directory for a local-mode session. It is deleted when the process exits."""
    if not re.fullmatch(r"local(\[.*])?", master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="hazeline-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
        or _create_local_root(sc.master)
    )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory, for output that the caller reads later."""
    return f"{get_shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_path(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique path in the shared directory and delete it when the context exits."""
    root = Folder(spark, get_shared_root(spark))
    name = root.reserve(f"{purpose}-")
    try:
        yield root.child(name)
    finally:
        root.remove_own(name)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to truncate its lineage."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()
