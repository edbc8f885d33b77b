"""Plain Parquet table I/O. Each table in a data directory is a file or directory named `<name>.parquet`."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from hazeline.operators.selection import exclude_countries
from hazeline.schemas import TABLE_SCHEMAS
from hazeline.sources.folders import Folder

# Cap the micro-batch size so that a crash while processing a backlog replays only one batch.
BYTES_PER_BATCH = 4 << 30


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_analysis_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read observations for analysis, filtering out the excluded countries."""
    return exclude_countries(read_table(spark, data_dir, "observations"))


def append_parquet(df: DataFrame, path: str, write_id: str | None = None) -> None:
    """Atomically append `df` as a new subdirectory. A no-op if `write_id` has already been written.

    With Spark's append mode, concurrent jobs could delete each other's temporary files.
    """
    Folder(df.sparkSession, path).create_once(
        f"write=w{write_id or uuid.uuid4().hex}", df.write.parquet
    )


def snapshot_reader(spark: SparkSession, schema: str | StructType) -> DataFrameReader:
    """Return a reader for a snapshot of the files currently in a directory.

    Within a query, Spark treats scans with the same path and options as identical, regardless of when their files
    were listed. A unique option prevents that reuse.
    """
    return spark.read.schema(schema).option("snapshot", uuid.uuid4().hex)


def scan_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file, or a directory recursively."""
    return snapshot_reader(spark, schema).parquet(path, recursiveFileLookup=True)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream a Parquet file, or a directory recursively, including existing data."""
    # By default, Spark silently skips files over a week older than the newest one, such as restored files.
    options = {"recursiveFileLookup": True, "maxFileAge": "1000000d", **(options or {})}
    if "maxFilesPerTrigger" not in options:
        options.setdefault("maxBytesPerTrigger", BYTES_PER_BATCH)
    reader = spark.readStream.schema(schema).options(**options)
    # The file stream source rejects a single file path but accepts a glob pattern that matches it.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table with its declared schema."""
    return stream_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])
