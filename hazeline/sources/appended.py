"""Append-only tables that streams write to while batch jobs read them."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from hazeline.functions.clock import timestamp_to_utc_date
from hazeline.schemas import OBSERVATIONS_SCHEMA
from hazeline.sources.folders import Folder
from hazeline.sources.tables import snapshot_reader

# A table with one of these columns is partitioned by that column's UTC date.
_RECORD_TIME_COLUMNS = ("ts", "msg_ts", "completed_at")
HISTORY = "history"


class AppendTable(Protocol):
    def append(self, df: DataFrame, stream_id: str, batch_id: int) -> bool:
        """Append a micro-batch idempotently and return whether `df` was evaluated."""

    def streams(self) -> set[str]:
        """Return the IDs of the streams known to have appended to the table."""

    def read(self) -> DataFrame:
        """Read the current contents of the table."""


def _move_files_into_table(
    table_folder: Folder, batch_dir: str, partition_dir: str = ""
) -> None:
    for name in table_folder.names(f"{batch_dir}/{partition_dir}"):
        if name.startswith("day="):
            _move_files_into_table(table_folder, batch_dir, f"{name}/")
        elif name.startswith("part-"):
            table_folder.move(
                f"{batch_dir}/{partition_dir}{name}", f"{partition_dir}{name}"
            )


class FolderTable:
    """A plain Parquet table, partitioned by day if it has a record timestamp column.

    Spark's built-in file sink tracks its files in an ever-growing metadata log, which prevents compaction. Instead,
    each batch is staged and renamed to `_batches/<stream_id>.<batch_id>`, and its files are then moved into the table.
    The emptied directory acts as a commit marker, so replaying the batch is a no-op.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str = OBSERVATIONS_SCHEMA
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._folder = Folder(spark, path)

    def load_history(self, df: DataFrame) -> None:
        """Backfill rows that predate the stream. Raise `FileExistsError` if history was already loaded."""
        rebalanced_df = (
            df.withColumn("day", timestamp_to_utc_date())
            .hint("rebalance", "day")
            .drop("day")
        )
        if not self.append(rebalanced_df, HISTORY, 0):
            raise FileExistsError(f"{self.path} has its history already")

    def append(self, df: DataFrame, stream_id: str, batch_id: int) -> bool:
        marker, previous_marker = (
            f"_batches/{stream_id}.{number}" for number in (batch_id, batch_id - 1)
        )
        partition_columns = {
            "day": timestamp_to_utc_date(name)
            for name in _RECORD_TIME_COLUMNS
            if name in df.columns
        }
        is_new = not self._folder.has(marker)
        self._folder.create_once(
            marker,
            df.withColumns(partition_columns)
            .write.partitionBy(*partition_columns)
            .parquet,
        )
        _move_files_into_table(Folder(self.spark, self.path), marker)
        # A stream only ever replays its latest batch, so the previous marker is no longer needed.
        if self._folder.made(previous_marker):
            self._folder.remove_own(previous_marker)
        return is_new

    def streams(self) -> set[str]:
        return {name.rpartition(".")[0] for name in self._folder.names("_batches")} - {
            HISTORY
        }

    def refresh(self) -> None:
        """Refresh table metadata after files change. A no-op here, as Spark caches none for a plain directory."""

    def read(self) -> DataFrame:
        """Read a snapshot. Files are listed once, so every action on the result sees the same rows."""
        if not self._folder.has(""):
            raise FileNotFoundError(f"{self.path} holds no table")
        return snapshot_reader(self.spark, self.schema).parquet(self.path).drop("day")


class CatalogTable(FolderTable):
    """A Parquet observations table in the session's catalog, partitioned by `day`."""

    def __init__(self, spark: SparkSession, name: str, create: bool = True) -> None:
        sql_args = {"name": name}
        ddl = f"({OBSERVATIONS_SCHEMA}, day date) USING parquet PARTITIONED BY (day)"
        if create:
            spark.sql(f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) {ddl}", sql_args)
        details = {
            row[0]: row[1]
            for row in spark.sql(
                "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", sql_args
            ).collect()
        }
        partition_columns = [
            column.name
            for column in spark.catalog.listColumns(name)
            if column.isPartition
        ]
        if details["Provider"].lower() != "parquet" or partition_columns != ["day"]:
            raise ValueError(
                f"{name} is not a Parquet table that is partitioned by day"
            )
        super().__init__(spark, details["Location"])
        self.name = name
        self._registered: list[str] = []

    def append(self, df: DataFrame, stream_id: str, batch_id: int) -> bool:
        is_new = super().append(df, stream_id, batch_id)
        self.refresh()
        return is_new

    def refresh(self) -> None:
        if (entries := self._folder.names()) != self._registered:
            self.spark.catalog.recoverPartitions(self.name)
            self._registered = entries
        self.spark.catalog.refreshTable(self.name)

    def read(self) -> DataFrame:
        """Read a snapshot. Catalog scans relist files on every action, so files written later are filtered out."""
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        mtime_expr = "unix_micros(_metadata.file_modification_time)"
        max_mtime = df.selectExpr(f"coalesce(max({mtime_expr}), 0)").first()[0]
        return df.filter(f"{mtime_expr} <= {max_mtime}").drop("day")


class DeltaTable:
    """A Delta Lake table in the session's catalog, created on first append. Requires the Delta package."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.name = name

    def append(self, df: DataFrame, stream_id: str, batch_id: int) -> bool:
        """Append a micro-batch. Delta skips batches that are already committed, but `df` is always evaluated."""
        df.persist().count()
        try:
            df.write.saveAsTable(
                self.name, "delta", "append", txnAppId=stream_id, txnVersion=batch_id
            )
        finally:
            df.unpersist()
        return True

    def streams(self) -> set[str]:
        return set()

    def read(self) -> DataFrame:
        return self.spark.table(self.name)


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    """Read observations from a directory written by ingestion, a backfill, compaction or a plain Parquet write."""
    return FolderTable(spark, path).read()
