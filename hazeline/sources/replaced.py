"""Plain Parquet tables with full or per-partition overwrite, readable by any Parquet reader.

Spark's overwrite mode deletes before it writes, so a job that fails in between loses the table. Instead, new rows
are written to a hidden staging directory and only then renamed into place. Replaced files are deleted if the current
run wrote them. Files from earlier runs are archived under `_replaced`, which readers skip; configure a retention
policy for that directory.

A table supports one writer at a time. As with any plain Parquet table, a scan that overlaps an overwrite must be
retried.
"""

import json
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from hazeline.operators.joins import null_safe_join_condition
from hazeline.sources.folders import Folder
from hazeline.sources.tables import snapshot_reader

# Spark's placeholder for a null value in a partition directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Preserves the schema of an empty table and the type of the partition column.
_SCHEMA_FILE = "_schema.json"
_STAGING_DIR = "_drafts/incoming"


class OverwriteTable:
    """A Parquet table at `path`, optionally partitioned by the `partition_by` column.

    `schema` is only required to read a table that was not written by this class.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        schema: str | None = None,
    ) -> None:
        self.spark = spark
        self.partition_by = partition_by
        self._declared = schema
        self._folder = Folder(spark, path)

    def exists(self) -> bool:
        """Return whether the initial write has completed."""
        return self._folder.has(_SCHEMA_FILE)

    def _schema(self) -> StructType:
        if self._declared:
            return StructType.fromDDL(self._declared)
        if not self.exists():
            raise FileNotFoundError(f"{self._folder.path} holds no table")
        return StructType.fromJson(json.loads(self._folder.read_text(_SCHEMA_FILE)))

    def parts(self, subdir: str = "") -> list[str]:
        """List partition directory names, such as `day=2024-03-18`, or data file names if unpartitioned."""
        prefix = f"{self.partition_by}=" if self.partition_by else "part-"
        return [name for name in self._folder.names(subdir) if name.startswith(prefix)]

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        schema = self._schema()
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = snapshot_reader(self.spark, schema).option(
            "basePath", self._folder.path
        )
        return reader.parquet(*paths).select(*schema.names)

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self._scan([self._folder.path])

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the partitions that `rows` would be written to."""
        values = rows.select(col(self.partition_by).cast("string")).distinct().collect()
        return {
            f"{self.partition_by}={value or _NULL_PARTITION}" for (value,) in values
        }

    def read_partitions(self, partitions: set[str]) -> DataFrame:
        """Read the given partitions without listing or scanning others. Writer only: completes any pending commit."""
        self._finish_swap()
        return self._scan(
            [
                self._folder.child(name)
                for name in self.parts()
                if unquote(name) in partitions
            ]
        )

    def stage(self, rows: DataFrame) -> str:
        """Write `rows` to a hidden staging directory without repartitioning, and return its relative path."""
        staged_dir = self._folder.reserve("_drafts/")
        rows.write.parquet(
            self._folder.child(staged_dir), partitionBy=self.partition_by
        )
        if (
            not self.exists()
            or self._schema().simpleString() != rows.schema.simpleString()
        ):
            self._folder.create_text(f"{staged_dir}/{_SCHEMA_FILE}", rows.schema.json())
        return staged_dir

    def count_staged(self, staged_dir: str) -> int:
        """Read back the staged data and return its row count."""
        return (
            self.spark.read.parquet(self._folder.child(staged_dir)).count()
            if self.parts(staged_dir)
            else 0
        )

    def take_over(self, staged_dir: str, keep_others: bool = False) -> None:
        """Commit staged data. With `keep_others`, existing partitions that have no staged data are preserved."""
        self._finish_swap()
        if not keep_others:
            self._set_aside(set(self.parts()) - set(self.parts(staged_dir)))
        self._folder.move(staged_dir, _STAGING_DIR)
        self._finish_swap()

    def _finish_swap(self) -> None:
        """Move staged data into the table. If a writer fails partway, the next one completes the commit."""
        if self._folder.has(_STAGING_DIR):
            for name in self.parts(_STAGING_DIR) + [_SCHEMA_FILE] * self._folder.has(
                f"{_STAGING_DIR}/{_SCHEMA_FILE}"
            ):
                self._set_aside([name] * self._folder.has(name))
                self._folder.move(f"{_STAGING_DIR}/{name}", name)
            self._set_aside([_STAGING_DIR])

    def _set_aside(self, names: Iterable[str]) -> None:
        for name in names:
            if self._folder.made(name):
                self._folder.remove_own(name)
            else:
                self._folder.move(
                    name, f"_replaced/{datetime.now(UTC):%Y-%m-%d/%H%M%S.%f}/{name}"
                )

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance by the partition column to avoid small files. AQE still splits large partitions across tasks."""
        return rows.hint("rebalance", self.partition_by) if self.partition_by else rows

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with `rows`."""
        self.take_over(self.stage(self._gathered(rows)))

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in `rows`."""
        self.take_over(self.stage(self._gathered(rows)), keep_others=True)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions affected by `updates_df` with `merge_fn(existing_df, updates_df)`.

        `updates_df` is evaluated more than once, so it should be cached or checkpointed.
        """
        self._finish_swap()
        if not self.exists():
            self.replace(merge_fn(updates_df.limit(0), updates_df))
        elif affected_partitions := self.partitions_of(updates_df):
            self.replace_partitions(
                merge_fn(self.read_partitions(affected_partitions), updates_df)
            )

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Insert `updates_df`, replacing existing rows with matching keys. This operation is idempotent."""

        def merge_by_key(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            existing_df = existing_df.alias("stored")
            new_df = new_df.alias("new")
            return existing_df.join(
                new_df, null_safe_join_condition("stored", "new", keys), "anti"
            ).unionByName(new_df)

        self.merge(updates_df, merge_by_key)
