"""Persistent collector state: planned sweeps, all requests and responses, and published chunks.

    <log>/planned/      sweep_id and step
    <log>/visits/       one directory per chunk of points, partitioned by `sent`
    <log>/published/    totals for each published chunk

Chunk names start with their minimum and maximum sweep IDs, so a run reads only the chunks for its own sweeps.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce

from hazeline.plans.sweep_status import compute_sweep_totals, with_summary
from hazeline.sources.folders import Folder
from hazeline.sources.providers import POINT_KEY
from hazeline.sources.tables import append_parquet, snapshot_reader

_CALL_TYPE = """struct<outcome: string, http_status: int, payload: string, error: string, bad_body: string,
    requested_at: timestamp, ended_at: timestamp>"""
_VISITS_SCHEMA = f"""sweep_id bigint, point_no bigint, lat double, lon double, pollution {_CALL_TYPE}, weather {_CALL_TYPE},
    msg_key string, requested_at timestamp, ended_at timestamp, sent boolean"""
_TOTALS_SCHEMA = "sweep_id bigint, messages bigint, skipped bigint, started_at timestamp, finished_at timestamp"


class CollectorLog:
    """Append-only Parquet tables of collector state. Concurrent runs are safe if they process different sweeps."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)

    def _scan(
        self, table: str, schema: str, subfolders: list[str] | None = None
    ) -> DataFrame:
        empty_df = self.spark.createDataFrame([], schema).limit(0)
        if subfolders == [] or not self._folder.has(table):
            return empty_df
        base_path = self._folder.child(table)
        reader = snapshot_reader(self.spark, schema).option("basePath", base_path)
        return reader.parquet(
            *(f"{base_path}/{name}" for name in subfolders or [""])
        ).select(*empty_df.columns)

    def add_planned(self, sweeps: DataFrame) -> None:
        """Record sweeps before they start."""
        append_parquet(
            sweeps.selectExpr("bigint(sweep_id)", "double(step)"),
            self._folder.child("planned"),
        )

    def add_chunk(self, visits: DataFrame, first_sweep: int, last_sweep: int) -> str:
        """Write `visits` atomically, which triggers its API calls, and return the chunk name."""
        chunk = f"{first_sweep}_{last_sweep}_{uuid.uuid4().hex}"
        self._folder.create_once(
            f"visits/chunk={chunk}", visits.write.partitionBy("sent").parquet
        )
        return chunk

    def mark_published(self, chunk: str) -> None:
        """Mark a chunk as published so that its totals are included in `sweeps`."""
        self._folder.create_once(
            f"published/chunk={chunk}",
            compute_sweep_totals(self.visits([chunk])).write.parquet,
        )

    def is_published(self, chunk: str) -> bool:
        return self._folder.has(f"published/chunk={chunk}")

    def chunks(self, first_sweep: int, last_sweep: int) -> list[str]:
        """List the stored chunks whose sweep ID range overlaps the given range."""
        parsed_names = (
            name.removeprefix("chunk=").split("_")
            for name in self._folder.names("visits")
        )
        return [
            "_".join(parts)
            for parts in parsed_names
            if int(parts[0]) <= last_sweep and first_sweep <= int(parts[1])
        ]

    def planned(self) -> DataFrame:
        """Return every started sweep with its `step`."""
        return self._scan("planned", "sweep_id bigint, step double").distinct()

    def visits(self, chunks: list[str] | None = None) -> DataFrame:
        """Return one row per fetch of a point, with its `pollution` call and its `weather` call, if any."""
        return self._scan(
            "visits",
            _VISITS_SCHEMA,
            None if chunks is None else [f"chunk={chunk}" for chunk in chunks],
        )

    def points(self) -> DataFrame:
        """Return each requested point and whether any attempt was `sent`, as input for `sweep_status.backlog`."""
        return self.visits().groupBy(*POINT_KEY).agg(bool_or("sent").alias("sent"))

    def calls(self, endpoint: str) -> DataFrame:
        """Return the timestamped `pollution` or `weather` calls as a call table, for status reports and replay."""
        timed_calls = (
            self.visits()
            .select(*POINT_KEY, "lat", "lon", f"{endpoint}.*")
            .filter("requested_at IS NOT NULL")
        )
        response_exprs = [
            "http_status",
            "coalesce(payload, bad_body) AS body",
            "error AS error_text",
        ]
        return timed_calls.selectExpr(
            *POINT_KEY, "lat", "lon", "requested_at", "ended_at", *response_exprs
        )

    def failed_points(self) -> DataFrame:
        """Return the points that produced no message, with the failed `endpoint` and the `cause`."""
        failed = (
            self.visits()
            .filter("NOT sent")
            .withColumn("last_call", coalesce("weather", "pollution"))
        )
        return failed.selectExpr(
            *POINT_KEY,
            "lat",
            "lon",
            "requested_at",
            "ended_at",
            "IF(weather IS NULL, 'pollution', 'weather') AS endpoint",
            """CASE WHEN last_call.http_status IS NULL THEN 'no_response'
                WHEN last_call.outcome = 'empty' THEN 'no_payload'
                WHEN last_call.http_status = 200 THEN 'bad_payload'
                ELSE 'error_status' END AS cause""",
            "last_call.http_status",
            "last_call.error",
        )

    def sweeps(self) -> DataFrame:
        """Aggregate published chunks per sweep: messages, skipped points, start, end, duration and summary."""
        agg_funcs = {
            "messages": F.sum,
            "skipped": F.sum,
            "started_at": F.min,
            "finished_at": F.max,
        }
        by_sweep = self._scan("published", _TOTALS_SCHEMA).groupBy("sweep_id")
        return with_summary(
            by_sweep.agg(
                *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
            )
        )
