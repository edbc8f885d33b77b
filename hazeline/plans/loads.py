"""Idempotent batch loads: daily backfills, reading upserts and incremental aggregates."""

from datetime import UTC, date, datetime, time, timedelta
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from hazeline import sql_fragments as sql
from hazeline.functions.clock import epoch_to_utc_date, timestamp_to_utc_date
from hazeline.functions.means import merge_mean_states, rounded_mean, tally
from hazeline.operators.messages import to_readings
from hazeline.operators.selection import filter_not_null
from hazeline.sources.replaced import OverwriteTable
from hazeline.sources.tables import read_analysis_observations, read_table
from hazeline.sources.topics import Topic, open_retained_topic
from hazeline.workspace import checkpoint, new_scratch_path

READING_KEY = ["lat", "lon", "pollution_dt"]
# Versions of a reading are compared by these columns, in order; the greatest is the current version.
VERSION_ORDER = ["ts", "pm10", "no2", "country"]
# Inclusive date ranges of the monthly loads that delivered the stored history.
MONTHLY_LOADS = (
    (None, date(2024, 1, 31)),
    (date(2024, 2, 1), date(2024, 2, 29)),
    (date(2024, 3, 1), None),
)


def filter_date_range(
    df: DataFrame, timestamp_col: str, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Filter to an inclusive UTC date range; both bounds are optional. The predicate is pushed down to the scan."""
    if start_date:
        df = df.filter(col(timestamp_col) >= datetime.combine(start_date, time(), UTC))
    if end_date:
        df = df.filter(
            col(timestamp_col)
            < datetime.combine(end_date + timedelta(days=1), time(), UTC)
        )
    return df


def backfill(
    topic: Topic,
    target_path: str,
    start_date: date | None = None,
    end_date: date | None = None,
) -> OverwriteTable:
    """Replay the messages in a date range into daily partitions, leaving other partitions unchanged."""
    readings = to_readings(
        filter_date_range(topic.read(), "msg_ts", start_date, end_date)
    )
    table = OverwriteTable(readings.sparkSession, target_path, partition_by="day")
    table.replace_partitions(readings.withColumn("day", timestamp_to_utc_date()))
    return table


def get_latest_versions(readings: DataFrame) -> DataFrame:
    """Return the latest version of each reading, with its measurement date as `day`."""
    other_cols = readings.drop(*READING_KEY, *VERSION_ORDER).columns
    latest = filter_not_null(readings, *READING_KEY).groupBy(*READING_KEY)
    latest = latest.agg(F.max(struct(*VERSION_ORDER, *other_cols)).alias("version"))
    return latest.select(*READING_KEY, "version.*", epoch_to_utc_date().alias("day"))


class CurrentReadings:
    """A table with one version per location and reading time. `action` records each row's merge outcome."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = OverwriteTable(spark, path, partition_by="day")

    def start_from(self, readings: DataFrame) -> None:
        """Overwrite the table with the latest versions of `readings`."""
        self.table.replace(
            get_latest_versions(readings).withColumn("action", lit("kept"))
        )

    def merge(self, readings: DataFrame) -> None:
        """Upsert readings, updating only stored rows with an earlier `ts`. Only changed partitions are rewritten."""
        incoming = checkpoint(get_latest_versions(readings))
        partitions = self.table.partitions_of(incoming)
        existing = self.table.read_partitions(partitions).selectExpr(
            *READING_KEY, "ts AS stored_ts", "action"
        )
        changes = checkpoint(
            incoming.join(existing, READING_KEY, "left")
            .filter("action IS NULL OR ts > stored_ts")
            .selectExpr(
                *incoming.columns,
                "IF(action IN ('kept', 'updated'), 'updated', 'inserted') AS action",
            )
        )
        if not changes.isEmpty():
            self.table.upsert(changes, READING_KEY)

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        return self.table.read().drop("day")


class CountryTotals:
    """Row counts and partial PM10 aggregates per country, with each load applied exactly once."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = OverwriteTable(spark, path, partition_by="load")

    def add(self, load_id: str, df: DataFrame) -> bool:
        """Add the totals of `df` unless `load_id` was already applied. Return whether the load was new.

        Each load's totals are stored in their own small partition, so a crash cannot lose or double-count them.
        """
        if f"load={load_id}" in map(unquote, self.table.parts()):
            return False
        totals = df.groupBy("country").agg(
            count("*").alias("row_count"), tally("pm10").alias("pm10")
        )
        self.table.replace_partitions(totals.withColumn("load", lit(load_id)))
        return True

    def means(self) -> DataFrame:
        """Return counts and rounded mean PM10 per country across all loads added so far."""
        by_country = self.table.read().groupBy("country")
        return by_country.agg(
            F.sum("row_count").alias("row_count"),
            merge_mean_states("pm10").alias("pm10"),
        ).select(
            "country",
            "row_count",
            col("pm10.n").alias("pm10_count"),
            rounded_mean("pm10").alias("pm10"),
        )


def backfill_daily_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the whole topic into daily partitions, reload the latest day, and summarise by day and country."""
    topic = open_retained_topic(spark, data_dir)
    target_path = new_scratch_path(spark, "daily")
    latest_day = backfill(topic, target_path).read().agg(F.max("day")).first()[0]
    readings = backfill(topic, target_path, latest_day, latest_day).read()
    return readings.groupBy("day", "country").agg(
        count("*").alias("row_count"),
        F.sum("pm10").alias("pm10_sum"),
        F.min("pollution_dt").alias("first_dt"),
        F.max("pollution_dt").alias("last_dt"),
    )


def upsert_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic into the stored history twice, to exercise idempotency, and return the current readings."""
    columns = [*READING_KEY, "ts", "country", "pm10", "no2"]
    current = CurrentReadings(spark, new_scratch_path(spark, "current"))
    current.start_from(read_table(spark, data_dir, "observations").select(*columns))
    updates = to_readings(open_retained_topic(spark, data_dir).read(), columns)
    current.merge(updates)
    current.merge(updates)
    return current.read().select(*columns, "action")


def incremental_country_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country means after each monthly load. The last load is delivered twice."""
    totals = CountryTotals(spark, new_scratch_path(spark, "totals"))
    observations = read_analysis_observations(spark, data_dir)
    loads = list(enumerate(MONTHLY_LOADS, start=1))
    means_by_load = {}
    for load_no, date_range in [*loads, loads[-1]]:
        totals.add(
            f"load-{load_no}", filter_date_range(observations, "ts", *date_range)
        )
        means_by_load[load_no] = totals.means().select(
            lit(load_no).alias("load_no"), "*"
        )
    return reduce(DataFrame.union, means_by_load.values())


BACKFILL_DAILY_FOLDERS_SQL = f"""
SELECT {sql.RECORD_DAY} AS day, country, count(*) AS row_count, sum(pm10) AS pm10_sum,
    min(pollution_dt) AS first_dt, max(pollution_dt) AS last_dt
FROM {sql.READINGS} GROUP BY ALL
"""


def _latest_versions_sql(relation: str) -> str:
    return f"""(
        SELECT DISTINCT ON (lat, lon, pollution_dt) lat, lon, pollution_dt,
            struct_pack(ts, country, pm10, no2) AS version
        FROM {relation} WHERE {sql.all_not_null(*READING_KEY)}
        ORDER BY ts DESC, pm10 DESC NULLS LAST, no2 DESC NULLS LAST, country DESC NULLS LAST)"""


UPSERT_READINGS_SQL = f"""
SELECT lat, lon, pollution_dt, unnest(if(action = 'kept', stored, offered)), action
FROM (SELECT lat, lon, pollution_dt, s.version AS stored, o.version AS offered,
        CASE WHEN s.version IS NULL THEN 'inserted' WHEN o.version.ts > s.version.ts THEN 'updated'
            ELSE 'kept' END AS action
      FROM {_latest_versions_sql("observations")} s FULL JOIN {_latest_versions_sql(sql.READINGS)} o USING (lat, lon, pollution_dt))
"""

INCREMENTAL_COUNTRY_MEANS_SQL = f"""
SELECT load_no, country, count(*) AS row_count, count(pm10) AS pm10_count, {sql.mean_to_tenth("pm10")} AS pm10
FROM {sql.ANALYSIS_OBSERVATIONS}
JOIN (VALUES (1, DATE '2024-02-01'), (2, DATE '2024-03-01'), (3, DATE 'infinity')) loads(load_no, until)
    ON {sql.RECORD_DAY} < until
GROUP BY 1, 2
"""
