"""Streaming aggregations over event-time windows.

Readings arrive days late and messages backfill weeks of hourly data, so by default there is no watermark and
the state holds every window. Passing `lateness`, such as "30 days", bounds the state and drops older data.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lag, unix_micros, window
from pyspark.sql.streaming import StreamingQuery

from hazeline import sql_fragments as sql
from hazeline.functions.clock import epoch_to_timestamp, timestamp_to_utc_date
from hazeline.functions.means import mean, is_mean_above, tally
from hazeline.operators.grid import degree_cell
from hazeline.operators.messages import decode_messages
from hazeline.operators.selection import filter_not_null
from hazeline.schemas import PM10_LIMIT
from hazeline.session import build_stream_session
from hazeline.sources.replaced import OverwriteTable
from hazeline.sources.topics import Topic, open_retained_topic
from hazeline.streaming.running import (
    CATCH_UP_TRIGGER,
    DEFAULT_TRIGGER,
    parse_analysed_stream,
    start_aggregate_sink,
    await_all_queries,
)
from hazeline.workspace import new_scratch_path

SESSION_GAP_MINUTES = 30


def _with_event_time(readings: DataFrame, lateness: str | None) -> DataFrame:
    timestamped = readings.withColumn("taken_at", epoch_to_timestamp())
    return timestamped.withWatermark("taken_at", lateness) if lateness else timestamped


def _start_upsert_by_day(
    aggregates: DataFrame,
    keys: list[str],
    start_column: str,
    target: str,
    checkpoint: str,
    trigger: str,
) -> StreamingQuery:
    """Upsert changed windows into a table partitioned by day, so that each micro-batch rewrites few partitions."""
    table = OverwriteTable(aggregates.sparkSession, target, partition_by="day")
    updates = aggregates.select(
        *keys,
        col("window.start").alias(start_column),
        *aggregates.drop("window", *keys).columns,
    )
    updates = updates.withColumn("day", timestamp_to_utc_date(start_column))
    return start_aggregate_sink(
        updates,
        "update",
        lambda batch_df: table.upsert(batch_df, [*keys, start_column]),
        checkpoint,
        trigger,
    )


def start_hourly_means(
    topic: Topic,
    target: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    lateness: str | None = None,
) -> StreamingQuery:
    """Upsert pollution means per country and UTC hour into `target`. A late reading updates its stored hour."""
    readings = _with_event_time(
        parse_analysed_stream(topic, "pollution_dt", "pm10", "no2"), lateness
    )
    hourly_stats = readings.groupBy("country", window("taken_at", "1 hour")).agg(
        count("*").alias("reading_count"),
        avg("pm10").alias("mean_pm10"),
        avg("no2").alias("mean_no2"),
        F.max("pm10").alias("max_pm10"),
    )
    return _start_upsert_by_day(
        hourly_stats, ["country"], "hour_start", target, checkpoint, trigger
    )


def read_hourly_means(spark: SparkSession, target: str) -> DataFrame:
    """Read the table written by `start_hourly_means`."""
    return OverwriteTable(spark, target).read().drop("day")


def start_sliding_windows(
    topic: Topic,
    target: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    lateness: str | None = None,
) -> StreamingQuery:
    """Upsert PM10 totals per one-degree cell into `target`, over 24-hour windows that slide every six hours."""
    readings = filter_not_null(
        parse_analysed_stream(topic, "lat", "lon", "pollution_dt", "pm10"),
        "lat",
        "lon",
        "pm10",
    )
    windows = _with_event_time(readings, lateness).groupBy(
        *degree_cell(), window("taken_at", "24 hours", "6 hours")
    )
    totals = windows.agg(tally("pm10").alias("pm10"))
    return _start_upsert_by_day(
        totals, ["lat_deg", "lon_deg"], "window_start", target, checkpoint, trigger
    )


def read_exceedances(
    spark: SparkSession, target: str, threshold: float = PM10_LIMIT
) -> DataFrame:
    """Return stored windows whose mean PM10 currently exceeds `threshold`. Later readings can clear an exceedance."""
    windows = (
        OverwriteTable(spark, target).read().filter(is_mean_above("pm10", threshold))
    )
    return windows.select(
        "lat_deg",
        "lon_deg",
        "window_start",
        col("pm10.n").alias("reading_count"),
        mean("pm10").alias("mean_pm10"),
    )


def start_feed_activity(
    topic: Topic,
    target: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    lateness: str | None = None,
) -> StreamingQuery:
    """Upsert each key's activity into `target` as partial sessions, using tumbling windows as long as the session gap.

    A session boundary cannot fall inside such a window. Unlike session windows, these are partially aggregated
    before the shuffle, so hot keys cause no skew, and open sessions are stored too.
    """
    messages = filter_not_null(decode_messages(topic.stream()), "msg_key")
    if lateness:
        messages = messages.withWatermark("msg_ts", lateness)
    partial_sessions = messages.groupBy(
        "msg_key", window("msg_ts", f"{SESSION_GAP_MINUTES} minutes")
    ).agg(
        F.min("msg_ts").alias("first_ts"),
        F.max("msg_ts").alias("last_ts"),
        count("*").alias("messages"),
    )
    return _start_upsert_by_day(
        partial_sessions, ["msg_key"], "piece_start", target, checkpoint, trigger
    )


def read_sessions(spark: SparkSession, target: str) -> DataFrame:
    """Merge the stored partial sessions into full sessions. A late message can bridge the gap between two sessions."""
    window_spec = Window.partitionBy("msg_key").orderBy("piece_start")
    gap_micros = unix_micros("first_ts") - unix_micros(lag("last_ts").over(window_spec))
    partial_sessions = (
        OverwriteTable(spark, target)
        .read()
        .withColumn("starts", gap_micros > SESSION_GAP_MINUTES * 60_000_000)
    )
    aggregations = {"first_ts": F.min, "last_ts": F.max, "messages": F.sum}
    return (
        partial_sessions.withColumn("session", count_if("starts").over(window_spec))
        .groupBy("msg_key", "session")
        .agg(*(agg_func(name).alias(name) for name, agg_func in aggregations.items()))
        .drop("session")
    )


def stream_hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly pollution means per country from the retained topic."""
    output_dir = new_scratch_path(spark, "hourly")
    topic = open_retained_topic(build_stream_session(spark), data_dir)
    await_all_queries(
        start_hourly_means(
            topic, f"{output_dir}/hours", f"{output_dir}/checkpoint", CATCH_UP_TRIGGER
        )
    )
    return read_hourly_means(spark, f"{output_dir}/hours")


def stream_sliding_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells and 24-hour windows in the retained topic whose mean PM10 exceeds the daily limit."""
    output_dir = new_scratch_path(spark, "sliding")
    topic = open_retained_topic(build_stream_session(spark), data_dir)
    await_all_queries(
        start_sliding_windows(
            topic, f"{output_dir}/windows", f"{output_dir}/checkpoint", CATCH_UP_TRIGGER
        )
    )
    return read_exceedances(spark, f"{output_dir}/windows")


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activity sessions of each country's feed in the retained topic."""
    output_dir = new_scratch_path(spark, "sessions")
    topic = open_retained_topic(build_stream_session(spark), data_dir)
    await_all_queries(
        start_feed_activity(
            topic, f"{output_dir}/pieces", f"{output_dir}/checkpoint", CATCH_UP_TRIGGER
        )
    )
    return read_sessions(spark, f"{output_dir}/pieces")


STREAM_HOURLY_MEANS_SQL = f"""
SELECT country, to_timestamp(floor(pollution_dt / 3600) * 3600) AS hour_start, count(*) AS reading_count,
    avg(pm10) AS mean_pm10, avg(no2) AS mean_no2, max(pm10) AS max_pm10
FROM {sql.ANALYSIS_READINGS} WHERE pollution_dt IS NOT NULL GROUP BY ALL
"""

STREAM_SLIDING_EXCEEDANCES_SQL = f"""
SELECT floor(lat)::INT AS lat_deg, floor(lon)::INT AS lon_deg, window_start,
    count(*) AS reading_count, avg(pm10) AS mean_pm10
FROM (SELECT lat, lon, pm10, to_timestamp((floor(pollution_dt / 21600) - unnest(range(4))) * 21600) AS window_start
      FROM {sql.ANALYSIS_READINGS} WHERE {sql.all_not_null("pm10", "lat", "lon", "pollution_dt")})
GROUP BY ALL HAVING {sql.mean_exceeds("pm10", 50)}
"""

STREAM_FEED_SESSIONS_SQL = """
SELECT msg_key, min(msg_ts) AS first_ts, max(msg_ts) AS last_ts, count(*) AS messages
FROM (SELECT *, count(*) FILTER (silence > 1800000000) OVER (PARTITION BY msg_key ORDER BY msg_ts) AS session
      FROM (SELECT decode(msg_key) AS msg_key, msg_ts,
                epoch_us(msg_ts) - lag(epoch_us(msg_ts)) OVER (PARTITION BY msg_key ORDER BY msg_ts) AS silence
            FROM topic_messages WHERE msg_key IS NOT NULL))
GROUP BY msg_key, session
"""
