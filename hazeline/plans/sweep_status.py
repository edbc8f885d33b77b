"""Sweep monitoring: API call budgets, run logs, coverage and backlog."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count_if,
    desc,
    expr,
    format_string,
    greatest,
    lead,
    lit,
    row_number,
    when,
)

from hazeline import sql_fragments as sql
from hazeline.functions.clock import hour_start, format_local_time, minutes_between
from hazeline.functions.geo import EUROPE, Box
from hazeline.operators.calls import assess_pollution_calls, assess_weather_calls
from hazeline.operators.joins import join_lookup
from hazeline.operators.lattice import lattice_points, lattice_sizes
from hazeline.sources.providers import POINT_KEY
from hazeline.sources.tables import read_table

# Template and time zone for the per-sweep summary on the status page.
SUMMARY_FORMAT = (
    "%d messages were sent to Kafka at %s, finished at %s, lasted <b>%d</b> minutes"
)
SUMMARY_ZONE = "Europe/Warsaw"

CALLS_PER_POINT = 2


def _aggregate_calls_by_point(
    pollution_calls: DataFrame, weather_calls: DataFrame
) -> DataFrame:
    """Aggregate calls to one row per point, with their time range and `sent` set if both call types are `usable`.

    Grouping pairs and deduplicates the calls in a single shuffle that excludes the response bodies.
    """

    def select_usable_flag(calls: DataFrame, bitmask: int) -> DataFrame:
        return calls.selectExpr(
            *POINT_KEY, f"IF(usable, {bitmask}, 0) AS flag", "requested_at", "ended_at"
        )

    calls_df = select_usable_flag(pollution_calls, 1).union(
        select_usable_flag(weather_calls, 2)
    )
    return calls_df.groupBy(*POINT_KEY).agg(
        (bit_or("flag") == 3).alias("sent"),
        F.min("requested_at").alias("requested_at"),
        F.max("ended_at").alias("ended_at"),
    )


def build_visits_from_calls(
    pollution_calls: DataFrame, weather_calls: DataFrame
) -> DataFrame:
    """Derive visits from the pollution and weather call logs, in the schema `build_run_log` expects."""
    return _aggregate_calls_by_point(
        assess_pollution_calls(pollution_calls), assess_weather_calls(weather_calls)
    )


def compute_sweep_totals(visits: DataFrame) -> DataFrame:
    """Return each sweep's sent message count, skipped point count, first call start time and last call end time."""
    return visits.groupBy("sweep_id").agg(
        count_if("sent").alias("messages"),
        count_if(~col("sent")).alias("skipped"),
        F.min("requested_at").alias("started_at"),
        F.max("ended_at").alias("finished_at"),
    )


def build_run_log(visits: DataFrame, timezone: str = SUMMARY_ZONE) -> DataFrame:
    """Return each sweep's sent message count, start, end and elapsed time, with a text summary in local time."""
    return with_summary(compute_sweep_totals(visits).drop("skipped"), timezone)


def with_summary(sweeps: DataFrame, timezone: str = SUMMARY_ZONE) -> DataFrame:
    """Add the duration in `minutes` and the formatted `summary` to sweep totals."""
    summary = format_string(
        SUMMARY_FORMAT,
        "messages",
        format_local_time("started_at", timezone),
        format_local_time("finished_at", timezone),
        "minutes",
    )
    durations_df = sweeps.withColumn(
        "minutes", minutes_between("started_at", "finished_at")
    )
    return durations_df.withColumn("summary", when(col("minutes").isNotNull(), summary))


def _limit_to_latest_finished(sweeps: DataFrame, count: int) -> DataFrame:
    return sweeps.orderBy(desc("finished_at"), desc("sweep_id")).limit(count)


def get_latest_sweeps(run_log: DataFrame, count: int = 10) -> DataFrame:
    """Return the `count` most recently finished sweeps in a run log, oldest first and numbered from 1."""
    latest_df = _limit_to_latest_finished(run_log, count)
    position = row_number().over(Window.orderBy("finished_at", "sweep_id"))
    return latest_df.select(position.alias("position"), "*").orderBy("position")


def build_recent_run_log(
    pollution_calls: DataFrame, weather_calls: DataFrame, count: int = 10
) -> DataFrame:
    """Build the run log for the `count` most recently finished sweeps, parsing only their response bodies."""
    calls_df = pollution_calls.unionByName(weather_calls)
    finish_times_df = calls_df.groupBy("sweep_id").agg(
        F.max("ended_at").alias("finished_at")
    )
    is_recent = col("sweep_id").isin(
        [
            sweep.sweep_id
            for sweep in _limit_to_latest_finished(finish_times_df, count).collect()
        ]
    )
    return build_run_log(
        build_visits_from_calls(
            pollution_calls.filter(is_recent), weather_calls.filter(is_recent)
        )
    )


def compute_coverage(
    sweeps: DataFrame,
    pollution_calls: DataFrame,
    weather_calls: DataFrame,
    bbox: Box = EUROPE,
) -> DataFrame:
    """Return each planned sweep's visited, answered and missing point counts, and its resume point."""
    planned_df = lattice_sizes(sweeps, bbox).selectExpr(
        "sweep_id", "n_lat * n_lon AS planned"
    )
    call_logs = (
        df.withColumn("usable", col("http_status") == 200)
        for df in (pollution_calls, weather_calls)
    )
    progress_df = (
        join_lookup(_aggregate_calls_by_point(*call_logs), planned_df, ["sweep_id"])
        .filter("point_no >= 0 AND point_no < planned")
        .groupBy("sweep_id")
        .agg(
            F.count("*").alias("seen"),
            count_if("sent").alias("both"),
            F.max("point_no").alias("last_point"),
        )
    )
    return planned_df.join(progress_df, "sweep_id", "left").selectExpr(
        "sweep_id",
        "planned",
        "coalesce(seen, 0) AS visited",
        "coalesce(both, 0) AS answered",
        "planned - coalesce(seen, 0) AS missing",
        "nullif(coalesce(last_point + 1, 0), planned) AS resume_point",
    )


def backlog(sweeps: DataFrame, visits: DataFrame, bbox: Box = EUROPE) -> DataFrame:
    """Return unsent lattice points, labelled `failed` or `unvisited`, in the schema `collect_points` expects."""
    points_df = lattice_points(sweeps, bbox)
    pending_df = points_df.join(visits.hint("merge"), POINT_KEY, "left").filter(
        "sent IS NOT TRUE"
    )
    return pending_df.selectExpr(
        *points_df.columns, "IF(sent IS NULL, 'unvisited', 'failed') AS reason"
    )


def compute_call_budget(
    sweeps: DataFrame, calls_per_hour: int = 3600, bbox: Box = EUROPE
) -> DataFrame:
    """Return the calls added and the closing queue depth for each UTC hour with new sweeps or queued calls.

    Queue depth is cumulative demand minus cumulative capacity, relative to the running minimum of that difference.
    """
    hourly_df = (
        lattice_sizes(sweeps, bbox)
        .groupBy(hour_start("scheduled_at").alias("hour_start"))
        .agg(
            F.count("*").alias("sweeps"),
            expr(f"sum(n_lat * n_lon) * {CALLS_PER_POINT} AS calls"),
        )
    )
    hour_window = Window.orderBy("hour_start")
    capacity = expr(f"unix_seconds(hour_start) div 3600 * {calls_per_hour}")
    balance_df = hourly_df.withColumn(
        "opening", F.sum("calls").over(hour_window) - col("calls") - capacity
    )
    queue_depth = expr(f"opening + calls - {calls_per_hour}") - F.min("opening").over(
        hour_window
    )
    queue_df = balance_df.withColumns(
        {
            "queued": greatest(queue_depth, lit(0)),
            "next": lead("hour_start").over(hour_window),
        }
    )
    gap_hours = "(unix_seconds(next) - unix_seconds(hour_start)) div 3600 - 1"
    hour_offsets = f"explode(sequence(0, least(ceil(queued / {calls_per_hour}), {gap_hours}))) AS later"
    return queue_df.selectExpr("*", hour_offsets).selectExpr(
        "timestamp_seconds(unix_seconds(hour_start) + 3600 * later) AS hour_start",
        "IF(later = 0, sweeps, 0) AS sweeps",
        "IF(later = 0, calls, 0) AS calls",
        f"greatest(queued - later * {calls_per_hour}, 0) AS queued_calls",
    )


def _read_call_logs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("pollution_calls", "weather_calls")
    ]


def sweep_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the run log for every sweep with a recorded call."""
    return build_run_log(build_visits_from_calls(*_read_call_logs(spark, data_dir)))


def recent_sweeps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recently finished sweeps for the status page."""
    latest_df = get_latest_sweeps(
        build_recent_run_log(*_read_call_logs(spark, data_dir))
    )
    return latest_df.select("position", "sweep_id", "finished_at", "messages")


def sweep_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each planned sweep's lattice with the recorded calls."""
    return compute_coverage(
        read_table(spark, data_dir, "sweeps"), *_read_call_logs(spark, data_dir)
    )


def sweep_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planned sweep points for which no message has been sent."""
    return backlog(
        read_table(spark, data_dir, "sweeps"),
        build_visits_from_calls(*_read_call_logs(spark, data_dir)),
    )


def sweep_call_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly call demand and queue depth for the planned sweeps at a rate limit of one call per second."""
    return compute_call_budget(read_table(spark, data_dir, "sweeps"))


SWEEP_RUN_LOG_SQL = f"""
SELECT sweep_id, coalesce(sent, 0) AS messages, started_at, finished_at,
    (epoch_us(finished_at) - epoch_us(started_at)) // 60000000 AS minutes,
    printf('{SUMMARY_FORMAT}', messages,
        strftime(timezone('Europe/Warsaw', started_at), '%Y-%m-%d %H:%M:%S'),
        strftime(timezone('Europe/Warsaw', finished_at), '%Y-%m-%d %H:%M:%S'), minutes) AS summary
FROM (SELECT sweep_id, min(requested_at) AS started_at, max(ended_at) AS finished_at
      FROM (FROM pollution_calls UNION ALL FROM weather_calls) GROUP BY 1)
LEFT JOIN (SELECT sweep_id, count(*) AS sent FROM {sql.SENT_POINTS} GROUP BY 1) USING (sweep_id)
"""

RECENT_SWEEPS_SQL = f"""
SELECT (row_number() OVER (ORDER BY finished_at, sweep_id))::INT AS position, sweep_id, finished_at, messages
FROM (FROM ({SWEEP_RUN_LOG_SQL}) ORDER BY finished_at DESC, sweep_id DESC LIMIT 10) ORDER BY 1
"""

SWEEP_COVERAGE_SQL = f"""
SELECT s.sweep_id, n_lat * n_lon AS planned, count(point_no) AS visited, count(*) FILTER (both_200) AS answered,
    planned - visited AS missing, nullif(coalesce(max(point_no) + 1, 0), planned) AS resume_point
FROM {sql.LATTICE_SIZES} s
LEFT JOIN (SELECT DISTINCT sweep_id, point_no, p.http_status = 200 AND w.http_status = 200 AS both_200
           FROM pollution_calls p FULL JOIN weather_calls w USING (sweep_id, point_no)) c
    ON c.sweep_id = s.sweep_id AND point_no BETWEEN 0 AND n_lat * n_lon - 1
GROUP BY s.sweep_id, n_lat, n_lon
"""

SWEEP_BACKLOG_SQL = f"""
SELECT sweep_id, point_no, lat, lon, coalesce(reason, 'unvisited') AS reason
FROM {sql.LATTICE_POINTS} ANTI JOIN {sql.SENT_POINTS} USING (sweep_id, point_no)
LEFT JOIN (SELECT DISTINCT sweep_id, point_no, 'failed' AS reason
           FROM (FROM pollution_calls UNION ALL FROM weather_calls)) USING (sweep_id, point_no)
"""

SWEEP_CALL_BUDGET_SQL = f"""
WITH RECURSIVE hours AS (
    SELECT floor(epoch(scheduled_at) / 3600)::BIGINT AS hour, count(*) AS sweeps,
        sum(2 * n_lat * n_lon)::BIGINT AS calls
    FROM sweeps JOIN {sql.LATTICE_SIZES} USING (sweep_id) GROUP BY 1),
queue AS (
    SELECT *, 0::BIGINT AS carried FROM hours WHERE hour = (SELECT min(hour) FROM hours)
    UNION ALL
    SELECT following, coalesce(h.sweeps, 0), coalesce(h.calls, 0), leftover
    FROM (SELECT greatest(carried + calls - 3600, 0) AS leftover,
            if(leftover > 0, q.hour + 1, (SELECT min(hour) FROM hours WHERE hour > q.hour)) AS following FROM queue q)
    LEFT JOIN hours h ON h.hour = following WHERE following IS NOT NULL)
SELECT to_timestamp(hour * 3600) AS hour_start, sweeps, calls, greatest(carried + calls - 3600, 0) AS queued_calls
FROM queue
"""
