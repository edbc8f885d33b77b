"""Regulatory air quality metrics: rolling means, daily limit exceedances and pollution episodes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, unix_date, when

from hazeline import sql_fragments as sql
from hazeline.functions.clock import DAY, SECONDS_PER_HOUR, epoch_to_utc_date
from hazeline.functions.means import mean, is_mean_above, tally
from hazeline.operators.grid import degree_cell, map_cell
from hazeline.operators.selection import filter_not_null
from hazeline.operators.sequences import find_consecutive_runs, compute_rolling_sums
from hazeline.schemas import PM10_LIMIT
from hazeline.sources.tables import read_analysis_observations


def compute_rolling_mean(
    df: DataFrame, measure: str = "pm10", window_seconds: int = DAY
) -> DataFrame:
    """Compute the reading count and mean over the trailing `window_seconds`, per country and reading time."""
    grouped = filter_not_null(df, measure, "pollution_dt").groupBy(
        "country", "pollution_dt"
    )
    totals_df = grouped.agg(
        count("*").alias("row_count"), F.sum(measure).alias("total")
    )
    rolling_df = compute_rolling_sums(
        totals_df, ["country"], "pollution_dt", window_seconds, ["row_count", "total"]
    )
    return rolling_df.selectExpr(
        "country", "pollution_dt", "row_count", f"total / row_count AS mean_{measure}"
    )


def compute_daily_peaks(
    df: DataFrame, measure: str = "o3", window_hours: int = 8
) -> DataFrame:
    """Compute the daily maximum rolling average of hourly means per one-degree cell, ignoring hours without data."""
    hourly_df = (
        filter_not_null(df, measure, "lat", "lon", "pollution_dt")
        .groupBy(
            *degree_cell(), expr(f"floor(pollution_dt / {SECONDS_PER_HOUR}) AS hour")
        )
        .agg(avg(measure).alias("level"))
    )
    rolling_window = (
        Window.partitionBy("lat_deg", "lon_deg")
        .orderBy("hour")
        .rangeBetween(1 - window_hours, 0)
    )
    return (
        hourly_df.withColumn("running", avg("level").over(rolling_window))
        .groupBy(
            "lat_deg",
            "lon_deg",
            epoch_to_utc_date(f"hour * {SECONDS_PER_HOUR}D").alias("day"),
        )
        .agg(
            expr("int(count(*)) AS hours_observed"),
            F.max("running").alias(f"peak_{measure}"),
        )
    )


def count_exceedance_days(
    df: DataFrame, measure: str = "pm10", limit: float = PM10_LIMIT
) -> DataFrame:
    """Count the days with data and the days with a mean above `limit` for each map cell."""
    daily_df = (
        filter_not_null(df, measure, "lat", "lon", "pollution_dt")
        .groupBy(*map_cell(), epoch_to_utc_date().alias("day"))
        .agg(tally(measure).alias("tally"))
        .withColumns(
            {
                "bad_day": when(is_mean_above("tally", limit), col("day")),
                "level": mean("tally"),
            }
        )
    )
    return daily_df.groupBy("lat_cell", "lon_cell").agg(
        expr("int(count(*)) AS days_observed"),
        expr("int(count(bad_day)) AS days_above"),
        F.min("bad_day").alias("first_above"),
        F.max("bad_day").alias("last_above"),
        F.max("level").alias("worst_mean"),
    )


def find_smog_episodes(
    df: DataFrame, measure: str = "pm10", limit: float = PM10_LIMIT
) -> DataFrame:
    """Find each country's runs of consecutive days with a mean above `limit`. A day without data ends a run."""
    exceedance_days_df = (
        filter_not_null(df, measure, "pollution_dt")
        .groupBy("country", unix_date(epoch_to_utc_date()).alias("day"))
        .agg(
            tally(measure).alias("tally"),
            count("*").alias("row_count"),
            F.sum(measure).alias("total"),
        )
        .filter(is_mean_above("tally", limit))
        .withColumn("peak", mean("tally"))
    )
    episodes_df = find_consecutive_runs(
        exceedance_days_df,
        ["country"],
        "day",
        {"row_count": F.sum, "total": F.sum, "peak": F.max},
    )
    return episodes_df.selectExpr(
        "country",
        "date_from_unix_date(first) AS start_day",
        "date_from_unix_date(last) AS end_day",
        "int(length) AS days",
        "row_count",
        f"total / row_count AS mean_{measure}",
        f"peak AS peak_daily_{measure}",
    )


def rolling_24h_pm10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's trailing 24-hour mean PM10 at every reading time."""
    return compute_rolling_mean(read_analysis_observations(spark, data_dir))


def ozone_daily_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily maximum of the rolling eight-hour ozone mean per one-degree cell."""
    return compute_daily_peaks(read_analysis_observations(spark, data_dir))


def pm10_exceedance_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days on which each map cell exceeded the daily PM10 limit."""
    return count_exceedance_days(read_analysis_observations(spark, data_dir))


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's PM10 smog episodes."""
    return find_smog_episodes(read_analysis_observations(spark, data_dir))


ROLLING_24H_PM10_SQL = f"""
SELECT DISTINCT ON (country, pollution_dt) country, pollution_dt,
    count(*) OVER recent AS row_count, avg(pm10) OVER recent AS mean_pm10
FROM {sql.ANALYSIS_OBSERVATIONS} WHERE {sql.all_not_null("pm10", "pollution_dt")}
WINDOW recent AS (PARTITION BY country ORDER BY pollution_dt RANGE BETWEEN 86399 PRECEDING AND CURRENT ROW)
"""

OZONE_DAILY_PEAK_SQL = f"""
SELECT lat_deg, lon_deg, day, count(*)::INT AS hours_observed, max(running) AS peak_o3
FROM (SELECT *, avg(level) OVER (PARTITION BY lat_deg, lon_deg ORDER BY hour RANGE 7 PRECEDING) AS running
      FROM (SELECT floor(lat)::INT AS lat_deg, floor(lon)::INT AS lon_deg, {sql.READING_DAY} AS day,
                floor(pollution_dt / 3600) AS hour, avg(o3) AS level
            FROM {sql.ANALYSIS_OBSERVATIONS} WHERE {sql.all_not_null("o3", "lat", "lon", "pollution_dt")} GROUP BY ALL))
GROUP BY ALL
"""

PM10_EXCEEDANCE_DAYS_SQL = f"""
SELECT lat_cell, lon_cell, count(*)::INT AS days_observed, (count(*) FILTER (above))::INT AS days_above,
    min(day) FILTER (above) AS first_above, max(day) FILTER (above) AS last_above, max(level) AS worst_mean
FROM (SELECT {sql.round_to_tenth("lat")} AS lat_cell, {sql.round_to_tenth("lon")} AS lon_cell, {sql.READING_DAY} AS day,
        avg(pm10) AS level, {sql.mean_exceeds("pm10", 50)} AS above
      FROM {sql.ANALYSIS_OBSERVATIONS} WHERE {sql.all_not_null("pm10", "lat", "lon", "pollution_dt")} GROUP BY ALL)
GROUP BY ALL
"""

POLLUTION_EPISODES_SQL = f"""
SELECT country, min(day) AS start_day, max(day) AS end_day, count(*)::INT AS days, sum(n)::BIGINT AS row_count,
    sum(level * n) / sum(n) AS mean_pm10, max(level) AS peak_daily_pm10
FROM (SELECT *, day - (row_number() OVER (PARTITION BY country ORDER BY day))::INT AS run
      FROM (SELECT country, {sql.READING_DAY} AS day, count(*) AS n, avg(pm10) AS level
            FROM {sql.ANALYSIS_OBSERVATIONS} WHERE {sql.all_not_null("pm10", "pollution_dt")}
            GROUP BY ALL HAVING {sql.mean_exceeds("pm10", 50)}))
GROUP BY country, run
"""
