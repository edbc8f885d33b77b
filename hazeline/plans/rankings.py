"""Country comparisons that supplement the published ranking: per pollutant, weekly and area-weighted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, rank, row_number, unix_date

from hazeline import sql_fragments as sql
from hazeline.functions.clock import epoch_to_utc_date, week_start
from hazeline.functions.means import merge_mean_states, rounded_mean, tally
from hazeline.operators.grid import degree_cell
from hazeline.operators.joins import replace_country_codes
from hazeline.operators.ranking import worst_first
from hazeline.operators.selection import (
    filter_not_null,
    nullify_negative_concentrations,
)
from hazeline.schemas import POLLUTANTS
from hazeline.sources.tables import read_analysis_observations, read_table


def _compute_means_by_name(
    mean_states: DataFrame, country_codes: DataFrame, group_key: str, measure: str
) -> DataFrame:
    merged_states = (
        replace_country_codes(mean_states, country_codes)
        .groupBy(group_key, "country")
        .agg(merge_mean_states(measure).alias(measure))
    )
    return merged_states.withColumn(measure, rounded_mean(measure))


def rank_by_pollutant(
    df: DataFrame,
    country_codes: DataFrame,
    pollutants: Sequence[str] = POLLUTANTS,
    k: int = 10,
) -> DataFrame:
    """Return the `k` countries with the highest mean for each pollutant, in a single scan.

    Negative readings are error sentinels and are ignored.
    """
    mean_states = (
        nullify_negative_concentrations(df, *pollutants)
        .groupBy("country")
        .agg(*(tally(name).alias(name) for name in pollutants))
        .unpivot("country", list(pollutants), "pollutant", "value")
    )
    means = _compute_means_by_name(mean_states, country_codes, "pollutant", "value")
    position = row_number().over(
        Window.partitionBy("pollutant").orderBy(*worst_first("value", "country"))
    )
    ranked = filter_not_null(means, "value").select(
        "pollutant", position.alias("position"), "country", "value"
    )
    return ranked.filter(col("position") <= k)


def compute_weekly_ranks(df: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Compute each named country's weekly PM10 rank and its week-over-week change. Ties share a rank."""
    mean_states = (
        filter_not_null(df, "pm10", "pollution_dt")
        .groupBy(week_start(epoch_to_utc_date()).alias("week_start"), "country")
        .agg(tally("pm10").alias("pm10"))
    )
    previous_week_window = (
        Window.partitionBy("country")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        _compute_means_by_name(
            mean_states, filter_not_null(country_codes, "country"), "week_start", "pm10"
        )
        .withColumn(
            "pm10_rank",
            rank().over(Window.partitionBy("week_start").orderBy(desc("pm10"))),
        )
        .withColumn("previous_rank", F.max("pm10_rank").over(previous_week_window))
        .withColumn("places_gained", expr("previous_rank - pm10_rank"))
    )


def compute_area_weighted_means(df: DataFrame) -> DataFrame:
    """Compute each country's unweighted PM10 mean over rows and its area-weighted mean over one-degree cells."""
    cells = (
        filter_not_null(df, "pm10", "lon")
        .filter("lat >= -90 AND lat < 90")
        .groupBy("country", *degree_cell())
        .agg(count("*").alias("n"), F.sum("pm10").alias("total"))
        .withColumn("area", expr("cos(radians(lat_deg + 0.5D))"))
    )
    return cells.groupBy("country").agg(
        F.sum("n").alias("row_count"),
        count("*").alias("cell_count"),
        expr("sum(total) / sum(n) AS plain_pm10"),
        expr("sum(area * total / n) / sum(area) AS weighted_pm10"),
    )


def pollutant_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most polluted countries for each of the eight pollutants."""
    return rank_by_pollutant(
        read_analysis_observations(spark, data_dir),
        read_table(spark, data_dir, "country_codes"),
    )


def weekly_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week changes in the PM10 country ranking."""
    return compute_weekly_ranks(
        read_analysis_observations(spark, data_dir),
        read_table(spark, data_dir, "country_codes"),
    )


def area_weighted_country_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare unweighted and area-weighted PM10 means to show the bias from frequently sampled points."""
    return compute_area_weighted_means(read_analysis_observations(spark, data_dir))


POLLUTANT_RANKINGS_SQL = f"""
SELECT pollutant,
    (row_number() OVER (PARTITION BY pollutant ORDER BY value DESC, country NULLS LAST))::INT AS position,
    country, value
FROM (SELECT pollutant, c.country, {sql.mean_to_tenth("level")} AS value
      FROM (FROM {sql.ANALYSIS_OBSERVATIONS} UNPIVOT (level FOR pollutant IN ({", ".join(POLLUTANTS)}))) o
      JOIN country_codes c ON c.code = o.country WHERE level >= 0 GROUP BY 1, 2)
QUALIFY position <= 10
"""

WEEKLY_RANK_CHANGES_SQL = f"""
WITH ranked AS (
    SELECT *, (rank() OVER (PARTITION BY week_start ORDER BY pm10 DESC))::INT AS pm10_rank
    FROM (SELECT date_trunc('week', {sql.READING_DAY})::DATE AS week_start, c.country,
            {sql.mean_to_tenth("pm10")} AS pm10
          FROM {sql.ANALYSIS_OBSERVATIONS} o JOIN country_codes c ON c.code = o.country
          WHERE {sql.all_not_null("o.pm10", "pollution_dt", "c.country")} GROUP BY 1, 2))
SELECT r.*, p.pm10_rank AS previous_rank, p.pm10_rank - r.pm10_rank AS places_gained
FROM ranked r LEFT JOIN ranked p ON p.country = r.country AND p.week_start = r.week_start - 7
"""

AREA_WEIGHTED_COUNTRY_MEANS_SQL = f"""
SELECT country, sum(n)::BIGINT AS row_count, count(*) AS cell_count, sum(level * n) / sum(n) AS plain_pm10,
    sum(level * cos(radians(y + 0.5))) / sum(cos(radians(y + 0.5))) AS weighted_pm10
FROM (SELECT country, floor(lat) AS y, floor(lon) AS x, count(*) AS n, avg(pm10) AS level
      FROM {sql.ANALYSIS_OBSERVATIONS} WHERE {sql.all_not_null("pm10", "lon")} AND lat >= -90 AND lat < 90 GROUP BY ALL)
GROUP BY 1
"""
