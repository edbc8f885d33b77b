"""Weather-pollution correlations: pairwise (no zero-filling), per country, Spearman rank and lagged."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, monotonically_increasing_id, unix_date

from hazeline import sql_fragments as sql
from hazeline.functions.clock import epoch_to_utc_date
from hazeline.functions.statistics import pearson, steady_mean
from hazeline.operators.grid import degree_cell
from hazeline.operators.joins import fits_broadcast, join_lookup
from hazeline.operators.moments import compute_co_moments
from hazeline.operators.order_statistics import compute_average_ranks
from hazeline.operators.selection import filter_not_null
from hazeline.plans.reports import PAIR_LABELS, compute_correlations
from hazeline.schemas import WEATHER_FACTORS
from hazeline.sources.tables import read_analysis_observations
from hazeline.workspace import checkpoint

RANKED_POLLUTANTS = ("pm10", "no2", "o3")


def _broadcast_join_ranks(df: DataFrame, ranks: DataFrame) -> DataFrame:
    """Replace each value with its rank without shuffling `df`. `ranks` must be small enough to broadcast."""
    for name in df.columns:
        lookup = ranks.filter(f"name = '{name}'").selectExpr(f"value AS {name}", "rank")
        df = (
            join_lookup(df, lookup, [name], small=True)
            .drop(name)
            .withColumnRenamed("rank", name)
        )
    return df


def _shuffle_join_ranks(df: DataFrame, ranks: DataFrame) -> DataFrame:
    """Replace each value with its rank, for `ranks` of any size. Shuffles once to join and once to rebuild rows."""
    with_row_ids = checkpoint(df.withColumn("row_no", monotonically_increasing_id()))
    unpivoted = with_row_ids.unpivot("row_no", df.columns, "name", "value")
    ranked = join_lookup(unpivoted, ranks, ["name", "value"], small=False).groupBy(
        "row_no"
    )
    return ranked.agg(
        *(
            expr(f"max(IF(name = '{name}', rank, NULL)) AS {name}")
            for name in df.columns
        )
    )


def compute_spearman_correlations(
    df: DataFrame,
    factors: Sequence[str] = WEATHER_FACTORS,
    pollutants: Sequence[str] = RANKED_POLLUTANTS,
) -> DataFrame:
    """Compute the exact Spearman correlation of each factor-pollutant pair, with listwise deletion of nulls.

    Ranks are computed over distinct values, which are far fewer than rows. All columns are ranked together
    and the ranks are joined back, so the input rows are never sorted.
    """
    columns = [*factors, *pollutants]
    complete_rows = filter_not_null(df, *columns).selectExpr(
        *(f"double({name}) AS {name}" for name in columns)
    )
    ranks = checkpoint(
        compute_average_ranks(
            complete_rows.unpivot([], columns, "name", "value"), ["name"], "value"
        )
    )
    ranked = (
        _broadcast_join_ranks(complete_rows, ranks)
        if fits_broadcast(ranks)
        else _shuffle_join_ranks(complete_rows, ranks)
    )
    moments = compute_co_moments(
        ranked, list(product(factors, pollutants)), nulls="listwise", from_zero=True
    )
    return moments.selectExpr(*PAIR_LABELS, "n AS row_count", "pearson AS spearman")


def compute_lagged_correlations(
    df: DataFrame,
    measure: str = "pm10",
    factors: Sequence[str] = WEATHER_FACTORS,
    max_lag: int = 3,
) -> DataFrame:
    """Correlate a one-degree cell's daily weather with its `measure` 0 to `max_lag` calendar days later."""
    columns = [measure, *factors]
    daily_means = (
        filter_not_null(df, "lat", "lon", "pollution_dt")
        .groupBy(*degree_cell(), unix_date(epoch_to_utc_date()).alias("day"))
        .agg(*(steady_mean(name).alias(name) for name in columns))
    )
    cell_window = "PARTITION BY lat_deg, lon_deg ORDER BY day"
    lead_exprs = (
        f"max({measure}) OVER ({cell_window} RANGE BETWEEN {lag} FOLLOWING AND {lag} FOLLOWING)"
        for lag in range(max_lag + 1)
    )
    pairs = (
        daily_means.selectExpr(*factors, f"array({', '.join(lead_exprs)}) AS later")
        # Add a row of nulls so that even empty input yields a row per factor and lag.
        .union(
            df.sparkSession.sql(
                f"SELECT {'NULL, ' * len(factors)} array_repeat(NULL, {max_lag + 1})"
            )
        )
        .unpivot("later", list(factors), "weather_factor", "x")
        .selectExpr("weather_factor", "x", "posexplode(later) AS (lag_days, y)")
    )
    return pairs.groupBy("weather_factor", "lag_days").agg(
        expr("count(x, y) AS pair_count"), pearson("x", "y").alias("pearson")
    )


def weather_correlations_pairwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 37 weather correlations, each over the rows where both values are non-null."""
    return compute_correlations(
        read_analysis_observations(spark, data_dir), nulls="pairwise"
    )


def country_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 37 pairwise weather correlations per country."""
    return compute_correlations(
        read_analysis_observations(spark, data_dir), nulls="pairwise", by=["country"]
    )


def rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman correlations, which are robust to outliers, between weather and PM10, NO2 and ozone."""
    return compute_spearman_correlations(read_analysis_observations(spark, data_dir))


def lagged_weather_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate daily weather with PM10 in the same grid cell up to three days later."""
    return compute_lagged_correlations(read_analysis_observations(spark, data_dir))


WEATHER_CORRELATIONS_PAIRWISE_SQL = f"""
SELECT weather_factor, pollution_factor, count(x + y) AS pair_count, {sql.correlation("x", "y")} AS pearson
FROM {sql.correlation_pairs(sql.ANALYSIS_OBSERVATIONS)} GROUP BY ALL
"""

COUNTRY_CORRELATIONS_SQL = f"""
SELECT country, weather_factor, pollution_factor, count(x + y) AS pair_count,
    {sql.correlation("x", "y")} AS pearson
FROM {sql.correlation_pairs(sql.ANALYSIS_OBSERVATIONS)} GROUP BY ALL
"""

_RANKS_SQL = ", ".join(
    f"rank() OVER (ORDER BY o.{name}) + (count(*) OVER (PARTITION BY o.{name}) - 1) / 2 AS {name}"
    for name in (*WEATHER_FACTORS, "PM10", "NO2", "O3")
)

RANK_CORRELATIONS_SQL = f"""
SELECT weather_factor, pollution_factor, count(*) AS row_count, {sql.correlation("x", "y")} AS spearman
FROM (SELECT {_RANKS_SQL} FROM {sql.ANALYSIS_OBSERVATIONS} o WHERE {sql.all_not_null(*WEATHER_FACTORS, *RANKED_POLLUTANTS)})
UNPIVOT (x FOR weather_factor IN ({", ".join(WEATHER_FACTORS)}))
UNPIVOT (y FOR pollution_factor IN (PM10, NO2, O3))
GROUP BY ALL
"""

LAGGED_WEATHER_CORRELATIONS_SQL = f"""
WITH daily AS (
    SELECT floor(lat) AS y, floor(lon) AS x, {sql.READING_DAY} AS day, avg(COLUMNS({["pm10", *WEATHER_FACTORS]}))
    FROM {sql.ANALYSIS_OBSERVATIONS} WHERE {sql.all_not_null("lat", "lon", "pollution_dt")} GROUP BY 1, 2, 3),
weather AS (
    SELECT y, x, day, weather_factor, level, unnest([0, 1, 2, 3]) AS lag_days
    FROM daily UNPIVOT INCLUDE NULLS (level FOR weather_factor IN ({", ".join(WEATHER_FACTORS)})))
SELECT weather_factor, lag_days, count(level + pm10) AS pair_count, {sql.correlation("level", "pm10")} AS pearson
FROM weather w LEFT JOIN daily d ON d.y = w.y AND d.x = w.x AND d.day = w.day + lag_days GROUP BY ALL
"""
