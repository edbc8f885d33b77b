"""The four served reports: most polluted countries, weather correlations, most polluted capitals and the heat map.

All cover the full history and weight rows equally, so frequently sampled points have more influence.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hazeline import sql_fragments as sql
from hazeline.functions.means import merge_mean_states, rounded_mean, tally
from hazeline.operators.grid import map_cell
from hazeline.operators.joins import replace_country_codes
from hazeline.operators.moments import NullRule, Pair, compute_co_moments
from hazeline.operators.ranking import mean_by, top_k
from hazeline.operators.spatial import box_join
from hazeline.schemas import WEATHER_FACTORS
from hazeline.sources.lookups import cast_capital_coordinates
from hazeline.sources.tables import read_analysis_observations, read_table

# The (weather, pollutant) column pairs to correlate. Ozone is paired with temperature only.
CORRELATED_PAIRS = (
    *(
        (weather, pollutant)
        for weather in WEATHER_FACTORS
        for pollutant in ("pm10", "co", "no1", "no2", "so2", "pm2_5")
    ),
    ("temperature", "o3"),
)

# SQL expressions that map the column names in `x` and `y` to report labels.
PAIR_LABELS = (
    "x AS weather_factor",
    "IF(y = 'no1', 'NO', upper(y)) AS pollution_factor",
)


def rank_country_tallies(
    mean_states: DataFrame, country_codes: DataFrame, measure: str = "pm10", k: int = 10
) -> DataFrame:
    """Merge per-country-code mean states by country name and return the top `k` countries by rounded mean."""
    merged_df = (
        replace_country_codes(mean_states, country_codes)
        .groupBy("country")
        .agg(merge_mean_states(measure).alias(measure))
    )
    return top_k(
        merged_df.withColumn(measure, rounded_mean(measure)), measure, "country", k
    )


def get_top_countries(
    df: DataFrame, country_codes: DataFrame, measure: str = "pm10", k: int = 10
) -> DataFrame:
    """Return the `k` countries with the highest rounded mean, pre-aggregating before the lookup join."""
    return rank_country_tallies(
        df.groupBy("country").agg(tally(measure).alias(measure)),
        country_codes,
        measure,
        k,
    )


def compute_correlations(
    df: DataFrame,
    pairs: Sequence[Pair] = CORRELATED_PAIRS,
    nulls: NullRule = "zero",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return `weather_factor, pollution_factor, pair_count, pearson` for each pair, per group if `by` is given.

    The served report treats nulls as 0. With `nulls="pairwise"`, each pair excludes rows where either value is null.
    """
    return compute_co_moments(df, pairs, by, nulls).selectExpr(
        *by, *PAIR_LABELS, "n AS pair_count", "pearson"
    )


def join_nearby_capitals(
    df: DataFrame, capitals: DataFrame, half_width: float = 0.1
) -> DataFrame:
    """Join each row to every capital whose bounding box contains it, regardless of the row's country."""
    return box_join(
        df, cast_capital_coordinates(capitals), "capital_lat", "capital_lng", half_width
    )


def get_top_capitals(
    df: DataFrame, capitals: DataFrame, measure: str = "no2", k: int = 10
) -> DataFrame:
    """Return the `k` capitals with the highest rounded mean within their bounding boxes."""
    return top_k(
        mean_by(join_nearby_capitals(df, capitals), ["capital"], measure),
        measure,
        "capital",
        k,
    )


def compute_grid_means(
    df: DataFrame, measure: str = "pm10", decimals: int = 1
) -> DataFrame:
    """Return the rounded mean per map cell, sorted by cell. Rows with a null coordinate are grouped separately."""
    means_df = mean_by(df, map_cell(decimals), measure)
    return means_df.withColumnRenamed(measure, f"avg_{measure}").orderBy(
        "lat_cell", "lon_cell"
    )


def top_countries_pm10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten countries with the highest mean PM10."""
    return get_top_countries(
        read_analysis_observations(spark, data_dir),
        read_table(spark, data_dir, "country_codes"),
    )


def weather_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 37 weather-pollutant correlations, treating nulls as 0."""
    return compute_correlations(read_analysis_observations(spark, data_dir)).drop(
        "pair_count"
    )


def top_capitals_no2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten capitals with the highest mean NO2 within their bounding boxes."""
    return get_top_capitals(
        read_analysis_observations(spark, data_dir),
        read_table(spark, data_dir, "capitals"),
    )


def pollution_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean PM10 per 0.1-degree cell for the heat map."""
    return compute_grid_means(read_analysis_observations(spark, data_dir))


TOP_COUNTRIES_PM10_SQL = f"""
SELECT c.country, {sql.mean_to_tenth("o.pm10")} AS pm10
FROM {sql.ANALYSIS_OBSERVATIONS} o JOIN country_codes c ON c.code = o.country
GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 NULLS LAST LIMIT 10
"""

WEATHER_CORRELATIONS_SQL = f"""
SELECT weather_factor, pollution_factor, {sql.correlation("coalesce(x, 0)", "coalesce(y, 0)")} AS pearson
FROM {sql.correlation_pairs(sql.ANALYSIS_OBSERVATIONS)} GROUP BY ALL
"""

TOP_CAPITALS_NO2_SQL = f"""
SELECT capital, {sql.mean_to_tenth("no2")} AS no2
FROM {sql.ANALYSIS_OBSERVATIONS} JOIN {sql.CAPITALS} ON {sql.IN_CAPITAL_BOX}
GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 NULLS LAST LIMIT 10
"""

POLLUTION_GRID_SQL = f"""
SELECT {sql.round_to_tenth("lat")} AS lat_cell, {sql.round_to_tenth("lon")} AS lon_cell, {sql.mean_to_tenth("pm10")} AS avg_pm10
FROM {sql.ANALYSIS_OBSERVATIONS} GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
"""
