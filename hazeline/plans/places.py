"""Pollution metrics for populated areas: capitals and towns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr

from hazeline import sql_fragments as sql
from hazeline.functions.clock import epoch_to_utc_date
from hazeline.functions.means import (
    mean,
    is_mean_above,
    merge_mean_states,
    rounded_mean,
    tally,
)
from hazeline.operators.grid import (
    cell_position,
    cell_mean_states,
    daily_degree_mean_states,
    degree_cell,
)
from hazeline.operators.selection import filter_not_null
from hazeline.operators.sequences import interpolate_missing_days
from hazeline.operators.spatial import box_join, nearest_join, radius_join
from hazeline.plans.reports import join_nearby_capitals
from hazeline.schemas import PM10_LIMIT
from hazeline.sources.lookups import cast_capital_coordinates
from hazeline.sources.tables import read_analysis_observations, read_table
from hazeline.workspace import checkpoint

_TOWN_COORD_COLUMNS = ["town_lat", "town_lon"]


def _prepare_towns_for_join(towns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the towns with coordinate columns renamed for a spatial join, and their distinct coordinates."""
    renamed = towns.withColumnsRenamed({"lat": "town_lat", "lon": "town_lon"})
    return renamed, renamed.select(*_TOWN_COORD_COLUMNS).distinct()


def compute_town_means(
    df: DataFrame, towns: DataFrame, measure: str = "no2", half_width: float = 0.1
) -> DataFrame:
    """Compute the row count and rounded mean within each town's bounding box.

    Rows are pre-aggregated by site to limit join fan-out when a frequently sampled site matches many towns.
    """
    towns, town_coords = _prepare_towns_for_join(towns)
    site_stats = (
        filter_not_null(df, "lat", "lon")
        .groupBy("lat", "lon")
        .agg(count("*").alias("n"), tally(measure).alias("tally"))
    )
    town_stats = (
        box_join(site_stats, town_coords, *_TOWN_COORD_COLUMNS, half_width)
        .groupBy(*_TOWN_COORD_COLUMNS)
        .agg(F.sum("n").alias("n"), merge_mean_states("tally").alias("tally"))
    )
    return towns.join(town_stats, _TOWN_COORD_COLUMNS, "left").select(
        "town_id",
        "town",
        expr("coalesce(n, 0) AS row_count"),
        rounded_mean("tally").alias(measure),
    )


def compute_capital_daily_means(
    df: DataFrame, capitals: DataFrame, measure: str = "no2"
) -> DataFrame:
    """Compute daily means per named capital, linearly interpolating gaps between its first and last day with data."""
    matches = join_nearby_capitals(
        filter_not_null(df, measure, "pollution_dt"),
        filter_not_null(capitals, "capital"),
    )
    daily_means = matches.groupBy("capital", epoch_to_utc_date().alias("day")).agg(
        count("*").alias("match_count"), avg(measure).alias(measure)
    )
    return interpolate_missing_days(daily_means, ["capital"], measure, "match_count")


def compute_distance_gradient(
    df: DataFrame, capitals: DataFrame, measure: str = "no2", band_km: int = 25
) -> DataFrame:
    """Compute the mean of `measure` by nearest capital and distance band."""
    named_capitals = filter_not_null(cast_capital_coordinates(capitals), "capital")
    by_site = filter_not_null(df, measure, "lat", "lon").groupBy("lat", "lon")
    site_totals = checkpoint(
        by_site.agg(count("*").alias("n"), F.sum(measure).alias("total"))
    )
    return (
        nearest_join(
            site_totals, named_capitals, "capital_lat", "capital_lng", "capital"
        )
        .groupBy(
            "capital",
            expr(f"int(floor(distance_km / {band_km}) * {band_km}) AS band_km"),
        )
        .agg(
            F.sum("n").alias("row_count"),
            expr(f"sum(total) / sum(n) AS mean_{measure}"),
        )
    )


def interpolate_at_towns(
    df: DataFrame, towns: DataFrame, measure: str = "pm10", radius_km: float = 50
) -> DataFrame:
    """Estimate `measure` at each town by inverse distance weighting of the grid cells within `radius_km`.

    Weights are the inverse squared distance, with distances clamped to a minimum of 1 km.
    """
    towns, town_coords = _prepare_towns_for_join(towns)
    cells = (
        cell_mean_states(df, measure)
        .select(*cell_position(), mean("tally"))
        .toDF("lat", "lon", "level")
    )
    # There are few cells but each joins to many towns, so stop AQE from coalescing them into one partition.
    cells = cells.repartition(
        df.sparkSession.sparkContext.defaultParallelism, "lat", "lon"
    )
    estimates = (
        radius_join(cells, town_coords, *_TOWN_COORD_COLUMNS, radius_km)
        .withColumn("weight", expr("1 / greatest(distance_km * distance_km, 1)"))
        .groupBy(*_TOWN_COORD_COLUMNS)
        .agg(
            count("*").alias("cell_count"),
            expr(f"sum(weight * level) / sum(weight) AS {measure}"),
        )
    )
    return towns.join(estimates, _TOWN_COORD_COLUMNS, "left").selectExpr(
        "town_id", "coalesce(cell_count, 0) AS cell_count", measure
    )


def compute_exposure(
    df: DataFrame, towns: DataFrame, measure: str = "pm10", limit: float = PM10_LIMIT
) -> DataFrame:
    """Sum the town population in one-degree cells with data, and in cells above `limit`, per country and day."""
    cell_populations = (
        filter_not_null(towns, "country", "lat", "lon")
        .filter("population > 0")
        .groupBy("country", *degree_cell())
        .agg(F.sum("population").alias("population"))
    )
    daily_mean_states = daily_degree_mean_states(df, measure)
    daily_means = daily_mean_states.withColumns(
        {"level": mean("tally"), "above": is_mean_above("tally", limit)}
    )
    return (
        daily_means.join(cell_populations, ["lat_deg", "lon_deg"])
        .groupBy("country", "day")
        .agg(
            F.sum("population").alias("covered_population"),
            expr("sum(IF(above, population, 0)) AS exposed_population"),
            expr(f"sum(level * population) / sum(population) AS weighted_{measure}"),
        )
    )


def capital_box_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations used in the capital ranking, each with its matched capital."""
    matches = join_nearby_capitals(
        read_analysis_observations(spark, data_dir),
        read_table(spark, data_dir, "capitals"),
    )
    return matches.select(
        "capital",
        "capital_lat",
        "capital_lng",
        "ts",
        "country",
        "lat",
        "lon",
        "pollution_dt",
        "no2",
    )


def town_no2_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean NO2 around each town."""
    return compute_town_means(
        read_analysis_observations(spark, data_dir),
        read_table(spark, data_dir, "towns"),
    )


def capital_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily NO2 time series for each capital."""
    return compute_capital_daily_means(
        read_analysis_observations(spark, data_dir),
        read_table(spark, data_dir, "capitals"),
    )


def nearest_capital_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean NO2 by distance from the nearest capital."""
    return compute_distance_gradient(
        read_analysis_observations(spark, data_dir),
        read_table(spark, data_dir, "capitals"),
    )


def interpolate_towns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate PM10 at each town from the surrounding grid cells."""
    return interpolate_at_towns(
        read_analysis_observations(spark, data_dir),
        read_table(spark, data_dir, "towns"),
    )


def population_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the town population exposed to PM10 above the limit."""
    return compute_exposure(
        read_analysis_observations(spark, data_dir),
        read_table(spark, data_dir, "towns"),
    )


def _haversine_km_sql(lat: str, lon: str) -> str:
    return f"""2 * 6371 * asin(sqrt(least(1, sin(radians({lat} - lat) / 2) ^ 2
        + cos(radians(lat)) * cos(radians({lat})) * sin(radians({lon} - lon) / 2) ^ 2)))"""


CAPITAL_BOX_MATCHES_SQL = f"""
SELECT capital, capital_lat, capital_lng, ts, country, lat, lon, pollution_dt, no2
FROM {sql.ANALYSIS_OBSERVATIONS} JOIN {sql.CAPITALS} ON {sql.IN_CAPITAL_BOX}
"""

TOWN_NO2_MEANS_SQL = f"""
SELECT town_id, town, count(o.ts) AS row_count, {sql.mean_to_tenth("no2")} AS no2
FROM towns t LEFT JOIN {sql.ANALYSIS_OBSERVATIONS} o
    ON o.lat BETWEEN t.lat - 0.1 AND t.lat + 0.1 AND o.lon BETWEEN t.lon - 0.1 AND t.lon + 0.1
GROUP BY 1, 2
"""

CAPITAL_DAILY_SERIES_SQL = f"""
WITH daily AS (
    SELECT capital, {sql.READING_DAY} AS day, count(*) AS n, avg(no2) AS level
    FROM ({CAPITAL_BOX_MATCHES_SQL}) WHERE {sql.all_not_null("capital", "no2", "pollution_dt")} GROUP BY ALL),
calendar AS (SELECT capital, min(day) + unnest(range(max(day) - min(day) + 1))::INT AS day FROM daily GROUP BY 1)
SELECT c.capital, c.day, if(a.day = c.day, a.n, 0) AS match_count,
    if(a.day = c.day, a.level, a.level + (b.level - a.level) * (c.day - a.day) / (b.day - a.day)) AS no2
FROM calendar c
ASOF JOIN daily a ON a.capital = c.capital AND a.day <= c.day
ASOF JOIN daily b ON b.capital = c.capital AND b.day >= c.day
"""

NEAREST_CAPITAL_GRADIENT_SQL = f"""
WITH measured AS (FROM {sql.ANALYSIS_OBSERVATIONS} WHERE {sql.all_not_null("no2", "lat", "lon")}),
nearest AS (
    SELECT DISTINCT ON (lat, lon) lat, lon, capital, {_haversine_km_sql("capital_lat", "capital_lng")} AS km
    FROM (SELECT DISTINCT lat, lon FROM measured)
    JOIN {sql.CAPITALS} ON {sql.all_not_null("capital", "capital_lat", "capital_lng")} ORDER BY km, capital)
SELECT capital, (floor(km / 25) * 25)::INT AS band_km, count(*) AS row_count, avg(no2) AS mean_no2
FROM measured JOIN nearest USING (lat, lon) GROUP BY ALL
"""

INTERPOLATE_TOWNS_SQL = f"""
SELECT town_id, count(km) AS cell_count,
    sum(mean_pm10 / greatest(km, 1) ^ 2) / sum(1 / greatest(km, 1) ^ 2) AS pm10
FROM towns LEFT JOIN (
    SELECT town_id, mean_pm10, {_haversine_km_sql("y / 10", "x / 10")} AS km
    FROM towns JOIN {sql.PM10_CELLS} ON y BETWEEN lat * 10 - 5 AND lat * 10 + 5
    WHERE lon IS NOT NULL AND km <= 50) USING (town_id)
GROUP BY 1
"""

POPULATION_EXPOSURE_SQL = f"""
SELECT country, day, sum(population)::BIGINT AS covered_population,
    sum(if(above_50, population, 0))::BIGINT AS exposed_population,
    sum(mean_pm10 * population) / sum(population) AS weighted_pm10
FROM towns JOIN {sql.PM10_DAILY_DEGREE_CELLS} ON lat_deg = floor(lat) AND lon_deg = floor(lon)
WHERE country IS NOT NULL AND population > 0 GROUP BY ALL
"""
