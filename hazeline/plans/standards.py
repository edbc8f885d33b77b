"""Compare stored readings with public health standards. Negative readings are error sentinels and are ignored."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    expr,
    floor,
    when,
)

from hazeline import sql_fragments as sql
from hazeline.functions.clock import SECONDS_PER_HOUR, epoch_to_utc_date
from hazeline.functions.means import is_mean_above, merge_mean_states, tally
from hazeline.operators.grid import degree_cell
from hazeline.operators.selection import (
    filter_not_null,
    nullify_negative_concentrations,
)
from hazeline.sources.tables import read_analysis_observations

# The European Air Quality Index as used in 2024: the upper bounds of levels 1 (good) to 5 (very poor) in µg/m³.
# Anything higher is level 6.
INDEX_BOUNDS = {
    "pm2_5": (10, 20, 25, 50, 75),
    "pm10": (20, 40, 50, 100, 150),
    "no2": (40, 90, 120, 230, 340),
    "o3": (50, 100, 130, 240, 380),
    "so2": (100, 200, 350, 500, 750),
}
# Pollutants whose bounds apply to 24-hour rolling means. All other bounds apply to hourly means.
PARTICULATE_POLLUTANTS = ("pm2_5", "pm10")

# The World Health Organization's 2021 guideline levels for 24-hour means, in µg/m³.
DAILY_GUIDELINES = {"pm2_5": 15, "pm10": 45, "no2": 25, "so2": 40, "co": 4000}


def count_index_level_hours(
    df: DataFrame, bounds: Mapping[str, Sequence[float]] = INDEX_BOUNDS
) -> DataFrame:
    """Count cell-hours on the one-degree grid by country, index level and dominant pollutant.

    Each cell-hour with a reading takes the highest level among its pollutants. Ties go to the first in `bounds`.
    """
    hourly_df = (
        nullify_negative_concentrations(
            filter_not_null(df, "lat", "lon", "pollution_dt"), *bounds
        )
        .groupBy(
            "country",
            *degree_cell(),
            floor(col("pollution_dt") / SECONDS_PER_HOUR).alias("hour"),
        )
        .agg(*(tally(name).alias(name) for name in bounds))
    )
    window_24h = (
        "OVER (PARTITION BY country, lat_deg, lon_deg ORDER BY hour RANGE 23 PRECEDING)"
    )
    level_cols = (
        when(
            col(f"{name}.n") > 0,
            sum(is_mean_above(name, bound).cast("int") for bound in upper_bounds) + 1,
        )
        for name, upper_bounds in bounds.items()
    )
    pollutants_sql = ", ".join(f"'{name}'" for name in bounds)
    counts_df = (
        hourly_df.withColumns(
            {
                name: merge_mean_states(name, window_24h)
                for name in bounds
                if name in PARTICULATE_POLLUTANTS
            }
        )
        .select("country", array(*level_cols).alias("levels"))
        .withColumn("level", array_max("levels"))
        .groupBy(
            "country",
            "level",
            expr(
                f"elt(int(array_position(levels, level)), {pollutants_sql}) AS pollutant"
            ),
        )
        .agg(count("level").alias("cell_hours"))
        .filter("cell_hours > 0")
    )
    return counts_df.withColumn(
        "share",
        col("cell_hours") / F.sum("cell_hours").over(Window.partitionBy("country")),
    )


def count_guideline_breaches(
    df: DataFrame, guidelines: Mapping[str, float] = DAILY_GUIDELINES
) -> DataFrame:
    """Count one-degree cell-days with data, and those with a mean above the guideline, per country and pollutant."""
    daily_df = (
        nullify_negative_concentrations(
            filter_not_null(df, "lat", "lon", "pollution_dt"), *guidelines
        )
        .groupBy("country", *degree_cell(), epoch_to_utc_date())
        .agg(*(tally(name).alias(name) for name in guidelines))
    )
    breach_flags = (
        when(col(f"{name}.n") > 0, is_mean_above(name, limit)).alias(name)
        for name, limit in guidelines.items()
    )
    return (
        daily_df.select("country", *breach_flags)
        .unpivot("country", list(guidelines), "pollutant", "above")
        .filter("above IS NOT NULL")
        .groupBy("country", "pollutant")
        .agg(count("*").alias("cell_days"), count_if("above").alias("cell_days_above"))
        .withColumn("share_above", expr("cell_days_above / cell_days"))
    )


def european_index_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical distribution of European Air Quality Index levels by country and dominant pollutant."""
    return count_index_level_hours(read_analysis_observations(spark, data_dir))


def daily_guideline_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's share of cell-days above the WHO daily guidelines for five pollutants."""
    return count_guideline_breaches(read_analysis_observations(spark, data_dir))


_INDEX_BOUNDS_SQL = ", ".join(
    str((name, list(upper_bounds), priority))
    for priority, (name, upper_bounds) in enumerate(INDEX_BOUNDS.items())
)

EUROPEAN_INDEX_LEVELS_SQL = f"""
WITH hours AS (
    SELECT country, floor(lat) AS y, floor(lon) AS x, floor(pollution_dt / 3600)::BIGINT AS hour, pollutant,
        sum({sql.to_decimal("amount")}) FILTER (amount >= 0) AS total, count(*) FILTER (amount >= 0) AS n
    FROM (FROM {sql.ANALYSIS_OBSERVATIONS} UNPIVOT INCLUDE NULLS (amount FOR pollutant IN ({", ".join(INDEX_BOUNDS)})))
    WHERE {sql.all_not_null("lat", "lon", "pollution_dt")} GROUP BY ALL),
means AS (
    SELECT h.country, h.y, h.x, h.hour, h.pollutant, sum(e.total) AS total, sum(e.n)::BIGINT AS n
    FROM hours h JOIN hours e USING (country, y, x, pollutant)
    WHERE h.hour - e.hour BETWEEN 0 AND if(pollutant IN {PARTICULATE_POLLUTANTS}, 23, 0) GROUP BY ALL)
SELECT country, level, pollutant, count(*) AS cell_hours, count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
FROM (SELECT DISTINCT ON (country, y, x, hour) country, pollutant,
        len([bound FOR bound IN uppers IF bound * n < total])::INT + 1 AS level
      FROM means JOIN (VALUES {_INDEX_BOUNDS_SQL}) bounds(pollutant, uppers, turn) USING (pollutant)
      WHERE n > 0 ORDER BY level DESC, turn)
GROUP BY 1, 2, 3
"""

DAILY_GUIDELINE_BREACHES_SQL = f"""
SELECT country, pollutant, count(*) AS cell_days, count(*) FILTER (above) AS cell_days_above,
    avg(above::INT) AS share_above
FROM (SELECT country, pollutant, sum({sql.to_decimal("amount")}) > sum(guideline) AS above
      FROM (FROM {sql.ANALYSIS_OBSERVATIONS} UNPIVOT (amount FOR pollutant IN ({", ".join(DAILY_GUIDELINES)})))
      JOIN (VALUES {", ".join(map(str, DAILY_GUIDELINES.items()))}) limits(pollutant, guideline) USING (pollutant)
      WHERE amount >= 0 AND {sql.all_not_null("lat", "lon", "pollution_dt")}
      GROUP BY country, pollutant, floor(lat), floor(lon), {sql.READING_DAY})
GROUP BY ALL
"""
