"""Pollution aggregated by weather, wind, air quality index (AQI), time of day and calendar period."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lag,
    struct,
    trunc,
    try_add,
    try_divide,
    weekday,
)

from hazeline import sql_fragments as sql
from hazeline.functions.clock import DAY, SECONDS_PER_HOUR, epoch_to_utc_date
from hazeline.operators.messages import to_readings
from hazeline.operators.selection import exclude_countries, filter_not_null
from hazeline.sources.tables import read_analysis_observations
from hazeline.sources.topics import open_retained_topic
from hazeline.workspace import checkpoint

# Compass sectors, clockwise from north, and the wind speed in m/s below which direction is ignored.
WIND_SECTORS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")
CALM_WIND_THRESHOLD = 0.5

# Rollup levels, from finest to coarsest.
ROLLUP_LEVELS = ("day", "month", "country", "total")


def aggregate_by_condition(df: DataFrame) -> DataFrame:
    """Compute mean pollution per trimmed, lowercased weather condition, and its PM10 ratio to the overall mean."""
    mean_exprs = (avg(name).alias(f"mean_{name}") for name in ("pm10", "no2", "o3"))
    by_condition = df.groupBy(
        F.expr("nullif(lower(trim(weather_description)), '') AS condition")
    )
    condition_stats = checkpoint(
        by_condition.agg(
            count("*").alias("row_count"), *mean_exprs, count("pm10").alias("n")
        )
    )
    overall_mean = condition_stats.selectExpr(
        "try_divide(sum(mean_pm10 * n), sum(n))"
    ).scalar()
    return condition_stats.withColumn(
        "pm10_ratio", try_divide("mean_pm10", overall_mean)
    ).drop("n")


def compute_wind_rose(readings: DataFrame) -> DataFrame:
    """Compute the share of readings and mean PM10 per country and sector the wind blows from."""
    sector_expr = f"IF(wind_speed < {CALM_WIND_THRESHOLD}, 'calm', array{WIND_SECTORS}[int((wind_deg + 22) div 45) % 8]) AS sector"
    sector_stats = (
        filter_not_null(readings, "pm10", "wind_speed")
        .filter(col("wind_deg").between(0, 360))
        .groupBy("country", F.expr(sector_expr))
        .agg(count("*").alias("reading_count"), avg("pm10").alias("mean_pm10"))
    )
    share = col("reading_count") / F.sum("reading_count").over(
        Window.partitionBy("country")
    )
    return sector_stats.select(
        "country", "sector", "reading_count", share.alias("share"), "mean_pm10"
    )


def count_aqi_levels(readings: DataFrame) -> DataFrame:
    """Count readings at each AQI level per country and day, with the share of valid values that are poor (4 or 5)."""
    by_country_day = filter_not_null(readings, "pollution_dt").groupBy(
        "country", epoch_to_utc_date().alias("day")
    )
    valid_count_expr = "count_if(aqi >= 1 AND aqi <= 5)"
    return by_country_day.agg(
        *(F.expr(f"count_if(aqi = {level}) AS aqi_{level}") for level in range(1, 6)),
        F.expr(f"count(*) - {valid_count_expr} AS aqi_unknown"),
        F.expr(
            f"try_divide(count_if(aqi IN (4, 5)), {valid_count_expr}) AS poor_share"
        ),
    )


def compute_calendar_rollup(df: DataFrame) -> DataFrame:
    """Roll up row counts, distinct sites and pollution by country, month and day, with subtotals and a grand total.

    Distinct counts are not additive across levels, but counts of each site's first occurrence are. Flagging those
    takes one shuffle of the daily site aggregates; a distinct count at each level would shuffle four times as much.
    """
    additive_aggs = {"n": "count(*)"}
    additive_aggs |= {
        f"{name}_{agg_func}": f"{agg_func}({name})"
        for name in ("pm10", "no2")
        for agg_func in ("sum", "count")
    }
    daily_site_stats = (
        filter_not_null(df, "pollution_dt")
        .groupBy("lat", "lon", "country", epoch_to_utc_date().alias("day"))
        .agg(
            F.max("pm10").alias("peak"),
            *(F.expr(expr).alias(name) for name, expr in additive_aggs.items()),
        )
        .withColumn("month", trunc("day", "month"))
    )
    previous_keys = lag(struct("country", "month")).over(
        Window.partitionBy("lat", "lon").orderBy("country", "day")
    )
    flagged = daily_site_stats.withColumn("before", previous_keys).selectExpr(
        "*",
        """CASE WHEN lat IS NULL OR lon IS NULL THEN 0 WHEN before IS NULL THEN 4
            WHEN NOT before.country <=> country THEN 3 WHEN before.month != month THEN 2 ELSE 1 END AS new_levels""",
    )
    daily_stats = flagged.groupBy("country", "month", "day").agg(
        F.max("peak").alias("peak"),
        *(F.sum(name).alias(name) for name in additive_aggs),
        *(
            F.expr(f"count_if(new_levels > {level_index}) AS new_in_{level}")
            for level_index, level in enumerate(ROLLUP_LEVELS)
        ),
    )
    # Add a zero-count placeholder so that empty input still produces a grand total.
    placeholder = df.sparkSession.sql(
        f"SELECT 0L AS n, 0L AS new_in_{ROLLUP_LEVELS[-1]}"
    )
    daily_stats = daily_stats.unionByName(placeholder, allowMissingColumns=True)
    level_index_expr = "bit_count(grouping_id())"
    rolled_up = daily_stats.rollup("country", "month", "day").agg(
        F.expr(f"array{ROLLUP_LEVELS}[{level_index_expr}] AS level"),
        F.sum("n").alias("row_count"),
        F.expr(
            f"array({', '.join(f'sum(new_in_{level})' for level in ROLLUP_LEVELS)})[{level_index_expr}] AS site_count"
        ),
        F.expr("try_divide(sum(pm10_sum), sum(pm10_count)) AS mean_pm10"),
        F.max("peak").alias("max_pm10"),
        F.expr("try_divide(sum(no2_sum), sum(no2_count)) AS mean_no2"),
    )
    return rolled_up.filter(f"row_count > 0 OR level = '{ROLLUP_LEVELS[-1]}'").select(
        "level", *rolled_up.drop("level").columns
    )


def aggregate_by_local_hour(df: DataFrame) -> DataFrame:
    """Compute mean NO2 and CO by country, weekend flag and local hour, using each row's UTC offset."""
    with_local_time = filter_not_null(df, "pollution_dt", "timezone").withColumn(
        "clock", try_add("pollution_dt", "timezone")
    )
    by_hour = with_local_time.groupBy(
        "country",
        (weekday(epoch_to_utc_date("clock")) >= 5).alias("weekend"),
        F.expr(f"int(pmod(clock, {DAY}) div {SECONDS_PER_HOUR}) AS local_hour"),
    )
    return by_hour.agg(
        count("*").alias("row_count"),
        avg("no2").alias("mean_no2"),
        avg("co").alias("mean_co"),
    )


def aggregate_by_daylight(df: DataFrame) -> DataFrame:
    """Compute day and night mean ozone and NO2 per country. Polar night rows have no sunrise and are excluded."""
    valid_df = filter_not_null(df, "pollution_dt").filter("sunrise < sunset")
    period_predicates = {"day": "sunrise <= pollution_dt AND pollution_dt < sunset"}
    period_predicates["night"] = f"NOT ({period_predicates['day']})"
    return valid_df.groupBy("country").agg(
        *(
            F.expr(f"count_if({predicate}) AS {period}_rows")
            for period, predicate in period_predicates.items()
        ),
        *(
            F.expr(f"avg(IF({predicate}, {pollutant}, NULL)) AS {period}_{pollutant}")
            for pollutant in ("o3", "no2")
            for period, predicate in period_predicates.items()
        ),
    )


def _load_retained_readings(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return exclude_countries(
        to_readings(open_retained_topic(spark, data_dir).read(), ["country", *columns])
    )


def pollution_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pollution by reported weather condition."""
    return aggregate_by_condition(read_analysis_observations(spark, data_dir))


def pollution_wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's PM10 wind rose. Wind direction is only available in the topic."""
    return compute_wind_rose(
        _load_retained_readings(spark, data_dir, "pm10", "wind_speed", "wind_deg")
    )


def aqi_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of the provider's AQI per country and day. AQI is only available in the topic."""
    return count_aqi_levels(
        _load_retained_readings(spark, data_dir, "pollution_dt", "aqi")
    )


def pollution_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up pollution by country, month and day for drill-down dashboards."""
    return compute_calendar_rollup(read_analysis_observations(spark, data_dir))


def traffic_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic-related pollutants by local hour."""
    return aggregate_by_local_hour(read_analysis_observations(spark, data_dir))


def daylight_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daytime and nighttime ozone and NO2."""
    return aggregate_by_daylight(read_analysis_observations(spark, data_dir))


POLLUTION_BY_WEATHER_SQL = f"""
SELECT nullif(lower(trim(weather_description)), '') AS condition, count(*) AS row_count,
    avg(pm10) AS mean_pm10, avg(no2) AS mean_no2, avg(o3) AS mean_o3,
    avg(pm10) / (SELECT nullif(avg(pm10), 0) FROM {sql.ANALYSIS_OBSERVATIONS}) AS pm10_ratio
FROM {sql.ANALYSIS_OBSERVATIONS} GROUP BY 1
"""

POLLUTION_WIND_ROSE_SQL = f"""
SELECT country, if(wind_speed < 0.5, 'calm', {[*WIND_SECTORS, "N"]}[round(wind_deg / 45)::INT + 1]) AS sector,
    count(*) AS reading_count, count(*) / sum(count(*)) OVER (PARTITION BY country) AS share,
    avg(pm10) AS mean_pm10
FROM {sql.ANALYSIS_READINGS} WHERE {sql.all_not_null("pm10", "wind_speed")} AND wind_deg BETWEEN 0 AND 360 GROUP BY 1, 2
"""

AQI_DISTRIBUTION_SQL = f"""
SELECT country, {sql.READING_DAY} AS day,
    {", ".join(f"count(*) FILTER (aqi = {level}) AS aqi_{level}" for level in range(1, 6))},
    count(*) FILTER (aqi IS NULL OR aqi NOT BETWEEN 1 AND 5) AS aqi_unknown,
    (aqi_4 + aqi_5) / nullif(count(*) - aqi_unknown, 0) AS poor_share
FROM {sql.ANALYSIS_READINGS} WHERE pollution_dt IS NOT NULL GROUP BY 1, 2
"""

POLLUTION_ROLLUP_SQL = f"""
SELECT CASE grouping(country, month, day) WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'country'
        ELSE 'total' END AS level,
    country, month, day, count(*) AS row_count,
    count(DISTINCT (lat, lon)) FILTER ({sql.all_not_null("lat", "lon")}) AS site_count,
    avg(pm10) AS mean_pm10, max(pm10) AS max_pm10, avg(no2) AS mean_no2
FROM (SELECT *, {sql.READING_DAY} AS day, date_trunc('month', day)::DATE AS month
      FROM {sql.ANALYSIS_OBSERVATIONS} WHERE pollution_dt IS NOT NULL)
GROUP BY ROLLUP (country, month, day)
"""

TRAFFIC_HOUR_PROFILE_SQL = f"""
SELECT country, isodow(clock) >= 6 AS weekend, hour(clock)::INT AS local_hour, count(*) AS row_count,
    avg(no2) AS mean_no2, avg(co) AS mean_co
FROM (SELECT *, make_timestamp((pollution_dt + timezone) * 1000000) AS clock FROM {sql.ANALYSIS_OBSERVATIONS})
WHERE clock IS NOT NULL GROUP BY ALL
"""

DAYLIGHT_CONTRAST_SQL = f"""
SELECT country, count(*) FILTER (lit) AS day_rows, count(*) FILTER (NOT lit) AS night_rows,
    avg(o3) FILTER (lit) AS day_o3, avg(o3) FILTER (NOT lit) AS night_o3,
    avg(no2) FILTER (lit) AS day_no2, avg(no2) FILTER (NOT lit) AS night_no2
FROM (SELECT *, pollution_dt >= sunrise AND pollution_dt < sunset AS lit FROM {sql.ANALYSIS_OBSERVATIONS})
WHERE pollution_dt IS NOT NULL AND sunrise < sunset GROUP BY 1
"""
