"""Data quality checks on observations: invalid keys, implausible values, late data, revisions, spikes and nulls."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    least,
    when,
)

from hazeline import sql_fragments as sql
from hazeline.functions.clock import (
    DAY,
    SECONDS_PER_HOUR,
    epoch_to_utc_date,
    timestamp_to_utc_date,
)
from hazeline.functions.geo import EUROPE, Box
from hazeline.operators.grid import degree_cell
from hazeline.operators.joins import join_lookup
from hazeline.operators.order_statistics import (
    compute_medians,
    quantile_position,
    get_values_at_positions,
)
from hazeline.operators.selection import EXCLUDED_COUNTRIES, filter_not_null
from hazeline.operators.sequences import forward_fill_missing
from hazeline.schemas import POLLUTANTS
from hazeline.sources.tables import read_analysis_observations, read_table
from hazeline.workspace import checkpoint, new_scratch_path

# Converts a distance in median absolute deviations (MAD) to standard deviations of a normal distribution.
MAD_TO_SIGMA = 0.6745


def audit_country_keys(observations: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Classify how the country ranking treats each join key, and suggest lookup codes for unmatched keys."""
    code_counts = filter_not_null(country_codes, "code").groupBy("code").count()
    key_counts = (
        observations.groupBy("country")
        .agg(count("*").alias("row_count"))
        .join(
            code_counts.selectExpr("code AS country", "count AS lookup_rows"),
            "country",
            "left",
        )
        .fillna(0, "lookup_rows")
    )
    status = (
        when(col("country").isNull(), "missing")
        .when(col("country").isin(*EXCLUDED_COUNTRIES), "excluded")
        .when(col("lookup_rows") == 0, "unlisted")
        .when(col("lookup_rows") > 1, "multiplied")
        .otherwise("matched")
    )
    normalized_key_matches = expr(
        "status = 'unlisted' AND suggested_code = upper(trim(country))"
    )
    return key_counts.withColumn("status", status).join(
        code_counts.selectExpr("code AS suggested_code"), normalized_key_matches, "left"
    )


def build_validation_rules(bbox: Box = EUROPE) -> dict[str, Column]:
    """Return named predicates that flag invalid observations. A null result is not a violation."""
    return {
        "incomplete": expr(
            "country IS NULL OR lat IS NULL OR lon IS NULL OR pollution_dt IS NULL"
        ),
        "outside_box": ~bbox.contains(),
        "negative": least(*POLLUTANTS) < 0,
        "fine_above_total": expr("pm2_5 > pm10"),
        "bad_percent": expr(
            "least(humidity, cloudiness) < 0 OR greatest(humidity, cloudiness) > 100"
        ),
        "position_mismatch": expr(
            "abs(weather_lat - lat) > 0.1D OR abs(weather_lon - lon) > 0.1D"
        ),
        "country_mismatch": expr("sys_country != country"),
    }


def validate(
    observations: DataFrame, output_path: str, rules: dict[str, Column] | None = None
) -> DataFrame:
    """Write rows to `status=clean` and `status=quarantine` partitions under a new `output_path`, in one pass.

    Quarantined rows list their `broken_rules`. Returns daily violation counts, computed from the written data.
    """
    rules = rules or build_validation_rules()
    violations = concat_ws(
        ",", *(when(condition, name) for name, condition in rules.items())
    )
    validated_df = observations.withColumn("broken", violations).selectExpr(
        *observations.columns,
        "IF(broken = '', NULL, split(broken, ',')) AS broken_rules",
        "IF(broken = '', 'clean', 'quarantine') AS status",
    )
    validated_df.write.partitionBy("status").parquet(output_path)
    written_df = observations.sparkSession.read.schema(validated_df.schema).parquet(
        output_path
    )
    return written_df.groupBy(timestamp_to_utc_date().alias("day")).agg(
        count("*").alias("row_count"),
        *(count_if(array_contains("broken_rules", name)).alias(name) for name in rules),
        count("broken_rules").alias("rejected"),
    )


def compute_delay_percentiles(
    observations: DataFrame, late_after_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Compute exact percentiles of reading-to-message delay in seconds per country, to help size watermarks."""
    delays = observations.selectExpr(
        "country", "try_subtract(unix_seconds(ts), pollution_dt) AS delay"
    )
    quantiles = {
        "p50_seconds": 0.5,
        "p95_seconds": 0.95,
        "p99_seconds": 0.99,
        "max_seconds": 1,
    }
    positions = {
        name: quantile_position(quantile) for name, quantile in quantiles.items()
    }
    delay_stats = get_values_at_positions(
        delays,
        ["country"],
        "delay",
        positions,
        {"late_rows": col("delay") > late_after_seconds},
    )
    return delay_stats.selectExpr("country", "n AS row_count", *positions, "late_rows")


def compute_revision_stats(observations: DataFrame, measure: str = "pm10") -> DataFrame:
    """Count readings resent with a different value per reading day, with the size and delay of the revisions.

    Each value keeps its earliest delivery timestamp, so a duplicate delivery does not count as a later revision.
    """
    readings = (
        filter_not_null(observations, "lat", "lon", "pollution_dt", measure)
        .groupBy("lat", "lon", "pollution_dt", measure)
        .agg(F.min("ts").alias("ts"))
        .groupBy("lat", "lon", "pollution_dt")
        .agg(
            expr(f"nullif(max({measure}) - min({measure}), 0) AS change"),
            expr("unix_seconds(max(ts)) - unix_seconds(min(ts)) AS seconds"),
        )
    )
    return readings.groupBy(epoch_to_utc_date().alias("day")).agg(
        count("*").alias("readings"),
        count("change").alias("revised"),
        avg("change").alias("mean_change"),
        F.max("change").alias("max_change"),
        expr("max(IF(change IS NULL, NULL, seconds)) AS max_seconds_apart"),
    )


def find_spikes(
    df: DataFrame, measure: str = "pm10", threshold: float = 3.5
) -> DataFrame:
    """Return rows whose modified z-score within their country exceeds `threshold`, with median, `mad` and `score`.

    Median and median absolute deviation are used because the spikes themselves would inflate the mean and
    standard deviation.
    """
    median_col = f"median_{measure}"
    value_counts = checkpoint(
        filter_not_null(df, measure).groupBy("country", measure).count()
    )
    medians = checkpoint(
        compute_medians(value_counts, ["country"], measure, median_col, weight="count")
    )
    deviations = join_lookup(value_counts, medians, ["country"]).selectExpr(
        "*", f"abs({measure} - {median_col}) AS deviation"
    )
    mad_by_country = checkpoint(
        compute_medians(
            deviations, ["country", median_col], "deviation", "mad", weight="count"
        )
    )
    score = expr(f"try_divide({MAD_TO_SIGMA}D * ({measure} - {median_col}), mad)")
    scored = join_lookup(df, mad_by_country, ["country"]).select(
        *df.columns, median_col, "mad", score.alias("score")
    )
    return scored.filter(col("score") > threshold)


def impute_from_nearby(
    observations: DataFrame, column: str = "visibility", max_age: int = DAY
) -> DataFrame:
    """Return rows missing `column`, forward-filled within their one-degree cell, with the source time as `donor_dt`."""
    with_cells = filter_not_null(observations, "lat", "lon", "pollution_dt").select(
        "*", *degree_cell()
    )
    filled = forward_fill_missing(
        with_cells, ["lat_deg", "lon_deg"], "pollution_dt", column, max_age
    )
    return filled.select(
        *observations.drop(column).columns, col("donor_time").alias("donor_dt"), column
    )


def country_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stored rows the country ranking drops or double-counts."""
    return audit_country_keys(
        read_table(spark, data_dir, "observations"),
        read_table(spark, data_dir, "country_codes"),
    )


def validate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid observations and count rule violations per day."""
    return validate(
        read_table(spark, data_dir, "observations"),
        new_scratch_path(spark, "validated"),
    )


def reading_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each country's readings take to reach the topic."""
    return compute_delay_percentiles(read_table(spark, data_dir, "observations"))


def reading_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and size of the provider's PM10 revisions, to show when a day's figures are final."""
    return compute_revision_stats(read_table(spark, data_dir, "observations"))


def pm10_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find PM10 readings that are high outliers for their country."""
    return find_spikes(
        read_analysis_observations(spark, data_dir).select(
            "ts", "country", "lat", "lon", "pollution_dt", "pm10"
        )
    )


def fill_missing_visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing visibility from the latest nearby reading that is at most one day old."""
    observations = read_table(spark, data_dir, "observations")
    return impute_from_nearby(
        observations.select("ts", "lat", "lon", "pollution_dt", "visibility")
    )


COUNTRY_KEY_AUDIT_SQL = """
SELECT *,
    CASE WHEN country IS NULL THEN 'missing' WHEN country IN ('DZ', 'IQ', 'TN') THEN 'excluded'
        WHEN lookup_rows = 0 THEN 'unlisted' WHEN lookup_rows > 1 THEN 'multiplied' ELSE 'matched' END AS status,
    CASE WHEN status = 'unlisted' AND upper(trim(country)) IN (SELECT code FROM country_codes)
        THEN upper(trim(country)) END AS suggested_code
FROM (SELECT o.country, count(*) AS row_count,
        (SELECT count(*) FROM country_codes WHERE code = o.country) AS lookup_rows
      FROM observations o GROUP BY 1)
"""

VALIDATE_OBSERVATIONS_SQL = f"""
SELECT day, count(*) AS row_count, count(CASE WHEN COLUMNS(* EXCLUDE (day)) THEN 1 END)
FROM (
    SELECT {sql.RECORD_DAY} AS day, NOT ({sql.all_not_null("country", "lat", "lon", "pollution_dt")}) AS incomplete,
        lat < {EUROPE.south}e0 OR lat > {EUROPE.north}e0 OR lon < {EUROPE.west}e0 OR lon > {EUROPE.east}e0
            AS outside_box,
        {" OR ".join(f"{name} < 0" for name in POLLUTANTS)} AS negative,
        pm2_5 > pm10 AS fine_above_total,
        humidity NOT BETWEEN 0 AND 100 OR cloudiness NOT BETWEEN 0 AND 100 AS bad_percent,
        abs(weather_lat - lat) > 0.1 OR abs(weather_lon - lon) > 0.1 AS position_mismatch,
        sys_country != country AS country_mismatch,
        incomplete OR outside_box OR negative OR fine_above_total OR bad_percent OR position_mismatch
            OR country_mismatch AS rejected
    FROM observations)
GROUP BY 1
"""

READING_DELAYS_SQL = """
SELECT country, n AS row_count, sorted[ceil(0.5 * n)::BIGINT] AS p50_seconds,
    sorted[ceil(0.95 * n)::BIGINT] AS p95_seconds, sorted[ceil(0.99 * n)::BIGINT] AS p99_seconds,
    sorted[n] AS max_seconds, late_rows
FROM (SELECT country, count(*) AS n, list_sort(list(delay)) AS sorted, count(*) FILTER (delay > 3600) AS late_rows
      FROM (SELECT country, floor(epoch(ts))::BIGINT - pollution_dt AS delay FROM observations)
      WHERE delay IS NOT NULL GROUP BY 1)
"""

READING_REVISIONS_SQL = f"""
SELECT {sql.READING_DAY} AS day, count(*) AS readings, count(*) FILTER (versions > 1) AS revised,
    avg(change) FILTER (versions > 1) AS mean_change, max(change) FILTER (versions > 1) AS max_change,
    max(seconds) FILTER (versions > 1) AS max_seconds_apart
FROM (SELECT lat, lon, pollution_dt, count(DISTINCT pm10) AS versions, max(pm10) - min(pm10) AS change,
        (floor(epoch(max(ts))) - floor(epoch(min(ts))))::BIGINT AS seconds
      FROM (SELECT DISTINCT ON (lat, lon, pollution_dt, pm10) * FROM observations ORDER BY ts)
      WHERE {sql.all_not_null("lat", "lon", "pollution_dt", "pm10")} GROUP BY ALL)
GROUP BY 1
"""

PM10_SPIKES_SQL = f"""
SELECT ts, country, lat, lon, pollution_dt, pm10, median_pm10, mad, 0.6745 * (pm10 - median_pm10) / mad AS score
FROM (SELECT *, median(abs(pm10 - median_pm10)) OVER (PARTITION BY country) AS mad
      FROM (SELECT *, median(pm10) OVER (PARTITION BY country) AS median_pm10 FROM {sql.ANALYSIS_OBSERVATIONS}))
WHERE mad > 0 AND score > 3.5
"""

FILL_MISSING_VISIBILITY_SQL = f"""
WITH located AS (
    SELECT *, floor(lat) AS y, floor(lon) AS x FROM observations WHERE {sql.all_not_null("lat", "lon", "pollution_dt")})
SELECT ts, lat, lon, pollution_dt, donor.pollution_dt AS donor_dt, donor.visibility
FROM (SELECT ts, lat, lon, pollution_dt,
        (SELECT struct_pack(d.pollution_dt, d.visibility) FROM located d
         WHERE d.y = o.y AND d.x = o.x AND d.visibility IS NOT NULL
            AND d.pollution_dt BETWEEN o.pollution_dt - 86400 AND o.pollution_dt
         ORDER BY d.pollution_dt DESC, d.visibility LIMIT 1) AS donor
      FROM located o WHERE visibility IS NULL)
"""
