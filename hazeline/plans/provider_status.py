"""Provider health metrics and outage detection from API call logs."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from hazeline import sql_fragments as sql
from hazeline.functions.clock import hour_start
from hazeline.functions.responses import is_failed_call
from hazeline.operators.order_statistics import (
    quantile_position,
    get_values_at_positions,
)
from hazeline.operators.sequences import find_consecutive_runs
from hazeline.sources.providers import ENDPOINT_PATHS, POINT_KEY
from hazeline.sources.tables import read_table

HTTP_TOO_MANY_REQUESTS = 429


def _deduplicate_calls(calls: DataFrame) -> DataFrame:
    return calls.select(
        *POINT_KEY, "requested_at", "ended_at", "http_status"
    ).distinct()


def compute_hourly_health(calls_by_endpoint: Mapping[str, DataFrame]) -> DataFrame:
    """Compute total, failed and throttled call counts and exact p50 and p95 latency per endpoint and UTC hour."""
    endpoint_dfs = (
        _deduplicate_calls(calls).withColumn("endpoint", lit(name))
        for name, calls in calls_by_endpoint.items()
    )
    latencies = reduce(DataFrame.union, endpoint_dfs).select(
        "endpoint",
        hour_start("requested_at").alias("hour_start"),
        "http_status",
        expr("(unix_micros(ended_at) - unix_micros(requested_at)) / 1000 AS millis"),
    )
    return get_values_at_positions(
        latencies,
        ["endpoint", "hour_start"],
        "millis",
        positions={"p50_ms": quantile_position(0.5), "p95_ms": quantile_position(0.95)},
        counts={
            "failed": is_failed_call(),
            "throttled": col("http_status") == HTTP_TOO_MANY_REQUESTS,
        },
    ).withColumnRenamed("n", "calls")


def find_outages(calls: DataFrame, min_points: int = 3) -> DataFrame:
    """Find runs of at least `min_points` consecutive points in a sweep whose calls all failed."""
    failures = _deduplicate_calls(calls.filter(is_failed_call())).selectExpr(
        *POINT_KEY,
        f"bigint(http_status <=> {HTTP_TOO_MANY_REQUESTS}) AS throttled",
        "requested_at AS started_at",
        "ended_at",
    )
    aggregations = {"throttled": F.sum, "started_at": F.min, "ended_at": F.max}
    runs = find_consecutive_runs(
        failures, ["sweep_id"], "point_no", aggregations
    ).filter(col("length") >= min_points)
    return runs.selectExpr(
        "sweep_id",
        "first AS first_point",
        "last AS last_point",
        "length AS points",
        *aggregations,
    )


def provider_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly failures, throttling and latency for all three endpoints."""
    return compute_hourly_health(
        {name: read_table(spark, data_dir, f"{name}_calls") for name in ENDPOINT_PATHS}
    )


def provider_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of sweep points lost to failed pollution calls."""
    return find_outages(read_table(spark, data_dir, "pollution_calls"))


PROVIDER_HEALTH_SQL = f"""
SELECT endpoint, hour_start, calls, failed, throttled,
    millis[ceil(0.5 * calls)::BIGINT] AS p50_ms, millis[ceil(0.95 * calls)::BIGINT] AS p95_ms
FROM (
    SELECT endpoint, to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS hour_start, count(*) AS calls,
        count(*) FILTER ({sql.IS_FAILED_CALL}) AS failed, count(*) FILTER (http_status = 429) AS throttled,
        list_sort(list((epoch_us(ended_at) - epoch_us(requested_at)) / 1000)) AS millis
    FROM (SELECT 'pollution' AS endpoint, * FROM pollution_calls
          UNION SELECT 'weather', * FROM weather_calls UNION SELECT 'geocode', * FROM geocode_calls)
    GROUP BY ALL)
"""

PROVIDER_OUTAGES_SQL = f"""
SELECT sweep_id, min(point_no) AS first_point, max(point_no) AS last_point, count(*) AS points,
    count(*) FILTER (http_status = 429) AS throttled, min(requested_at) AS started_at, max(ended_at) AS ended_at
FROM (SELECT *, point_no - row_number() OVER (PARTITION BY sweep_id ORDER BY point_no) AS run
      FROM (SELECT DISTINCT * FROM pollution_calls WHERE {sql.IS_FAILED_CALL}))
GROUP BY sweep_id, run HAVING count(*) >= 3
"""
