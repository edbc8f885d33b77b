"""Fetch responses from a single provider endpoint for a given set of points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get

from hazeline import sql_fragments as sql
from hazeline.functions.documents import parse_json_document
from hazeline.operators.calls import fetch_endpoints
from hazeline.sources.providers import Provider, load_recorded_provider
from hazeline.workspace import new_scratch_path

_GEOCODE_SCHEMA = [{"name": "string", "country": "string"}]


def fetch_and_store_responses(
    points: DataFrame, provider: Provider, endpoint: str, target_path: str
) -> DataFrame:
    """Call `endpoint` once per point, write the results to the new directory `target_path` and read them back.

    Both partitions, `result=answered` and `result=failed`, are written in a single pass.
    """
    results = fetch_endpoints(points, provider, endpoint).selectExpr(
        f"'{endpoint}' AS endpoint",
        "sweep_id",
        "point_no",
        *(
            f"{endpoint}.{field}"
            for field in ("outcome", "http_status", "payload", "error")
        ),
        f"IF({endpoint}.outcome = 'failed', 'failed', 'answered') AS result",
    )
    results.write.partitionBy("result").parquet(target_path)
    return (
        points.sparkSession.read.schema(results.schema)
        .parquet(target_path)
        .drop("result")
    )


def reverse_geocode(points: DataFrame, provider: Provider) -> DataFrame:
    """Reverse-geocode points, adding the call's outcome and payload and the first match's name and country."""
    responses = fetch_endpoints(points, provider, "geocode").withColumn(
        "places", parse_json_document("geocode.payload", _GEOCODE_SCHEMA)
    )
    first_place = get("places", 0)
    return responses.select(
        *points.columns,
        "geocode.outcome",
        "geocode.payload",
        first_place["name"].alias("place_name"),
        first_place["country"].alias("place_country"),
    )


def fetch_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded pollution and weather calls, classifying each as ok, empty or failed."""
    provider = load_recorded_provider(spark, data_dir, "pollution", "weather")
    output_dir = new_scratch_path(spark, "responses")
    pollution, weather = (
        fetch_and_store_responses(
            provider.points(endpoint), provider, endpoint, f"{output_dir}/{endpoint}"
        )
        for endpoint in provider.calls
    )
    return pollution.union(weather)


def fetch_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded reverse-geocoding calls."""
    provider = load_recorded_provider(spark, data_dir, "geocode")
    return reverse_geocode(provider.points("geocode"), provider)


FETCH_PAYLOADS_SQL = rf"""
SELECT endpoint, sweep_id, point_no, {sql.CALL_OUTCOME} AS outcome, http_status,
    CASE WHEN outcome = 'ok' THEN body END AS payload,
    CASE WHEN outcome = 'failed' THEN regexp_replace(error_text, '(APPID=)[^&\s]*', '\1***', 'gi') END AS error
FROM (SELECT 'pollution' AS endpoint, * FROM pollution_calls UNION SELECT 'weather', * FROM weather_calls)
"""

FETCH_LOCATIONS_SQL = f"""
SELECT DISTINCT sweep_id, point_no, lat, lon, {sql.CALL_OUTCOME} AS outcome,
    CASE WHEN outcome = 'ok' THEN body END AS payload,
    json_extract_string(payload, '$[0].name') AS place_name,
    json_extract_string(payload, '$[0].country') AS place_country
FROM geocode_calls
"""
