"""Transformations that convert provider API responses into messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct, when

from hazeline.functions.documents import parse_json_document
from hazeline.functions.responses import outcome, redact_api_key
from hazeline.sources.providers import Provider

NO_COUNTRY = "no country"


def fetch_endpoints(
    points_df: DataFrame, provider: Provider, *endpoints: str
) -> DataFrame:
    """Call the endpoints in order for each point and add a struct column named after each endpoint.

    The struct contains `outcome`, `http_status`, `requested_at` and `ended_at`, plus `payload` for an `ok` call, or
    `error` and `bad_body` for a failed call, both with the API key redacted. After a call fails, the structs for that
    point's remaining endpoints are null.
    """
    responses_df = provider.call(points_df, endpoints)
    no_prior_failure = lit(True)
    for endpoint in endpoints:
        result = struct(
            col("_outcome").alias("outcome"),
            f"{endpoint}.http_status",
            expr(f"IF(_outcome = 'ok', {endpoint}.body, NULL) AS payload"),
            when(
                expr("_outcome = 'failed'"), redact_api_key(f"{endpoint}.error_text")
            ).alias("error"),
            when(expr("_outcome = 'failed'"), redact_api_key(f"{endpoint}.body")).alias(
                "bad_body"
            ),
            f"{endpoint}.requested_at",
            f"{endpoint}.ended_at",
        )
        responses_df = responses_df.withColumn(
            "_outcome", outcome(f"{endpoint}.http_status", f"{endpoint}.body")
        )
        responses_df = responses_df.withColumn(endpoint, when(no_prior_failure, result))
        no_prior_failure = col(f"{endpoint}.outcome") != "failed"
    return responses_df.drop("_outcome")


def key_by_country(df: DataFrame, payload_expr: str) -> DataFrame:
    """Add `usable` (whether the weather payload is a JSON object) and `msg_key` (its `sys.country` field).

    The key is `no country` if the field is missing, e.g. for points at sea, and null if the field is explicitly null.
    """
    parsed_df = df.withColumn(
        "_weather", parse_json_document(payload_expr, {"sys": "map<string, string>"})
    )
    key_expr = f"IF(map_contains_key(_weather.sys, 'country'), _weather.sys['country'], '{NO_COUNTRY}')"
    return parsed_df.selectExpr(
        *df.columns, "_weather IS NOT NULL AS usable", f"{key_expr} AS msg_key"
    )


def build_envelope(pollution_expr: str, weather_expr: str) -> Column:
    """Wrap two JSON payloads in one object without parsing them, preserving fields that are not in the schema."""
    return expr(
        f"""concat(
        '{{"pollution":', coalesce({pollution_expr}, 'null'), ',"weather":', coalesce({weather_expr}, 'null'), '}}')"""
    )


def assess_pollution_calls(calls_df: DataFrame) -> DataFrame:
    """Flag logged pollution calls as `usable` unless they failed. The pollution payload is optional in a message."""
    return calls_df.withColumn("usable", outcome() != "failed")


def assess_weather_calls(calls_df: DataFrame) -> DataFrame:
    """Add `usable` and `msg_key` to logged weather calls. The payload is required to derive the message key."""
    return key_by_country(calls_df, "IF(http_status = 200, body, NULL)")
