"""Classify the provider's HTTP responses and redact API keys."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, regexp_replace, when

from hazeline.functions.documents import is_json


def is_failed_call(status: str = "http_status") -> Column:
    """Check whether a call returned no response or an error status."""
    return expr(f"{status} IS NULL OR ({status} >= 400 AND {status} <= 599)")


def outcome(status: str = "http_status", body: str = "body") -> Column:
    """Classify a response as `ok` (200 with valid JSON), `failed` (failed call or any other 200), or else `empty`."""
    return (
        when(is_failed_call(status), "failed")
        .when(col(status) != 200, "empty")
        .when(is_json(body), "ok")
        .otherwise("failed")
    )


def redact_api_key(text: str) -> Column:
    """Redact the API key, which is passed in the URL and therefore appears in error messages."""
    return regexp_replace(text, r"(?i)(APPID=)[^&\s]*", "$1***")
