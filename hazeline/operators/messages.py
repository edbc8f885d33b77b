"""Parse topic messages into readings. Every step supports both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hazeline.functions.documents import JsonSchema, narrow, parse_json_document
from hazeline.schemas import ENVELOPE_SCHEMA, FIELD_PATHS, OBSERVATION_COLUMNS

_MESSAGE_FIELD_MAP = {"ts": "msg_ts", "country": "msg_key"}
_LIST_ITEMS = {
    "pollution.list.": "reading.",
    "weather.weather.": "get(envelope.weather.weather, 0).",
}


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode the binary message key and value as UTF-8 strings."""
    return messages.withColumns(
        {"msg_key": expr("string(msg_key)"), "msg_value": expr("string(msg_value)")}
    )


def parse_envelope(
    messages: DataFrame, schema: JsonSchema = ENVELOPE_SCHEMA
) -> DataFrame:
    """Decode messages and add the `envelope` struct, which is null if the value is not a complete JSON object."""
    return decode_messages(messages).withColumn(
        "envelope", parse_json_document("msg_value", schema)
    )


def explode_readings(parsed: DataFrame) -> DataFrame:
    """Explode the pollution list into `item_no` and `reading`, keeping null elements."""
    return parsed.selectExpr(
        "*", "posexplode(envelope.pollution.list) AS (item_no, reading)"
    )


def field_expression(column: str) -> str:
    """Return SQL that selects a flat column from a parsed message. Only the first weather condition is used."""
    if column not in FIELD_PATHS:
        return f"{_MESSAGE_FIELD_MAP.get(column, column)} AS {column}"
    path = FIELD_PATHS[column]
    for prefix, accessor in _LIST_ITEMS.items():
        if path.startswith(prefix):
            return f"{accessor}{path.removeprefix(prefix)} AS {column}"
    return f"envelope.{path} AS {column}"


def to_readings(
    messages: DataFrame, columns: Sequence[str] = OBSERVATION_COLUMNS
) -> DataFrame:
    """Flatten messages into one row per reading, dropping messages that have no readings.

    `columns` may include observation columns, `schemas.UNSTORED_FIELDS`, message columns and `item_no`.
    The schema is pruned so that only the required JSON fields are parsed.
    """
    paths = [
        FIELD_PATHS[column]
        for column in (*columns, "pollution_dt")
        if column in FIELD_PATHS
    ]
    return flatten(parse_envelope(messages, narrow(ENVELOPE_SCHEMA, paths)), columns)


def flatten(
    parsed: DataFrame, columns: Sequence[str] = OBSERVATION_COLUMNS
) -> DataFrame:
    """Flatten the output of `parse_envelope` into one row per reading."""
    return explode_readings(parsed).selectExpr(*map(field_expression, columns))
