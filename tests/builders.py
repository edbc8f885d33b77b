"""Builders for small test inputs. All places, readings and malformed messages are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazeline.schemas import TABLE_SCHEMAS

START = datetime(2024, 2, 5, tzinfo=UTC)
T0 = int(START.timestamp())
ABSENT = object()


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after START, which is a Monday at midnight UTC."""
    return START + timedelta(seconds=seconds)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, with missing columns as null. `schema` is a DDL string or table name."""
    struct_type = StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def observations(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create an observations DataFrame with a default time and location that each row can override."""
    defaults = {
        "ts": START,
        "country": "PL",
        "lat": 52.2,
        "lon": 21.0,
        "pollution_dt": T0,
    }
    return create_df(spark, "observations", [defaults | row for row in rows])


def item(dt: int = T0, **components: object) -> dict:
    """Build one element of a pollution payload's `list` array."""
    defaults = {
        "co": 250.3,
        "no": 0,
        "no2": 12.5,
        "o3": 60.1,
        "so2": 3.2,
        "pm2_5": 9.8,
        "pm10": 14.6,
        "nh3": 1.1,
    }
    return {"main": {"aqi": 2}, "components": defaults | components, "dt": dt}


def pollution_payload(lat: float = 52.2, lon: float = 21.0, **reading: object) -> dict:
    return {"coord": {"lon": lon, "lat": lat}, "list": [item(**reading)]}


def weather_payload(country: str | None = "PL") -> dict:
    return {
        "coord": {"lon": 21.01, "lat": 52.21},
        "weather": [
            {"id": 800, "main": "Clear", "description": "clear sky", "icon": "01d"}
        ],
        "main": {"temp": 275.4, "pressure": 1013, "humidity": 80},
        "visibility": 10000,
        "wind": {"speed": 3.6, "deg": 240},
        "clouds": {"all": 5},
        "sys": {"country": country, "sunrise": T0 + 21600, "sunset": T0 + 57600},
        "timezone": 3600,
        "name": "Testville",
    }


def envelope(overrides: dict[str, object] | None = None, **pollution: object) -> str:
    """Build a valid JSON message value, then apply `overrides` by dotted field path. ABSENT removes the field."""
    document = {
        "pollution": pollution_payload(**pollution),
        "weather": weather_payload(),
    }
    for path, value in (overrides or {}).items():
        *parents, field = path.split(".")
        node = document
        for parent in parents:
            node = node[parent]
        if value is ABSENT:
            del node[field]
        else:
            node[field] = value
    return json.dumps(document)


def messages(
    spark: SparkSession, values: Iterable[str | None | dict], first_offset: int = 0
) -> DataFrame:
    """Create a messages DataFrame from raw message values, or from dicts that also set other columns."""
    rows = []
    for offset, value in enumerate(values, first_offset):
        row = {"msg_key": "PL", "partition_no": 0, "offset_no": offset, "msg_ts": START}
        row |= value if isinstance(value, dict) else {"msg_value": value}
        rows.append(
            {
                name: field.encode() if isinstance(field, str) else field
                for name, field in row.items()
            }
        )
    return create_df(spark, "topic_messages", rows)


def call(
    point_no: int,
    http_status: int | None = 200,
    body: object = None,
    **overrides: object
) -> dict:
    """Build a row for an API call table. A body that is neither a string nor None is serialised as JSON."""
    body_text = body if body is None or isinstance(body, str) else json.dumps(body)
    timestamps = {"requested_at": at(point_no), "ended_at": at(point_no + 0.25)}
    row = {
        "sweep_id": 1,
        "point_no": point_no,
        "lat": 50.0,
        "lon": 10.0,
        "http_status": http_status,
        "body": body_text,
    }
    return row | timestamps | overrides
