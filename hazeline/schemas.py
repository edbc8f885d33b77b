"""Schemas for the message envelope, the observations table and the other tables."""

POLLUTANTS = ("co", "no1", "no2", "o3", "so2", "pm2_5", "pm10", "nh3")
WEATHER_FACTORS = (
    "temperature",
    "pressure",
    "humidity",
    "visibility",
    "wind_speed",
    "cloudiness",
)

# The daily limit for PM10, in micrograms per cubic meter.
PM10_LIMIT = 50

# Schema of a message's JSON value. Dicts are structs, single-item lists are arrays and strings are SQL types.
ENVELOPE_SCHEMA = {
    "pollution": {
        "coord": {"lon": "double", "lat": "double"},
        "list": [
            {
                "main": {"aqi": "int"},
                "components": dict.fromkeys(
                    ("co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3"), "double"
                ),
                "dt": "bigint",
            }
        ],
    },
    "weather": {
        "coord": {"lon": "double", "lat": "double"},
        "weather": [
            {"id": "int", "main": "string", "description": "string", "icon": "string"}
        ],
        "base": "string",
        "main": {
            "temp": "double",
            "feels_like": "double",
            "temp_min": "double",
            "temp_max": "double",
            "pressure": "int",
            "humidity": "int",
        },
        "visibility": "int",
        "wind": {"speed": "double", "deg": "int"},
        "clouds": {"all": "int"},
        "dt": "bigint",
        "sys": {
            "type": "int",
            "id": "int",
            "country": "string",
            "sunrise": "bigint",
            "sunset": "bigint",
        },
        "timezone": "int",
        "name": "string",
    },
}

# Maps each stored column to its field path in the envelope. Paths omit array indexes.
STORED_FIELDS = {
    "location_name": "weather.name",
    "lon": "pollution.coord.lon",
    "lat": "pollution.coord.lat",
    "co": "pollution.list.components.co",
    "no1": "pollution.list.components.no",
    "no2": "pollution.list.components.no2",
    "o3": "pollution.list.components.o3",
    "so2": "pollution.list.components.so2",
    "pm2_5": "pollution.list.components.pm2_5",
    "pm10": "pollution.list.components.pm10",
    "nh3": "pollution.list.components.nh3",
    "pollution_dt": "pollution.list.dt",
    "weather_lon": "weather.coord.lon",
    "weather_lat": "weather.coord.lat",
    "weather_description": "weather.weather.description",
    "temperature": "weather.main.temp",
    "pressure": "weather.main.pressure",
    "humidity": "weather.main.humidity",
    "visibility": "weather.visibility",
    "wind_speed": "weather.wind.speed",
    "cloudiness": "weather.clouds.all",
    "sys_country": "weather.sys.country",
    "sunrise": "weather.sys.sunrise",
    "sunset": "weather.sys.sunset",
    "timezone": "weather.timezone",
}

# Envelope fields that are not stored in the observations table.
UNSTORED_FIELDS = {
    "aqi": "pollution.list.main.aqi",
    "condition_id": "weather.weather.id",
    "condition_main": "weather.weather.main",
    "icon": "weather.weather.icon",
    "base": "weather.base",
    "feels_like": "weather.main.feels_like",
    "temp_min": "weather.main.temp_min",
    "temp_max": "weather.main.temp_max",
    "wind_deg": "weather.wind.deg",
    "weather_dt": "weather.dt",
    "sys_type": "weather.sys.type",
    "sys_id": "weather.sys.id",
}

FIELD_PATHS = STORED_FIELDS | UNSTORED_FIELDS


def get_field_type(column: str) -> str:
    """Return the SQL type that the envelope schema declares for a column in `FIELD_PATHS`."""
    field_type = ENVELOPE_SCHEMA
    for field_name in FIELD_PATHS[column].split("."):
        field_type = (field_type[0] if isinstance(field_type, list) else field_type)[
            field_name
        ]
    return field_type


OBSERVATION_COLUMNS = ("ts", "country", *STORED_FIELDS)
OBSERVATIONS_SCHEMA = "ts timestamp, country string, " + ", ".join(
    f"{column} {get_field_type(column)}" for column in STORED_FIELDS
)
MESSAGES_SCHEMA = "partition_no bigint, offset_no bigint, msg_ts timestamp, msg_key binary, msg_value binary"
RESPONSE_SCHEMA = "requested_at timestamp, ended_at timestamp, http_status int, body string, error_text string"
CALLS_SCHEMA = (
    f"sweep_id bigint, point_no bigint, lat double, lon double, {RESPONSE_SCHEMA}"
)

TABLE_SCHEMAS = {
    "observations": OBSERVATIONS_SCHEMA,
    "topic_messages": MESSAGES_SCHEMA,
    "sweeps": "sweep_id bigint, step double, scheduled_at timestamp",
    "pollution_calls": CALLS_SCHEMA,
    "weather_calls": CALLS_SCHEMA,
    "geocode_calls": CALLS_SCHEMA,
    "country_codes": "code string, country string",
    "capitals": "capital string, capital_lat string, capital_lng string",
    "lookup_lines": "file_name string, line_no bigint, line_text string",
    "towns": "town_id bigint, town string, country string, lat double, lon double, population bigint",
}
