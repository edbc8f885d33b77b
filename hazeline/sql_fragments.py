"""Shared fragments of the DuckDB reference SQL that defines each query's expected result.

The reference SQL for a query `name` is the constant `NAME_SQL` in the same module. It is written for clarity rather
than scale, and the tests validate the Spark jobs against it.
"""

from hazeline.schemas import FIELD_PATHS, get_field_type

ANALYSIS_OBSERVATIONS = (
    "(SELECT * FROM observations WHERE country NOT IN ('DZ', 'IQ', 'TN'))"
)

CAPITALS = """(
    SELECT capital, TRY_CAST(capital_lat AS DOUBLE) AS capital_lat, TRY_CAST(capital_lng AS DOUBLE) AS capital_lng
    FROM capitals)"""

IN_CAPITAL_BOX = "lat BETWEEN capital_lat - 0.1 AND capital_lat + 0.1 AND lon BETWEEN capital_lng - 0.1 AND capital_lng + 0.1"

READING_DAY = "(DATE '1970-01-01' + floor(pollution_dt / 86400)::INT)"
RECORD_DAY = "(DATE '1970-01-01' + floor(epoch(ts) / 86400)::INT)"

IS_FAILED_CALL = "(http_status IS NULL OR http_status BETWEEN 400 AND 599)"
CALL_OUTCOME = f"""CASE WHEN {IS_FAILED_CALL} THEN 'failed' WHEN http_status != 200 THEN 'empty'
    WHEN json_valid(body) THEN 'ok' ELSE 'failed' END"""


def all_not_null(*columns: str) -> str:
    """Return a SQL predicate that checks that all `columns` are non-null."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


def to_decimal(column: str) -> str:
    """Return SQL that casts a double to a decimal via its string representation."""
    return f"{column}::VARCHAR::DECIMAL(30, 12)"


def round_to_tenth(column: str) -> str:
    """Return SQL that rounds a coordinate to one decimal place."""
    return f"round({to_decimal(column)}, 1)::DOUBLE"


def mean_to_tenth(column: str) -> str:
    """Return SQL for the exact mean, rounded half away from zero to one decimal place."""
    total = f"sum({to_decimal(column)})"
    count = f"count({column})"
    return f"(sign({total}) * ((floor(abs({total}) * 20)::BIGINT + {count}) // (2 * {count}))) / 10"


def mean_exceeds(column: str, threshold: int) -> str:
    """Return a SQL predicate that checks whether the exact mean exceeds `threshold`."""
    return f"sum({to_decimal(column)}) > {threshold} * count({column})"


def json_field(json_column: str, path: str, data_type: str) -> str:
    """Return SQL that extracts a JSON field as `data_type`, or null on a type mismatch."""
    extract_expr = f"json_extract_string({json_column}, '$.{path}')"
    if data_type == "string":
        return extract_expr
    allowed_types = "'BIGINT', 'UBIGINT'" + (
        ", 'DOUBLE'" if data_type == "double" else ""
    )
    return f"CASE WHEN json_type({json_column}, '$.{path}') IN ({allowed_types}) THEN TRY_CAST({extract_expr} AS {data_type}) END"


def envelope_field(column: str) -> str:
    """Return SQL that extracts a flattened column from the envelope `doc` or its array element `item`."""
    path = FIELD_PATHS[column].replace("weather.weather.", "weather.weather[0].")
    json_column = "item" if path.startswith("pollution.list.") else "doc"
    return f"{json_field(json_column, path.removeprefix('pollution.list.'), get_field_type(column))} AS {column}"


PARSED_MESSAGES = """(
    SELECT *, CASE WHEN json_valid(msg_value) THEN
        CASE WHEN json_type(msg_value) = 'OBJECT' THEN msg_value::JSON END END AS doc
    FROM (SELECT partition_no, offset_no, msg_ts, decode(msg_key) AS msg_key, decode(msg_value) AS msg_value
          FROM topic_messages))"""


def explode_readings(messages_sql: str) -> str:
    """Return a subquery that explodes `pollution.list`. Requires `msg_ts`, `msg_key` and the envelope `doc`."""
    return f"""(
        SELECT *, msg_ts AS ts, msg_key AS country, {", ".join(map(envelope_field, FIELD_PATHS))}
        FROM (SELECT * EXCLUDE (items), unnest(items) AS item, unnest(range(len(items)))::INT AS item_no
              FROM (SELECT *, json_extract(doc, '$.pollution.list[*]') AS items FROM {messages_sql})))"""


READINGS = explode_readings(PARSED_MESSAGES)
ANALYSIS_READINGS = (
    f"(SELECT * FROM {READINGS} WHERE country NOT IN ('DZ', 'IQ', 'TN'))"
)

SENT_POINTS = f"""(
    SELECT sweep_id, point_no, p.lat, p.lon, p.http_status = 200 AS has_pollution,
        p.ended_at AS pollution_ended_at, w.ended_at AS weather_ended_at,
        CASE WHEN json_exists(w.payload, '$.sys.country') THEN json_extract_string(w.payload, '$.sys.country')
            ELSE 'no country' END AS msg_key,
        '{{"pollution":' || if(p.http_status = 200, p.body, 'null') || ',"weather":' || w.body || '}}' AS msg_value
    FROM (SELECT DISTINCT * FROM pollution_calls WHERE {CALL_OUTCOME} != 'failed') p
    JOIN (SELECT DISTINCT *, CASE WHEN {CALL_OUTCOME} = 'ok' THEN body END AS payload FROM weather_calls) w
        USING (sweep_id, point_no)
    WHERE json_type(w.payload) = 'OBJECT')"""

LATTICE_SIZES = """(
    SELECT sweep_id, step, 36.11895420075611e0 AS south, -5.557125374268824e0 AS west,
        if(step > 0, ceil((67.09803998799359e0 - south) / step), 0)::BIGINT AS n_lat,
        if(step > 0, ceil((41.40564145542043e0 - west) / step), 0)::BIGINT AS n_lon
    FROM sweeps)"""

LATTICE_POINTS = f"""(
    SELECT sweep_id, point_no, south + (point_no // n_lon) * step AS lat, west + (point_no % n_lon) * step AS lon
    FROM (SELECT *, unnest(range(n_lat * n_lon)) AS point_no FROM {LATTICE_SIZES}))"""

PM10_CELLS = f"""(
    SELECT round({to_decimal("lat")} * 10)::INT AS y, round({to_decimal("lon")} * 10)::INT AS x,
        avg(pm10) AS mean_pm10, {mean_exceeds("pm10", 40)} AS above_40
    FROM {ANALYSIS_OBSERVATIONS} WHERE {all_not_null("pm10", "lat", "lon")} GROUP BY ALL)"""

PM10_DAILY_DEGREE_CELLS = f"""(
    SELECT floor(lat)::INT AS lat_deg, floor(lon)::INT AS lon_deg, {READING_DAY} AS day,
        avg(pm10) AS mean_pm10, {mean_exceeds("pm10", 50)} AS above_50
    FROM {ANALYSIS_OBSERVATIONS} WHERE {all_not_null("pm10", "lat", "lon", "pollution_dt")} GROUP BY ALL)"""


def correlation_pairs(source_sql: str) -> str:
    """Return a subquery that unpivots each row into labeled weather/pollutant pairs with values `x` and `y`."""
    return f"""(
        SELECT country, weather_factor, pollution_factor, x, y
        FROM (SELECT country, temperature, pressure::DOUBLE AS pressure, humidity::DOUBLE AS humidity,
                visibility::DOUBLE AS visibility, wind_speed, cloudiness::DOUBLE AS cloudiness,
                pm10 AS PM10, co AS CO, no1 AS "NO", no2 AS NO2, so2 AS SO2, pm2_5 AS PM2_5, o3 AS O3
              FROM {source_sql})
        UNPIVOT INCLUDE NULLS (
            x FOR weather_factor IN (temperature, pressure, humidity, visibility, wind_speed, cloudiness))
        UNPIVOT INCLUDE NULLS (y FOR pollution_factor IN (PM10, CO, "NO", NO2, SO2, PM2_5, O3))
        WHERE pollution_factor != 'O3' OR weather_factor = 'temperature')"""


def correlation(x: str, y: str) -> str:
    """Return SQL for the Pearson correlation coefficient, or null where it is undefined."""
    return f"nullif(corr({x}, {y}), 'NaN'::DOUBLE)"
