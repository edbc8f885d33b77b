"""Pair pollution and weather API responses that arrive on two separate streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, expr, window
from pyspark.sql.streaming import StreamingQuery

from hazeline import sql_fragments as sql
from hazeline.operators.calls import assess_pollution_calls, assess_weather_calls
from hazeline.session import build_stream_session
from hazeline.sources.appended import AppendTable, FolderTable
from hazeline.sources.providers import POINT_KEY
from hazeline.sources.tables import stream_table
from hazeline.streaming.running import (
    CATCH_UP_TRIGGER,
    DEFAULT_TRIGGER,
    start_append,
    await_all_queries,
)
from hazeline.workspace import new_scratch_path

PAIRS_SCHEMA = (
    "sweep_id bigint, point_no bigint, lat double, lon double, "
    "completed_at timestamp, msg_key string, has_pollution boolean"
)


def start_pairing(
    pollution_calls: DataFrame,
    weather_calls: DataFrame,
    table: AppendTable,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    state_ttl: str | None = None,
) -> StreamingQuery:
    """Append each point once, as soon as both streams have delivered a usable call for it.

    Either call may arrive first and is buffered in state, as one small row per point with no response body.
    Duplicates are merged before the shuffle. A point is emitted only by the micro-batch whose timestamp matches
    the first arrival of its later call.

    With a `state_ttl` such as "1 day", a point belongs to two overlapping windows of twice that length, and its state
    is evicted as they close. Open the streams in a session from `build_stream_session` with `large_state=True`.
    """
    pollution = assess_pollution_calls(pollution_calls).filter("usable")
    pollution = pollution.selectExpr(
        *POINT_KEY, "ended_at", "lat", "lon", "http_status = 200 AS has_pollution"
    )
    weather = (
        assess_weather_calls(weather_calls)
        .filter("usable")
        .select(*POINT_KEY, "ended_at", "msg_key")
    )
    calls = pollution.unionByName(weather, allowMissingColumns=True).withColumn(
        "arrived_at", current_timestamp()
    )
    group_keys = [*POINT_KEY]
    is_new_pair = "greatest(pollution_since, weather_since) = last_arrival"
    if state_ttl:
        ttl_micros = calls.sparkSession.sql(
            f"SELECT unix_micros(timestamp_micros(0) + INTERVAL {state_ttl})"
        ).first()[0]
        calls = calls.withWatermark("arrived_at", "0 seconds")
        group_keys.append(
            window(
                "arrived_at",
                f"{2 * ttl_micros} microseconds",
                f"{ttl_micros} microseconds",
            )
        )
        is_new_pair += f" AND unix_micros(last_arrival) >= unix_micros(window.start) + {ttl_micros}"
    points = calls.groupBy(*group_keys).agg(
        *(
            F.max(name).alias(name)
            for name in ("lat", "lon", "ended_at", "msg_key", "has_pollution")
        ),
        expr("min(IF(has_pollution IS NULL, NULL, arrived_at)) AS pollution_since"),
        expr("min(IF(has_pollution IS NULL, arrived_at, NULL)) AS weather_since"),
        F.max("arrived_at").alias("last_arrival"),
    )
    matched_points = points.filter(
        f"pollution_since IS NOT NULL AND weather_since IS NOT NULL AND {is_new_pair}"
    )
    pairs = matched_points.selectExpr(
        *POINT_KEY, "lat", "lon", "ended_at AS completed_at", "msg_key", "has_pollution"
    )
    return start_append(pairs, table, checkpoint, trigger, "update")


def stream_pair_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded calls as two streams and return the points whose paired calls produce a message."""
    output_dir = new_scratch_path(spark, "pairs")
    table = FolderTable(spark, f"{output_dir}/pairs", PAIRS_SCHEMA)
    session = build_stream_session(spark, large_state=True)
    call_streams = (
        stream_table(session, data_dir, name)
        for name in ("pollution_calls", "weather_calls")
    )
    await_all_queries(
        start_pairing(
            *call_streams, table, f"{output_dir}/checkpoint", CATCH_UP_TRIGGER
        )
    )
    return table.read()


STREAM_PAIR_CALLS_SQL = f"""
SELECT sweep_id, point_no, lat, lon, greatest(pollution_ended_at, weather_ended_at) AS completed_at,
    msg_key, has_pollution
FROM {sql.SENT_POINTS}
"""
