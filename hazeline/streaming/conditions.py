"""Current air quality: the latest reading per map cell, and NO2 alerts for capitals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from hazeline import sql_fragments as sql
from hazeline.operators.grid import map_cell, map_tile
from hazeline.operators.selection import filter_not_null
from hazeline.operators.spatial import box_join_names
from hazeline.session import build_stream_session
from hazeline.sources.appended import AppendTable, FolderTable
from hazeline.sources.replaced import OverwriteTable
from hazeline.sources.lookups import cast_capital_coordinates
from hazeline.sources.tables import read_table
from hazeline.sources.topics import Topic, open_retained_topic
from hazeline.streaming.running import (
    CATCH_UP_TRIGGER,
    DEFAULT_TRIGGER,
    parse_analysed_stream,
    start_append,
    start_aggregate_sink,
    await_all_queries,
)
from hazeline.workspace import new_scratch_path

# NO2 alert threshold, in µg/m³.
NO2_LIMIT = 40

ALERTS_SCHEMA = (
    "partition_no bigint, offset_no bigint, item_no int, capital string, "
    "pollution_dt bigint, lat double, lon double, no2 double"
)

_READING_ID_COLUMNS = ("partition_no", "offset_no", "item_no")


def start_latest_conditions(
    topic: Topic, target: str, checkpoint: str, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Upsert each map cell's latest reading into `target`, ordered by event time rather than arrival time."""
    order_columns = ("pollution_dt", "ts", *_READING_ID_COLUMNS)
    value_columns = ("pm10", "no2", "temperature")
    readings = filter_not_null(
        parse_analysed_stream(topic, "lat", "lon", *order_columns, *value_columns),
        "lat",
        "lon",
        "pollution_dt",
    )
    latest = readings.groupBy(*map_cell()).agg(
        F.max(struct(*order_columns, "country", *value_columns)).alias("newest")
    )
    cells = latest.select(
        "lat_cell",
        "lon_cell",
        *(
            f"newest.{name}"
            for name in ("ts", "country", "pollution_dt", *value_columns)
        ),
        map_tile().alias("tile"),
    )
    table = OverwriteTable(cells.sparkSession, target, partition_by="tile")
    return start_aggregate_sink(
        cells,
        "update",
        lambda batch_df: table.upsert(batch_df, ["lat_cell", "lon_cell"]),
        checkpoint,
        trigger,
    )


def read_latest_conditions(spark: SparkSession, target: str) -> DataFrame:
    """Read the table written by `start_latest_conditions`."""
    return OverwriteTable(spark, target).read().drop("tile")


def start_capital_alerts(
    topic: Topic,
    capitals: DataFrame,
    table: AppendTable,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    threshold: float = NO2_LIMIT,
) -> StreamingQuery:
    """Append one alert per reading and nearby capital name when NO2 exceeds `threshold`. The query is stateless."""
    readings = parse_analysed_stream(
        topic, *_READING_ID_COLUMNS, "pollution_dt", "lat", "lon", "no2"
    ).filter(col("no2") > threshold)
    joined = box_join_names(
        readings,
        cast_capital_coordinates(capitals),
        "capital_lat",
        "capital_lng",
        "capital",
    )
    alerts = joined.select(
        *_READING_ID_COLUMNS, "capital", "pollution_dt", "lat", "lon", "no2"
    )
    return start_append(alerts, table, checkpoint, trigger)


def stream_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each map cell in the retained topic."""
    output_dir = new_scratch_path(spark, "latest")
    topic = open_retained_topic(build_stream_session(spark), data_dir)
    await_all_queries(
        start_latest_conditions(
            topic, f"{output_dir}/cells", f"{output_dir}/checkpoint", CATCH_UP_TRIGGER
        )
    )
    return read_latest_conditions(spark, f"{output_dir}/cells")


def stream_capital_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the NO2 alerts generated from the retained topic."""
    output_dir = new_scratch_path(spark, "alerts")
    table = FolderTable(spark, f"{output_dir}/alerts", ALERTS_SCHEMA)
    capitals = read_table(spark, data_dir, "capitals")
    await_all_queries(
        start_capital_alerts(
            open_retained_topic(spark, data_dir),
            capitals,
            table,
            f"{output_dir}/checkpoint",
            CATCH_UP_TRIGGER,
        )
    )
    return table.read()


STREAM_LATEST_CONDITIONS_SQL = f"""
SELECT DISTINCT ON (lat_cell, lon_cell) {sql.round_to_tenth("lat")} AS lat_cell, {sql.round_to_tenth("lon")} AS lon_cell,
    ts, country, pollution_dt, pm10, no2, temperature
FROM {sql.ANALYSIS_READINGS} WHERE {sql.all_not_null("lat", "lon", "pollution_dt")}
ORDER BY pollution_dt DESC, ts DESC, partition_no DESC, offset_no DESC, item_no DESC
"""

STREAM_CAPITAL_ALERTS_SQL = f"""
SELECT DISTINCT partition_no, offset_no, item_no, capital, pollution_dt, lat, lon, no2
FROM {sql.ANALYSIS_READINGS} JOIN {sql.CAPITALS} ON {sql.IN_CAPITAL_BOX} WHERE no2 > 40 AND capital IS NOT NULL
"""
