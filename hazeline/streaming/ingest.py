"""Streaming ingestion of topic messages into the observations table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, sha2, struct, unhex
from pyspark.sql.streaming import StreamingQuery

from hazeline import sql_fragments as sql
from hazeline.functions.documents import narrow
from hazeline.operators.messages import (
    decode_messages,
    flatten,
    parse_envelope,
    to_readings,
)
from hazeline.schemas import (
    ENVELOPE_SCHEMA,
    FIELD_PATHS,
    MESSAGES_SCHEMA,
    OBSERVATION_COLUMNS,
)
from hazeline.session import build_stream_session
from hazeline.sources.appended import AppendTable, FolderTable
from hazeline.sources.topics import Topic, open_retained_topic
from hazeline.streaming.running import (
    CATCH_UP_TRIGGER,
    DEFAULT_TRIGGER,
    start_append,
    start_multi_table_append,
    deduplicate_stream,
    await_all_queries,
)
from hazeline.workspace import new_scratch_path

QUARANTINE_SCHEMA = f"{MESSAGES_SCHEMA}, reason string"


def start_ingest(
    topic: Topic, table: AppendTable, checkpoint: str, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Append every reading in the topic to `table`, including those from late and duplicate messages."""
    return start_append(to_readings(topic.stream()), table, checkpoint, trigger)


def start_deduplicated_ingest(
    topic: Topic,
    table: AppendTable,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    state_ttl: str | None = None,
) -> StreamingQuery:
    """Like `start_ingest`, but deduplicate messages by key and value, keeping the first.

    The state stores a key and a SHA-256 digest per distinct message. By default entries never expire, so duplicates
    are caught however far apart they arrive; a `state_ttl` such as "7 days" limits their retention.
    Open the topic in a session from `build_stream_session` with `large_state=True`.
    """
    hashed = topic.stream().withColumn("digest", unhex(sha2("msg_value", 256)))
    return start_append(
        to_readings(deduplicate_stream(hashed, ["msg_key", "digest"], state_ttl)),
        table,
        checkpoint,
        trigger,
    )


def _parse_with_rejects(messages: DataFrame) -> DataFrame:
    """Parse messages, preserving the original columns in `message` for those with no readings."""
    pruned_schema = narrow(
        ENVELOPE_SCHEMA,
        [FIELD_PATHS[name] for name in OBSERVATION_COLUMNS if name in FIELD_PATHS],
    )
    return parse_envelope(
        messages.withColumn("message", struct(*messages.columns)), pruned_schema
    ).selectExpr(
        "msg_ts",
        "msg_key",
        "envelope",
        "IF(array_size(envelope.pollution.list) > 0, NULL, message) AS message",
    )


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the unmodified messages that yield no readings, with a rejection `reason`."""
    return _select_rejected(_parse_with_rejects(messages))


def _select_rejected(parsed: DataFrame) -> DataFrame:
    return parsed.filter("message IS NOT NULL").selectExpr(
        "message.*",
        """CASE WHEN coalesce(length(message.msg_value), 0) = 0 THEN 'empty'
            WHEN envelope IS NULL THEN 'unreadable'
            WHEN envelope.pollution IS NULL THEN 'no_pollution'
            ELSE 'no_readings' END AS reason""",
    )


def start_ingest_with_quarantine(
    topic: Topic,
    table: AppendTable,
    quarantine: AppendTable,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Ingest the topic and quarantine messages that would be silently dropped. Each is read and parsed once."""
    parsed = _parse_with_rejects(topic.stream())
    return start_multi_table_append(
        parsed, [(flatten, table), (_select_rejected, quarantine)], checkpoint, trigger
    )


def compute_country_control_totals(table: AppendTable) -> DataFrame:
    """Compute the table's current control totals per country, to verify that a restart lost or duplicated no rows."""
    return (
        table.read()
        .groupBy("country")
        .agg(
            count("*").alias("row_count"),
            F.sum("pm10").alias("pm10_sum"),
            F.max("ts").alias("last_ts"),
        )
    )


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the retained topic into a new observations table and return its rows."""
    output_dir = new_scratch_path(spark, "ingest")
    table = FolderTable(spark, f"{output_dir}/observations")
    await_all_queries(
        start_ingest(
            open_retained_topic(spark, data_dir),
            table,
            f"{output_dir}/checkpoint",
            CATCH_UP_TRIGGER,
        )
    )
    return table.read()


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the retained topic and return the quarantined messages."""
    output_dir = new_scratch_path(spark, "ingest")
    topic = open_retained_topic(spark, data_dir)
    table = FolderTable(spark, f"{output_dir}/observations")
    quarantine = FolderTable(spark, f"{output_dir}/quarantine", QUARANTINE_SCHEMA)
    await_all_queries(
        start_ingest_with_quarantine(
            topic, table, quarantine, f"{output_dir}/checkpoint", CATCH_UP_TRIGGER
        )
    )
    return decode_messages(quarantine.read())


def stream_dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the retained topic with message deduplication and return the stored PM10 and NO2 readings."""
    output_dir = new_scratch_path(spark, "ingest")
    table = FolderTable(spark, f"{output_dir}/observations")
    topic = open_retained_topic(build_stream_session(spark, large_state=True), data_dir)
    await_all_queries(
        start_deduplicated_ingest(
            topic, table, f"{output_dir}/checkpoint", CATCH_UP_TRIGGER
        )
    )
    return table.read().select(
        "ts", "country", "lat", "lon", "pollution_dt", "pm10", "no2"
    )


INGEST_STREAM_SQL = f"SELECT {', '.join(OBSERVATION_COLUMNS)} FROM {sql.READINGS}"

INGEST_QUARANTINE_SQL = f"""
SELECT partition_no, offset_no, msg_ts, msg_key, msg_value,
    CASE WHEN coalesce(msg_value, '') = '' THEN 'empty' WHEN doc IS NULL THEN 'unreadable'
        WHEN json_type(doc, '$.pollution') IS DISTINCT FROM 'OBJECT' THEN 'no_pollution'
        ELSE 'no_readings' END AS reason
FROM {sql.PARSED_MESSAGES} WHERE coalesce(json_array_length(doc, '$.pollution.list'), 0) = 0
"""
