"""Kafka topic audits: message contents, partition health and schema drift."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, get, when

from hazeline import sql_fragments as sql
from hazeline.functions.documents import (
    JsonSchema,
    mask_values,
    is_json,
    find_undeclared_paths,
)
from hazeline.operators.messages import (
    decode_messages,
    field_expression,
    parse_envelope,
)
from hazeline.operators.sequences import add_running_max
from hazeline.schemas import ENVELOPE_SCHEMA, UNSTORED_FIELDS
from hazeline.sources.tables import read_table
from hazeline.sources.topics import open_retained_topic


def extract_envelope_details(messages: DataFrame) -> DataFrame:
    """Return one row per message, parseable or not, with the schema fields omitted from the observations table."""
    parsed_df = parse_envelope(messages).withColumn(
        "reading", get("envelope.pollution.list", 0)
    )
    return parsed_df.selectExpr(
        "partition_no",
        "offset_no",
        "msg_ts",
        "msg_key",
        "envelope IS NOT NULL AS readable",
        "array_size(envelope.pollution.list) AS reading_count",
        "array_size(envelope.weather.weather) AS condition_count",
        *map(field_expression, UNSTORED_FIELDS),
    )


def compute_partition_health(messages: DataFrame) -> DataFrame:
    """Return each partition's size, missing offset count, out-of-order message count and most frequent key."""
    metadata_df = messages.selectExpr(
        "partition_no", "offset_no", "msg_ts", "coalesce(length(msg_value), 0) AS bytes"
    )
    partition_stats_df = (
        add_running_max(
            metadata_df, ["partition_no"], "offset_no", "msg_ts", "newest_ts"
        )
        .groupBy("partition_no")
        .agg(
            count("*").alias("messages"),
            F.min("offset_no").alias("first_offset"),
            F.max("offset_no").alias("last_offset"),
            expr("max(offset_no) - min(offset_no) + 1 - count(*) AS missing_offsets"),
            expr("count_if(msg_ts < newest_ts) AS out_of_order"),
            F.sum("bytes").alias("value_bytes"),
        )
    )
    key_counts_df = (
        decode_messages(messages)
        .filter("msg_key IS NOT NULL")
        .groupBy("partition_no", "msg_key")
        .count()
    )
    top_keys_df = key_counts_df.groupBy("partition_no").agg(
        expr("min_by(msg_key, struct(-count, msg_key)) AS top_key"),
        F.max("count").alias("top_key_messages"),
    )
    return partition_stats_df.join(top_keys_df, "partition_no", "left").fillna(
        0, "top_key_messages"
    )


def find_undeclared_fields(
    messages: DataFrame, schema: JsonSchema = ENVELOPE_SCHEMA
) -> DataFrame:
    """Return JSON fields not declared in `schema`, with their message counts and first and last seen timestamps.

    Most messages share the same structure once their values are masked. Grouping by that structure first means
    only the few distinct structures need to be traversed.
    """
    agg_exprs = [
        F.sum("messages").alias("messages"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    ]
    masked_json = when(is_json("msg_value"), mask_values("msg_value")).alias("outline")
    decoded_df = decode_messages(messages).selectExpr(
        "*", "1L AS messages", "msg_ts AS first_ts", "msg_ts AS last_ts"
    )
    structures_df = decoded_df.groupBy(masked_json).agg(*agg_exprs)
    return (
        structures_df.withColumn(
            "path", explode(find_undeclared_paths("outline", schema))
        )
        .groupBy("path")
        .agg(*agg_exprs)
    )


def parse_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every retained message with the full envelope schema."""
    return extract_envelope_details(open_retained_topic(spark, data_dir).read())


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offsets, out-of-order messages and key skew for each partition of the retained topic."""
    return compute_partition_health(read_table(spark, data_dir, "topic_messages"))


def schema_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fields that the provider sends but the envelope schema does not declare."""
    return find_undeclared_fields(open_retained_topic(spark, data_dir).read())


PARSE_ENVELOPES_SQL = f"""
SELECT partition_no, offset_no, msg_ts, msg_key, doc IS NOT NULL AS readable,
    CASE WHEN json_type(doc, '$.pollution.list') = 'ARRAY'
        THEN json_array_length(doc, '$.pollution.list')::INT END AS reading_count,
    CASE WHEN json_type(doc, '$.weather.weather') = 'ARRAY'
        THEN json_array_length(doc, '$.weather.weather')::INT END AS condition_count,
    {", ".join(map(sql.envelope_field, UNSTORED_FIELDS))}
FROM (SELECT *, json_extract(doc, '$.pollution.list[0]') AS item FROM {sql.PARSED_MESSAGES})
"""

TOPIC_PARTITION_AUDIT_SQL = """
SELECT partition_no, count(*) AS messages, min(offset_no) AS first_offset, max(offset_no) AS last_offset,
    last_offset - first_offset + 1 - messages AS missing_offsets,
    count(*) FILTER (msg_ts < newest_ts) AS out_of_order,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    first(decode(msg_key) ORDER BY key_count DESC, msg_key) AS top_key, max(key_count) AS top_key_messages
FROM (SELECT *, max(msg_ts) OVER (PARTITION BY partition_no ORDER BY offset_no) AS newest_ts,
        count(msg_key) OVER (PARTITION BY partition_no, msg_key) AS key_count
      FROM topic_messages)
GROUP BY 1
"""


def _undeclared_field_selects(schema: JsonSchema, path: str = "$") -> Iterator[str]:
    if isinstance(schema, list):
        yield from _undeclared_field_selects(schema[0], f"{path}[*]")
    elif isinstance(schema, dict):
        keys_expr = (
            f"flatten(json_keys(doc, '{path}'))"
            if "*" in path
            else f"json_keys(doc, '{path}')"
        )
        yield f"""
            SELECT partition_no, offset_no, msg_ts, '{(path.replace("[*]", "") + ".")[2:]}' || member AS path
            FROM (SELECT *, unnest({keys_expr}) AS member FROM parsed) WHERE member NOT IN {list(schema)}"""
        for name, field_schema in schema.items():
            yield from _undeclared_field_selects(field_schema, f"{path}.{name}")


SCHEMA_DRIFT_AUDIT_SQL = f"""
WITH parsed AS {sql.PARSED_MESSAGES}
SELECT path, count(*) AS messages, min(msg_ts) AS first_ts, max(msg_ts) AS last_ts
FROM ({" UNION ".join(_undeclared_field_selects(ENVELOPE_SCHEMA))}) GROUP BY 1
"""
