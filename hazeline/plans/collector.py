"""Collector: fetch pollution and weather for each lattice point of a sweep and publish them as a message."""

import math
import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from hazeline import sql_fragments as sql
from hazeline.functions.geo import EUROPE, Box
from hazeline.operators.calls import build_envelope, fetch_endpoints, key_by_country
from hazeline.operators.lattice import lattice_points, lattice_sizes
from hazeline.plans.collector_log import CollectorLog
from hazeline.plans.sweep_status import CALLS_PER_POINT
from hazeline.schemas import OBSERVATION_COLUMNS
from hazeline.sources.appended import FolderTable
from hazeline.sources.providers import POINT_KEY, Provider, load_recorded_provider
from hazeline.sources.tables import read_table
from hazeline.sources.topics import FolderTopic, Topic
from hazeline.streaming.ingest import start_ingest
from hazeline.streaming.running import CATCH_UP_TRIGGER, await_all_queries
from hazeline.workspace import new_scratch_path

# Candidate step sizes for scheduled sweeps, in units of 1/700 degree.
STEP_CHOICES = range(500, 1500)
# Approximate interval between publishes while a sweep runs.
CHUNK_SECONDS = 60


def choose_random_step(sweep_id: int) -> float:
    """Return a step of 0.71 to 2.14 degrees, varied so that successive sweeps sample different locations."""
    return random.Random(sweep_id).choice(STEP_CHOICES) / 700


def fetch_points(points: DataFrame, provider: Provider) -> DataFrame:
    """Fetch `pollution` and `weather` for each point, and flag the publishable results as `sent`.

    The weather request is skipped if the pollution request fails. An empty pollution response still produces a
    message, but a weather object is required for the message key.
    """
    points = points.selectExpr("bigint(sweep_id)", "bigint(point_no)", "lat", "lon")
    responses = fetch_endpoints(points, provider, "pollution", "weather")
    return key_by_country(responses, "weather.payload").selectExpr(
        *responses.columns,
        "IF(usable, msg_key, NULL) AS msg_key",
        "least(pollution.requested_at, weather.requested_at) AS requested_at",
        "greatest(pollution.ended_at, weather.ended_at) AS ended_at",
        "usable AS sent",
    )


def _to_messages(visits: DataFrame) -> DataFrame:
    messages = visits.filter("sent").withColumn(
        "msg_value", build_envelope("pollution.payload", "weather.payload")
    )
    metadata_exprs = [
        "sweep_id AS partition_no",
        "point_no AS offset_no",
        "weather.ended_at AS msg_ts",
    ]
    return messages.selectExpr("msg_key", "msg_value", *metadata_exprs)


def _publish_chunk(chunk: str, topic: Topic, log: CollectorLog) -> None:
    topic.publish(_to_messages(log.visits([chunk])), chunk)
    log.mark_published(chunk)


def collect_points(
    points: DataFrame,
    provider: Provider,
    topic: Topic,
    log: CollectorLog,
    chunks: int | None = None,
    retry_failed: bool = False,
) -> None:
    """Fetch data for lattice points and publish their messages. Failed points are logged and skipped.

    Points are processed in `chunks`, by default one per minute at the provider's rate limit. Each chunk's responses
    are logged before they are published. Repeating the call resumes a failed run: it publishes pending chunks and
    fetches only points missing from the log, plus failed points if `retry_failed` is set.
    """
    bounds = points.selectExpr(
        "min(sweep_id)", "max(sweep_id)", "min(point_no)", "max(point_no)", "count(*)"
    )
    first_sweep, last_sweep, first_point, last_point, point_count = bounds.first()
    if point_count == 0:
        # Create the topic even when there are no messages, so that consumers can read it.
        topic.publish(_to_messages(log.visits([])), "empty")
        return
    logged_chunks = log.chunks(first_sweep, last_sweep)
    for chunk in logged_chunks:
        if not log.is_published(chunk):
            _publish_chunk(chunk, topic, log)

    chunks = chunks or max(
        math.ceil(
            CALLS_PER_POINT * point_count / provider.calls_per_second / CHUNK_SECONDS
        ),
        1,
    )
    chunk_size = math.ceil((last_point - first_point + 1) / chunks)
    chunk_starts = range(first_point, last_point + 1, chunk_size)
    if logged_chunks:
        points = points.join(
            log.visits(logged_chunks).filter(col("sent") | lit(not retry_failed)),
            POINT_KEY,
            "anti",
        )
        pending_starts = points.selectExpr(
            f"point_no - (point_no - {first_point}) % {chunk_size}"
        ).distinct()
        chunk_starts = sorted(start for (start,) in pending_starts.collect())
    for start in chunk_starts:
        visits = fetch_points(
            points.filter(col("point_no").between(start, start + chunk_size - 1)),
            provider,
        )
        _publish_chunk(log.add_chunk(visits, first_sweep, last_sweep), topic, log)


def collect(
    sweeps: DataFrame,
    provider: Provider,
    topic: Topic,
    log: CollectorLog,
    bbox: Box = EUROPE,
    chunks: int | None = None,
) -> None:
    """Run or resume full sweeps, given as rows of `sweep_id` and `step`."""
    log.add_planned(sweeps)
    collect_points(lattice_points(sweeps, bbox), provider, topic, log, chunks)


def find_unfinished_sweeps(log: CollectorLog, bbox: Box = EUROPE) -> DataFrame:
    """Return logged sweeps with points that are neither published nor skipped, in the schema `collect` expects."""
    progress = lattice_sizes(log.planned(), bbox).join(log.sweeps(), "sweep_id", "left")
    return progress.filter("coalesce(messages + skipped, 0) < n_lat * n_lon").select(
        "sweep_id", "step"
    )


def reconcile_sweeps(log: CollectorLog, topic: FolderTopic) -> DataFrame:
    """Return each planned sweep's timings and request, message and skipped-point counts from the log and topic."""
    request_counts = (
        log.visits()
        .groupBy("sweep_id")
        .agg(
            *(
                count(f"{endpoint}.outcome").alias(f"{endpoint}_requests")
                for endpoint in ("pollution", "weather")
            )
        )
    )
    message_counts = (
        topic.read()
        .groupBy(col("partition_no").alias("sweep_id"))
        .agg(count("*").alias("messages"))
    )
    skipped_counts = (
        log.failed_points().groupBy("sweep_id").agg(count("*").alias("skipped"))
    )
    report = log.planned().select("sweep_id")
    for counts in (request_counts, message_counts, skipped_counts):
        report = report.join(counts, "sweep_id", "left")
    return report.fillna(0).join(
        log.sweeps().drop("messages", "skipped"), "sweep_id", "left"
    )


def collect_sweep(
    spark: SparkSession,
    bbox: Box,
    step: float,
    provider: Provider,
    topic: Topic,
    log: CollectorLog,
    sweep_id: int,
) -> None:
    """Run one sweep over `bbox` with points `step` degrees apart."""
    if step <= 0:
        raise ValueError("step must be positive")
    sweep = spark.range(sweep_id, sweep_id + 1).select(
        col("id").alias("sweep_id"), lit(step).alias("step")
    )
    collect(sweep, provider, topic, log, bbox)


def _replay_sweeps(spark: SparkSession, data_dir: str, output_dir: str) -> FolderTopic:
    topic = FolderTopic(spark, f"{output_dir}/topic")
    provider = load_recorded_provider(spark, data_dir, "pollution", "weather")
    collect(
        read_table(spark, data_dir, "sweeps"),
        provider,
        topic,
        CollectorLog(spark, f"{output_dir}/log"),
    )
    return topic


def sweep_lattice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lattice points of every planned sweep."""
    return lattice_points(read_table(spark, data_dir, "sweeps"))


def collect_sweeps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the planned sweeps against the recorded calls and return the published messages."""
    topic = _replay_sweeps(spark, data_dir, new_scratch_path(spark, "collector"))
    return topic.read().selectExpr(
        "partition_no AS sweep_id",
        "offset_no AS point_no",
        "string(msg_key) AS msg_key",
        "string(msg_value) AS msg_value",
    )


def sweeps_to_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the planned sweeps, ingest their messages as a stream and return the stored observations."""
    output_dir = new_scratch_path(spark, "collector")
    table = FolderTable(spark, f"{output_dir}/observations")
    await_all_queries(
        start_ingest(
            _replay_sweeps(spark, data_dir, output_dir),
            table,
            f"{output_dir}/checkpoint",
            CATCH_UP_TRIGGER,
        )
    )
    return table.read()


SWEEP_LATTICE_SQL = f"SELECT * FROM {sql.LATTICE_POINTS}"

_PUBLISHED_MESSAGES_SQL = f"""(
    SELECT sweep_id, point_no, msg_key, msg_value, weather_ended_at AS msg_ts,
        CASE WHEN json_valid(msg_value) THEN msg_value::JSON END AS doc
    FROM {sql.SENT_POINTS} SEMI JOIN {sql.LATTICE_POINTS} USING (sweep_id, point_no))"""

COLLECT_SWEEPS_SQL = (
    f"SELECT sweep_id, point_no, msg_key, msg_value FROM {_PUBLISHED_MESSAGES_SQL}"
)

SWEEPS_TO_OBSERVATIONS_SQL = f"SELECT {', '.join(OBSERVATION_COLUMNS)} FROM {sql.explode_readings(_PUBLISHED_MESSAGES_SQL)}"
