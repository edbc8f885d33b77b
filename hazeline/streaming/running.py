"""Helpers for starting and awaiting streaming queries."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from hazeline.operators.messages import to_readings
from hazeline.operators.selection import exclude_countries
from hazeline.sources.appended import AppendTable
from hazeline.sources.folders import Folder
from hazeline.sources.topics import Topic

# A trigger is a processing-time interval, or CATCH_UP_TRIGGER to process all available data and then stop.
DEFAULT_TRIGGER = "1 second"
CATCH_UP_TRIGGER = "catch-up"


def _start_foreach_batch(
    df: DataFrame,
    output_mode: str,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: str,
) -> StreamingQuery:
    writer = df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = (
        writer.trigger(availableNow=True)
        if trigger == CATCH_UP_TRIGGER
        else writer.trigger(processingTime=trigger)
    )
    return writer.start(checkpointLocation=checkpoint)


def _get_query_id(batch_df: DataFrame) -> str:
    """Return the ID of the running query, which its checkpoint preserves across restarts."""
    return batch_df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def _validate_checkpoint(df: DataFrame, table: AppendTable, checkpoint: str) -> None:
    """Reject a new checkpoint if a stream has written to the table, as replaying the source would append duplicates."""
    if table.streams() and not Folder(df.sparkSession, checkpoint).has("offsets"):
        raise ValueError(
            f"The table was written with another checkpoint than {checkpoint}"
        )


def start_append(
    df: DataFrame,
    table: AppendTable,
    checkpoint: str,
    trigger: str,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that appends each output row of the stream to `table` exactly once."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.append(batch_df, _get_query_id(batch_df), batch_id):
            # State is only committed when a batch is evaluated, so a replayed batch must be evaluated too.
            batch_df.write.format("noop").mode("append").save()

    _validate_checkpoint(df, table, checkpoint)
    return _start_foreach_batch(df, output_mode, append_batch, checkpoint, trigger)


def start_multi_table_append(
    df: DataFrame,
    outputs: Sequence[tuple[Callable[[DataFrame], DataFrame], AppendTable]],
    checkpoint: str,
    trigger: str,
) -> StreamingQuery:
    """Like `start_append`, but compute each micro-batch once and apply a separate transform for each output table."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            for transform, table in outputs:
                table.append(transform(batch_df), _get_query_id(batch_df), batch_id)
        finally:
            batch_df.unpersist()

    for _, table in outputs:
        _validate_checkpoint(df, table, checkpoint)
    return _start_foreach_batch(df, "append", append_batch, checkpoint, trigger)


def start_aggregate_sink(
    aggregates: DataFrame,
    output_mode: str,
    sink: Callable[[DataFrame], None],
    checkpoint: str,
    trigger: str,
) -> StreamingQuery:
    """Start writing a streaming aggregate to `sink`: changed groups in `update` mode, all groups in `complete` mode.

    Running totals are stored in the checkpoint. `sink` receives cumulative values, never increments, so
    replaying a micro-batch after a crash is idempotent and does not double count.
    """

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # State is only committed when a batch is evaluated, so materialise it fully regardless of what `sink` reads.
        batch_df.persist().count()
        try:
            sink(batch_df)
        finally:
            batch_df.unpersist()

    return _start_foreach_batch(
        aggregates, output_mode, write_batch, checkpoint, trigger
    )


def await_all_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def parse_analysed_stream(topic: Topic, *columns: str) -> DataFrame:
    """Parse the topic into a stream of readings with `country` and `columns`, filtering out excluded countries."""
    return exclude_countries(to_readings(topic.stream(), ["country", *columns]))


def deduplicate_stream(
    df: DataFrame, keys: Sequence[str], state_ttl: str | None = None
) -> DataFrame:
    """Deduplicate a stream on `keys` across micro-batches and restarts, keeping the first row.

    The state has one entry per key. With a `state_ttl` such as "7 days", keys expire that long after they
    arrive. Unlike an event-time watermark, this never drops a row for being late.

    Spark deduplicates a stream only after the shuffle, so a hot key would send all its duplicates to one task. To limit
    this skew, a stateless map-side pass first deduplicates within each Arrow batch of a few thousand rows.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    locally_deduplicated = df.mapInArrow(deduplicate_batches, df.schema)
    if not state_ttl:
        return locally_deduplicated.dropDuplicates(keys)
    watermarked = locally_deduplicated.withColumn(
        "_arrived_at", current_timestamp()
    ).withWatermark("_arrived_at", state_ttl)
    return watermarked.dropDuplicatesWithinWatermark(keys).drop("_arrived_at")
