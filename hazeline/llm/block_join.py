"""Join every word or n-gram of a corpus with a lookup table that grows with the corpus.

One row per occurrence would shuffle ten times the corpus size and cause skew, as each frequent word goes to a single
task. Instead, documents are split into blocks. Each block requests its distinct keys once, packed into one row per hash
bucket. A bucket therefore receives all requests for its keys and responds in the same order, so responses can omit the
keys. Responses are then joined back to their block and looked up by position.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, when

from hazeline.llm.arrays import from_binary, split_batches_by_key, iter_text_blocks
from hazeline.llm.corpus import doc_id, select_texts
from hazeline.llm.stages import get_shuffle_partitions, store, with_memory_release

BLOCK_BYTES = 12 << 20
# Approximate bytes of text per hash bucket.
BUCKET_BYTES = 16 << 20


def _iter_blocks_with_ids(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple[bytes, pa.RecordBatch]]:
    """Yield (id, block) pairs, one `part` per block. Ids hash the texts, so responses never join to different texts."""
    partition_id = TaskContext.get().partitionId()
    for part, slices in groupby(split_batches_by_key(batches, "part"), itemgetter(0)):
        for block_index, block in enumerate(
            iter_text_blocks(map(itemgetter(1), slices), block_bytes)
        ):
            hasher = xxhash.xxh3_128(np.array([partition_id, part, block_index]))
            for buffer in from_binary(block["text"]):
                hasher.update(buffer)
            yield hasher.digest(), block


def _compress_block(block: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink,
        block.schema,
        options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 6)),
    ) as writer:
        writer.write_batch(block)
    return sink.getvalue().to_pybytes()


def _is_plain_scan(df: DataFrame) -> bool:
    query = df._jdf.queryExecution()
    changes_partitioning = re.search(
        "Exchange|Limit|TakeOrdered|Coalesce", query.executedPlan().toString()
    )
    return query.analyzed().deterministic() and not changes_partitioning


class BlockedCorpus:
    """A corpus split into blocks with columns `doc_id`, `text` and `part`, an integer shared by all rows of a block.

    Each step rebuilds the blocks from sorted rows, so they are deterministic across task retries. Documents that do
    not come directly from a scan might be partitioned differently on each read, so they are materialised first.
    """

    def __init__(
        self,
        docs: DataFrame,
        part: Column | None = None,
        block_bytes: int = BLOCK_BYTES,
    ) -> None:
        df = select_texts(
            docs, doc_id(), (lit(0) if part is None else part).alias("part")
        )
        if not _is_plain_scan(df):
            df = store(df, "documents")
        self._rows = df.sortWithinPartitions("part", "doc_id", "text")
        self._block_bytes = block_bytes
        part_stats = (
            df.groupBy("part").agg(F.count("*"), F.sum(octet_length("text"))).collect()
        )
        self.documents = {part: count for part, count, _ in part_stats}
        min_buckets = max(
            sum(size for _, _, size in part_stats) // BUCKET_BYTES,
            get_shuffle_partitions(docs),
            2,
        )
        self.bucket_bits = (min_buckets - 1).bit_length()

    def requests(
        self, build_requests: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Apply `build_requests` to each block and append the block id as the `block` column."""
        block_bytes = self._block_bytes

        def generate_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_id, block in _iter_blocks_with_ids(batches, block_bytes):
                request_batch = build_requests(block)
                yield request_batch.append_column(
                    "block", pa.repeat(block_id, len(request_batch))
                )

        return self._rows.mapInArrow(
            with_memory_release(generate_requests), f"{schema}, block binary"
        )

    def join(
        self,
        responses_df: DataFrame,
        process_block: Callable[[pa.RecordBatch, pa.Table], Iterable[pa.RecordBatch]],
        schema: str,
        part: int | None = None,
    ) -> DataFrame:
        """Join each block with its responses and apply `process_block`, optionally for a single `part` only."""
        block_bytes, df = self._block_bytes, self._rows
        if part is not None:
            # Blank out other parts: a filter could change the input partitioning, and therefore the blocks.
            df = df.withColumn(
                "text", when(col("part") == part, col("text")).otherwise("")
            )

        def serialise_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_id, block in _iter_blocks_with_ids(batches, block_bytes):
                if part in (None, block["part"][0].as_py()):
                    yield pa.record_batch(
                        {"block": [block_id], "body": [_compress_block(block)]}
                    )

        def process_group(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterable[pa.RecordBatch]:
            group = pa.Table.from_batches(batches)
            bodies = group["body"].drop_null()
            block_responses = group.filter(group["body"].is_null())
            if len(bodies) != 1:
                raise RuntimeError("The documents changed between two reads")
            return process_block(
                pa.ipc.open_stream(bodies[0].as_buffer()).read_next_batch(),
                block_responses,
            )

        combined_df = df.mapInArrow(
            with_memory_release(serialise_blocks), "block binary, body binary"
        ).unionByName(responses_df, allowMissingColumns=True)
        return combined_df.groupBy("block").applyInArrow(
            with_memory_release(process_group), schema
        )
