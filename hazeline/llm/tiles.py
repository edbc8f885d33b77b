"""Exact Jaccard verification of the candidate comparisons planned by an LSH forest.

Both sides of a comparison are split into blocks of bounded load. Each pair of blocks forms a tile, whose similarities
are computed with one matrix product. A tile emits link counts and a spanning forest rather than all matching pairs.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from hazeline.llm.arrays import offsets_to_row_indices, iter_text_blocks
from hazeline.llm.corpus import ROW_KEY
from hazeline.llm.lsh_forest import MIN_LOAD, TEXT_BLOCK_BYTES, LshForestConfig
from hazeline.llm.minhash import ShingleSets, count_shared_shingles
from hazeline.llm.stages import get_shuffle_partitions

BLOCK_LOAD = 1024 * MIN_LOAD


def find_isolated_sets(candidates: DataFrame, forest: LshForestConfig) -> DataFrame:
    """Return the `set_id` of candidates with too many unshared shingles to reach the similarity threshold."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, TEXT_BLOCK_BYTES):
            sets = ShingleSets.of(block["text"], forest.shingle_words)
            shingles, first_idx, counts = np.unique(
                sets.hashes.view(np.int64), return_index=True, return_counts=True
            )
            set_ids = block["set_id"].take(
                offsets_to_row_indices(sets.offsets)[first_idx]
            )
            yield pa.record_batch(
                {"shingle": shingles, "sets": counts, "set_id": set_ids}
            )

    counts_df = candidates.select("set_id", "text").mapInArrow(
        count_shingles, "shingle long, sets long, set_id long"
    )
    totals = counts_df.groupBy("shingle").agg(
        F.sum("sets").alias("sets"), F.min("set_id").alias("set_id")
    )
    unshared_counts = (
        totals.filter("sets = 1").groupBy("set_id").count().join(candidates, "set_id")
    )
    return unshared_counts.filter(
        (col("size") - col("count")) / col("size") < forest.threshold
    ).select("set_id")


def _local_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the smallest index in its connected component."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_labels = np.minimum(
            labels,
            np.where(adjacency, labels, len(labels)).min(axis=1, initial=len(labels)),
        )
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]


def _verify_tile(members: pa.Table, forest: LshForestConfig) -> pa.Table:
    members = members.take(
        pc.sort_indices(pc.struct_field(members["row_key"], "doc_id"))
    )
    sides = [
        np.flatnonzero(members[side].combine_chunks())
        for side in ("is_left", "is_right")
    ]
    texts = members["text"].combine_chunks()
    left = ShingleSets.of(texts.take(sides[0]), forest.shingle_words)
    right = (
        left
        if np.array_equal(*sides)
        else ShingleSets.of(texts.take(sides[1]), forest.shingle_words)
    )
    intersection = count_shared_shingles(left, right)
    similarity = np.zeros((len(members), len(members)))
    similarity[np.ix_(*sides)] = intersection / (
        np.add.outer(left.sizes, right.sizes) - intersection
    )
    similarity = np.maximum(similarity, similarity.T)
    np.fill_diagonal(similarity, 0)
    adjacency = similarity >= forest.threshold
    columns = {
        "row_key": members["row_key"],
        "anchor": members["row_key"].take(_local_components(adjacency)),
        "links": adjacency @ members["copies"].to_numpy(),
        "weakest": similarity.min(axis=1, where=adjacency, initial=1),
    }
    return pa.table(columns).filter(adjacency.any(axis=1))


def verify(
    comparisons: DataFrame, candidates: DataFrame, forest: LshForestConfig
) -> DataFrame:
    """Compute exact similarities and return one row per tile for each set that has links in it.

    Each row holds the set's link count (`links`), its minimum link similarity (`weakest`), and the representative
    of its connected component within the tile (`anchor`).
    """
    num_tasks = get_shuffle_partitions(candidates)

    def count_blocks(load_col: str) -> Column:
        # Shrink blocks, down to 1/8 of the full size, as needed to give every task a tile.
        full_blocks = col(load_col) / BLOCK_LOAD
        return ceil(
            greatest(
                full_blocks, least(8 * full_blocks, lit(math.isqrt(2 * num_tasks)))
            )
        )

    def explode_range(count: Column) -> Column:
        return explode(sequence(lit(0).cast("long"), count - 1))

    is_host = col("home") == col("host")
    inner = col("inner")
    own = col("own")
    other = col("other")
    host_blocks = count_blocks("host.load")
    guest_blocks = count_blocks("guest_load")
    is_left = when(inner, own <= other).otherwise(is_host)
    is_right = when(inner, own >= other).otherwise(~is_host)
    members = (
        candidates.withColumn("salt", pmod("set_id", count_blocks("home.load")))
        .join(
            comparisons.withColumn("salt", explode_range(count_blocks("home.load"))),
            ["home", "salt"],
        )
        .withColumn(
            "own", pmod("set_id", when(is_host, host_blocks).otherwise(guest_blocks))
        )
        .withColumn(
            "other", explode_range(when(is_host, guest_blocks).otherwise(host_blocks))
        )
        .withColumn(
            "place", when(is_left, array(own, other)).otherwise(array(other, own))
        )
        .withColumns(
            {
                "tile": struct("host.id", inner, "place"),
                "is_left": is_left,
                "is_right": is_right,
            }
        )
        .select("tile", "is_left", "is_right", "row_key", "copies", "text")
    )
    schema = f"row_key {ROW_KEY}, anchor {ROW_KEY}, links bigint, weakest double"
    tiles = members.repartition(num_tasks, "tile").groupBy("tile")
    return tiles.applyInArrow(lambda tile: _verify_tile(tile, forest), schema)
