"""MinHash LSH forest (Bawa, Condie and Ganesan, 2005) and comparison planning based on shared prefixes.

Each shingle set has one path per tree. A tree is stored as its sorted paths, so a trie node is a contiguous range of
paths with a common prefix. Sets that share a node are candidates, but candidate pairs are never materialised. Instead,
each set is assigned to a group (`home`) keyed by the minimum set id across its nodes. Each group is compared with
itself and, as the `host`, with every smaller group that shares a node with it. Any pair of sets therefore appears in
at most one comparison.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    posexplode,
    sequence,
    struct,
)

from hazeline.llm.arrays import iter_text_blocks, to_lists
from hazeline.llm.corpus import ROW_KEY, row_key, select_texts
from hazeline.llm.minhash import TREE_DEPTH, ShingleSets
from hazeline.llm.stages import (
    CheckpointFn,
    salted_join,
    get_shuffle_partitions,
    with_memory_release,
)

TEXT_BLOCK_BYTES = 2 << 20
# Each set adds its shingle count to its home group's load, subject to this minimum.
MIN_LOAD = 512


def _path_prefix(depth: int | str) -> Column:
    return expr(f"shiftright(path, 8 * ({TREE_DEPTH} - {depth}))")


@dataclass(frozen=True)
class LshForestConfig:
    """LSH forest parameters: similarity threshold, shingle size, number of trees and target recall."""

    threshold: float = 0.8
    shingle_words: int = 5
    trees: int = 32
    recall: float = 0.9999

    def miss_chance(self, similarity: float | Column, depth: int) -> float | Column:
        """Return the probability that two sets do not share a prefix of length `depth` in any tree."""
        return (1 - similarity**depth) ** self.trees

    @property
    def least_depth(self) -> int:
        """The longest prefix length that meets the target recall even if every match is exactly at the threshold."""
        for depth in range(TREE_DEPTH, 0, -1):
            if self.miss_chance(self.threshold, depth) <= 1 - self.recall:
                return depth
        raise ValueError(
            f"{self.trees} trees cannot reach a recall of {self.recall} at {self.threshold}"
        )

    def estimated_recall(self, verified: DataFrame, depth: int) -> float:
        """Estimate recall by inverse probability weighting, using the similarity of each set's `weakest` match.

        One extra match at the threshold is always assumed, so a search with few matches does not stop early.
        """
        weight = 1 / (1 - self.miss_chance(col("weakest"), depth))
        observed, expected = verified.agg(count("*"), F.sum(weight)).first()
        return (observed + 1) / (
            (expected or 0) + 1 / (1 - self.miss_chance(self.threshold, depth))
        )

    def sign(self, docs: DataFrame) -> DataFrame:
        """Compute MinHash signatures: each document's `row_key` and its shingle set's `digest`, `size` and `paths`."""

        def compute_signatures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_text_blocks(batches, TEXT_BLOCK_BYTES):
                sets = ShingleSets.of(block["text"], self.shingle_words)
                paths = to_lists(
                    sets.paths(self.trees).ravel(),
                    np.arange(len(block) + 1) * self.trees,
                )
                signature = {
                    "digest": sets.digests(),
                    "size": sets.sizes,
                    "paths": paths,
                }
                yield pa.record_batch({"row_key": block["row_key"], **signature})

        schema = f"row_key {ROW_KEY}, digest binary, size bigint, paths array<bigint>"
        return select_texts(docs, row_key()).mapInArrow(
            with_memory_release(compute_signatures), schema
        )

    def shared_branches(self, sets: DataFrame) -> DataFrame:
        """Build the sorted tries and prune singleton nodes. A large node may span many partitions."""
        shift = 8 * (TREE_DEPTH - self.least_depth)

        def drop_singletons(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                prefixes = batch["path"].to_numpy() >> shift
                # Always keep the first and last leaf, since their neighbours are in other batches.
                same_prefix = np.concatenate(
                    [[True], prefixes[1:] == prefixes[:-1], [True]]
                )
                yield batch.filter(same_prefix[:-1] | same_prefix[1:])

        leaves = sets.select(posexplode("paths").alias("tree", "path"), "set_id")
        tries = leaves.repartitionByRange(
            get_shuffle_partitions(sets), *leaves.columns
        ).sortWithinPartitions("tree", "path")
        return tries.mapInArrow(drop_singletons, tries.schema)

    def assign_homes(self, branches: DataFrame) -> DataFrame:
        """Assign a `home_id` to each `set_id` that shares a node, using the minimum set id across its nodes."""
        leaves = branches.withColumn("prefix", _path_prefix(self.least_depth))
        nodes = leaves.groupBy("tree", "prefix").agg(
            F.min("set_id").alias("home_id"), count("*").alias("sets")
        )
        candidates = salted_join(
            leaves, nodes.filter("sets > 1"), ["tree", "prefix"], by="set_id"
        )
        return candidates.groupBy("set_id").agg(F.min("home_id").alias("home_id"))

    def plan_comparisons(
        self, branches: DataFrame, homes: DataFrame, checkpoint: CheckpointFn
    ) -> DataFrame:
        """Return one row per `home` per comparison, keyed by `depth`, `host` and the within-group flag `inner`.

        `homes` is the output of `add_home_load`. Two groups are compared at the depth of their deepest shared node.
        """
        depths = explode(sequence(lit(self.least_depth), lit(TREE_DEPTH)))
        leaves = (
            branches.join(homes, "set_id")
            .withColumn("depth", depths)
            .withColumn("prefix", _path_prefix("depth"))
        )
        node_keys = ["tree", "depth", "prefix"]
        comparison_keys = ["depth", "host", "inner"]
        node_homes = checkpoint(
            leaves.groupBy(*node_keys, "home").count(), "node-homes"
        )
        pairs = node_homes.join(
            node_homes.select(*node_keys, col("home").alias("host")), node_keys
        )
        pairs = pairs.filter("home < host OR home = host AND count > 1")
        max_depths = pairs.groupBy("home", "host").agg(F.max("depth").alias("depth"))
        unique_pairs = checkpoint(
            max_depths.withColumn("inner", col("home") == col("host")), "meetings"
        )
        hosts = unique_pairs.groupBy(*comparison_keys).agg(
            F.sum("home.load").alias("guest_load")
        )
        cross_group_pairs = salted_join(
            unique_pairs.filter(~col("inner")), hosts, comparison_keys, by="home"
        )
        return checkpoint(
            hosts.withColumn("home", col("host")).unionByName(cross_group_pairs),
            "comparisons",
        )


def add_home_load(assigned_sets: DataFrame) -> DataFrame:
    """Add a `home` struct column with the total `load` and the `id` of each set's `home_id` group."""
    load = F.sum(greatest("size", lit(MIN_LOAD))).alias("load")
    homes = assigned_sets.groupBy("home_id").agg(
        struct(load, col("home_id").alias("id")).alias("home")
    )
    return salted_join(assigned_sets, homes, ["home_id"], by="set_id")
