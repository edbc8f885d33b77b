"""A Jaccard similarity self-join on word shingles, using a MinHash LSH forest.

1. Compute a MinHash signature for every text, and deduplicate texts with identical shingle sets.
2. Treat sets whose paths through a tree share a prefix as candidate pairs (see `lsh_forest`).
3. Start with full paths and shorten the prefix one label at a time. Verify the new candidates at each length
   exactly (see `tiles`), until the recall estimated from the verified links reaches the target.
4. Cluster the documents by taking the connected components of the links.

Cost is linear for exact duplicates and for texts that share a passage but are otherwise unique. A group of m distinct
near-duplicates costs O(m^2), which is unavoidable for exact link counts, and its tiles are spread across all tasks.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from hazeline.llm.corpus import (
    join_on_row_key,
    filter_kept_documents,
    read_corpus_table,
    sanitise_text,
)
from hazeline.llm.graph import find_connected_components
from hazeline.llm.lsh_forest import LshForestConfig, add_home_load
from hazeline.llm.minhash import TREE_DEPTH
from hazeline.llm.stages import CheckpointFn, salted_join, scratch_tables, store
from hazeline.llm.tiles import BLOCK_LOAD, find_isolated_sets, verify

DEFAULT_FOREST = LshForestConfig()


def _prepare_candidates(
    docs: DataFrame, sets: DataFrame, forest: LshForestConfig, checkpoint: CheckpointFn
) -> tuple[DataFrame, DataFrame]:
    """Return the planned comparisons, and the candidate sets with their home buckets and texts."""
    branches = checkpoint(forest.shared_branches(sets), "forest")
    assigned = sets.select("set_id", "row_key", "copies", "size").join(
        forest.assign_homes(branches), "set_id"
    )
    homes = checkpoint(add_home_load(checkpoint(assigned, "homes")), "homes")
    comparisons = forest.plan_comparisons(branches, homes, checkpoint)
    texts = join_on_row_key(docs.select("doc_id", "text"), homes, "inner").select(
        *homes.columns, sanitise_text()
    )
    candidates = checkpoint(texts.distinct(), "candidates")

    # Boilerplate skews home buckets with sets that have no near-duplicate. Every possible match for such a set is in
    # the comparisons of overloaded host buckets, so counting shingles there shows which sets are safe to prune.
    skewed_homes = comparisons.filter(col("host.load") > BLOCK_LOAD).select("home")
    if skewed_homes.isEmpty():
        return comparisons, candidates
    # Use a sort-merge join: near-duplicates compress so well that their files can wrongly look small enough to broadcast.
    candidates = candidates.hint("merge")
    isolated = find_isolated_sets(
        salted_join(candidates, skewed_homes.distinct(), ["home"], by="set_id"), forest
    )
    prunable = (homes["set_id"] == isolated["set_id"]) & (
        homes["home.load"] > BLOCK_LOAD
    )
    homes = checkpoint(
        add_home_load(
            checkpoint(homes.join(isolated, prunable, "anti").drop("home"), "homes")
        ),
        "homes",
    )
    remaining = checkpoint(
        candidates.select("row_key", "text").join(homes, "row_key"), "candidates"
    )
    return forest.plan_comparisons(branches, homes, checkpoint), remaining


def _search_candidates(
    comparisons: DataFrame,
    candidates: DataFrame,
    forest: LshForestConfig,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Verify candidates at decreasing prefix lengths until the target recall or the minimum depth is reached."""
    levels = []
    for depth in range(TREE_DEPTH, forest.least_depth - 1, -1):
        new_comparisons = comparisons.filter(col("depth") == depth)
        if not levels or not new_comparisons.isEmpty():
            levels.append(
                checkpoint(verify(new_comparisons, candidates, forest), "verified")
            )
        verified = reduce(DataFrame.union, levels)
        if (
            depth == forest.least_depth
            or forest.estimated_recall(verified, depth) >= forest.recall
        ):
            return verified


def _cluster_near_duplicates(docs: DataFrame, forest: LshForestConfig) -> DataFrame:
    signatures = store(forest.sign(docs), "signatures")
    grouped = signatures.filter("size > 0").groupBy("digest", "size", "paths")
    distinct_sets = grouped.agg(
        F.min("row_key").alias("row_key"), count("*").alias("copies")
    )
    with scratch_tables() as checkpoint:
        sets = checkpoint(
            distinct_sets.withColumn("set_id", xxhash64("digest")), "shingle-sets"
        )
        verified = _search_candidates(
            *_prepare_candidates(docs, sets, forest, checkpoint), forest, checkpoint
        )
        counts = verified.groupBy("row_key").agg(F.sum("links").alias("links"))
        roots = find_connected_components(
            verified.select("row_key", "anchor"), checkpoint
        ).withColumnRenamed("node", "row_key")
        linked = (
            sets.join(counts, "row_key", "left")
            .filter("copies > 1 OR links > 0")
            .join(roots, "row_key", "left")
        )
        columns = [
            "digest",
            "coalesce(root, row_key) AS root",
            "coalesce(links, 0) + copies - 1 AS links",
        ]
        clusters = store(linked.selectExpr(*columns), "linked-sets")
    return salted_join(
        signatures.select("row_key", "digest"),
        clusters,
        ["digest"],
        by="row_key",
        how="left",
    ).selectExpr(
        "row_key",
        "row_key.doc_id",
        "coalesce(root, row_key).doc_id AS class_id",
        "coalesce(links, 0) AS n_links",
        "coalesce(root = row_key, true) AS kept",
    )


def find_near_duplicates(
    docs: DataFrame, forest: LshForestConfig = DEFAULT_FOREST
) -> DataFrame:
    """Cluster near-duplicates, returning doc_id, class_id, n_links and kept for each input row.

    Two rows are linked if the Jaccard similarity of their shingle sets meets the threshold; `n_links` counts the other
    rows linked to this one, including exact duplicates and repeated rows. Each cluster is a connected component.
    `class_id` is its smallest id, with null ids sorting last, and that row is marked `kept`. A text shorter than the
    shingle size forms a single shingle. A text that is null or has no words is never linked.
    """
    return _cluster_near_duplicates(docs, forest).drop("row_key")


def drop_near_duplicates(
    docs: DataFrame, forest: LshForestConfig = DEFAULT_FOREST
) -> DataFrame:
    """Deduplicate `docs` to exactly one row per `find_near_duplicates` cluster, preserving all columns."""
    return filter_kept_documents(
        docs, _cluster_near_duplicates(docs, forest).filter("n_links > 0")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents similar to it."""
    return find_near_duplicates(read_corpus_table(spark, data_dir))
