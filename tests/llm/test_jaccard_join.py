import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from hazeline.llm import jaccard_join
from hazeline.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicates,
    near_duplicates,
)
from hazeline.llm.lsh_forest import LshForestConfig
from hazeline.llm.minhash import ShingleSets
from hazeline.operators.joins import BROADCAST_SETTING
from tests.comparing import assert_same_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_words


def brute_force_clusters(texts: list[str | None]) -> list[tuple]:
    shingle_sets = []
    inverted_index = defaultdict(list)
    for doc_id, text in enumerate(texts):
        words = (text or "").lower().encode().split()
        shingle_sets.append(
            {
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, bool(words)))
            }
        )
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(doc_id)
    neighbours, labels = [], list(range(len(texts)))
    for doc_id, shingles in enumerate(shingle_sets):
        overlaps = Counter(
            other_id
            for shingle in shingles
            for other_id in inverted_index[shingle]
            if other_id != doc_id
        )
        neighbours.append(
            [
                other_id
                for other_id, count in overlaps.items()
                if 5 * count >= 4 * len(shingles | shingle_sets[other_id])
            ]
        )
        merged_labels = {labels[member] for member in [doc_id, *neighbours[-1]]}
        labels = [
            min(merged_labels) if label in merged_labels else label for label in labels
        ]
    return [
        (doc_id, label, len(neighbours[doc_id]), doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def test_sample_documents_match_brute_force(spark, data_dir, sample):
    assert_same_rows(
        near_duplicates(spark, data_dir),
        brute_force_clusters([doc["text"] for doc in sample]),
    )


def test_minhash_collision_rate_matches_jaccard_similarity():
    word_lists = [generate_words(seed, 104) for seed in range(200)]
    full, truncated = (
        ShingleSets.of(pa.array(" ".join(words[:size]) for words in word_lists), 5)
        for size in (104, 84)
    )
    collisions = full.paths(32).view(np.uint8) == truncated.paths(32).view(np.uint8)
    assert collisions.mean() == pytest.approx(0.8, abs=0.01)
    assert collisions.reshape(-1, 8).all(axis=1).mean() == pytest.approx(
        0.8**8, abs=0.02
    )


def test_large_cluster_chains_and_edge_cases_match_brute_force(spark, configure):
    configure({BROADCAST_SETTING: -1, "spark.sql.autoBroadcastJoinThreshold": -1})
    rng = random.Random(0)
    original = generate_words("original", 120)
    chain_words = generate_words("scroll", 300)
    variants = [
        [f"edit{n}" if rng.random() < 0.012 else word for word in original]
        for n in range(500)
    ]
    chain = [chain_words[start : start + 100] for start in range(0, 200, 8)]
    at_and_below_threshold = [generate_words("edge", size) for size in (104, 84)] + [
        generate_words("below", size) for size in (104, 83)
    ]
    texts = (
        [" ".join(words) for words in variants + chain + at_and_below_threshold]
        + EDGE_CASE_TEXTS * 2
        + ["A", "a b"]
    )
    rng.shuffle(texts)
    assert_same_rows(
        find_near_duplicates(documents(spark, texts)), brute_force_clusters(texts)
    )


@pytest.mark.parametrize(("shorter", "depths"), [(103, [8]), (84, [8, 7])])
def test_reduces_prefix_depth_only_while_estimated_recall_is_too_low(
    spark, monkeypatch, shorter, depths
):
    original_estimated_recall = LshForestConfig.estimated_recall
    evaluated_depths = []

    def estimated_recall_spy(forest, verified, depth):
        evaluated_depths.append(depth)
        return original_estimated_recall(forest, verified, depth)

    monkeypatch.setattr(LshForestConfig, "estimated_recall", estimated_recall_spy)
    texts = [
        " ".join(generate_words(seed, size))
        for seed in range(1000)
        for size in (104, shorter)
    ]
    assert (
        find_near_duplicates(documents(spark, texts)).filter("n_links = 1").count()
        == 2000
    )
    assert evaluated_depths == depths


def test_texts_that_share_only_boilerplate_are_not_compared(spark, monkeypatch):
    original_verify = jaccard_join.verify
    candidate_counts = []

    def verify_spy(comparisons, candidates, forest):
        candidate_counts.append(candidates.count())
        return original_verify(comparisons, candidates, forest)

    monkeypatch.setattr(jaccard_join, "verify", verify_spy)
    monkeypatch.setattr(jaccard_join, "BLOCK_LOAD", 10_000)
    texts = [
        " ".join(generate_words("boilerplate", 100) + generate_words(n, 30))
        for n in range(300)
    ]
    texts += [f"{text} more" for text in texts[:5]]
    assert_same_rows(
        find_near_duplicates(documents(spark, texts)), brute_force_clusters(texts)
    )
    assert candidate_counts[0] < 60


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    text = " ".join(generate_words(1, 100))
    other_text = " ".join(generate_words(2, 100))
    docs_df = documents(
        spark,
        [
            (None, text),
            (4, f"{text} x"),
            (4, f"{text} x"),
            (9, f"{text} y"),
            (4, other_text),
            (6, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(4, f"{text} x"), (4, other_text), (6, None)],
    )


def test_handles_empty_input_and_rejects_unreachable_recall(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="cannot reach"):
        find_near_duplicates(
            documents(spark, []), LshForestConfig(threshold=0.1, trees=2)
        )
