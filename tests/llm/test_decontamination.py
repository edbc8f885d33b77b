import random
import re
import tracemalloc
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hazeline.llm import decontamination
from hazeline.llm.decontamination import (
    RetrievalConfig,
    contaminated_documents,
    drop_contaminated,
    find_contamination,
    weighted_lcs,
)
from hazeline.llm.passages import (
    FREQUENT_TERMS,
    PASSAGE_WORDS,
    NUM_TERMS,
    LatentSpace,
    Passages,
    TermWeights,
    to_bags_of_words,
)
from tests.builders import create_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_words

BENCHMARK_SCHEMA = "item_id bigint, text string, answer string"


def embed_in_random_text(words: list[str], seed: object) -> str:
    return " ".join(
        generate_words(seed, random.Random(str(seed)).randrange(150))
        + words
        + generate_words((seed, "after"), 40)
    )


def test_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, data_dir, sample
):
    def normalise(text):
        return f" {' '.join(re.findall(r'[^_\W]+', text.lower()))} "

    benchmark = pq.read_table(f"{data_dir}/benchmark.parquet").to_pylist()
    items = {item["item_id"]: normalise(item["text"]) for item in benchmark}
    texts = {doc["doc_id"]: normalise(doc["text"]) for doc in sample}
    expected = [
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items.items()
        if item in text
    ]
    assert len(expected) > 10
    assert_same_rows(
        contaminated_documents(spark, data_dir).select("doc_id", "item_id"), expected
    )


def test_weighted_lcs_matches_recursive_reference():
    rng = np.random.default_rng(0)
    queries = rng.integers(0, 5, (50, 7))
    windows = rng.integers(0, 5, (50, 11))
    weights = rng.random((50, 7))

    @cache
    def lcs(row, i, j):
        if i < 0 or j < 0:
            return 0
        match_score = lcs(row, i - 1, j - 1) + weights[row, i] * (
            queries[row, i] == windows[row, j]
        )
        return max(match_score, lcs(row, i - 1, j), lcs(row, i, j - 1))

    assert weighted_lcs(queries, weights, windows) == pytest.approx(
        [lcs(n, 6, 10) for n in range(50)]
    )


def test_randomised_svd_matches_exact_svd(spark):
    rng = np.random.default_rng(0)
    terms = (
        1
        + rng.integers(0, 20, (600, PASSAGE_WORDS))
        + 20 * rng.integers(0, 5, (600, 1))
    ).astype(np.int32)
    weights = TermWeights(
        np.append(0, rng.integers(8, 17, NUM_TERMS - 1)).astype(np.uint8),
        len(terms),
        1.0,
    )
    vectors = np.array(
        [np.bincount(row, minlength=101).clip(max=2) for row in terms]
    ) * weights.idf(np.arange(101))
    assert weights.norms(to_bags_of_words(terms)) == pytest.approx(
        np.linalg.norm(vectors, axis=1), rel=1e-5
    )

    passages_df = spark.createDataFrame(
        pa.table(
            {"terms": [row.tobytes() for row in terms], "weight": np.ones(len(terms))}
        )
    )
    expected = np.linalg.svd(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), compute_uv=False
    )
    assert LatentSpace(
        passages_df, weights, terms, rank=5
    ).singular_values == pytest.approx(expected[:5], rel=1e-3)


@pytest.mark.parametrize("frequent_terms", [1, 15, 21], ids=["none", "some", "all"])
def test_counts_each_row_once_regardless_of_frequent_terms(spark, frequent_terms):
    rng = np.random.default_rng(0)
    terms = rng.integers(0, 120, (600, PASSAGE_WORDS)).astype(np.int32)
    row_weights = rng.random(600)
    weights = TermWeights(
        np.append(0, rng.integers(8, 17, NUM_TERMS - 1)).astype(np.uint8),
        len(terms),
        1.0,
    )
    vectors = np.array(
        [np.bincount(row, minlength=120).clip(max=2) for row in terms]
    ) * weights.idf(np.arange(120))
    vectors *= (row_weights / np.linalg.norm(vectors, axis=1))[:, None]

    passages_df = spark.createDataFrame(
        pa.table({"terms": [row.tobytes() for row in terms], "weight": row_weights})
    )
    space = LatentSpace(
        passages_df, weights, np.arange(21), rank=20, frequent_terms=frequent_terms
    )
    assert space.singular_values == pytest.approx(
        np.linalg.svd(vectors[:, 1:21], compute_uv=False), rel=1e-5
    )


@pytest.mark.parametrize(
    "frequent_terms", [128, 129, 200], ids=["full tiles", "one term more", "all"]
)
def test_counts_each_term_pair_once_across_tiles(spark, frequent_terms):
    rng = np.random.default_rng(0)
    terms = rng.integers(0, 1500, (2000, PASSAGE_WORDS)).astype(np.int32)
    row_weights = rng.random(2000)
    weights = TermWeights(
        np.append(0, rng.integers(8, 17, NUM_TERMS - 1)).astype(np.uint8),
        len(terms),
        1.0,
    )
    vectors = np.array(
        [np.bincount(row, minlength=1500).clip(max=2) for row in terms]
    ) * weights.idf(np.arange(1500))
    vectors *= (row_weights / np.linalg.norm(vectors, axis=1))[:, None]

    passages_df = spark.createDataFrame(
        pa.table({"terms": [row.tobytes() for row in terms], "weight": row_weights})
    )
    space = LatentSpace(
        passages_df, weights, np.arange(200), rank=199, frequent_terms=frequent_terms
    )
    assert space.singular_values == pytest.approx(
        np.linalg.svd(vectors[:, 1:200], compute_uv=False), rel=1e-5
    )


def test_latent_space_fit_does_not_collect_gram_matrix_to_driver(spark):
    terms = (
        np.random.default_rng(0)
        .integers(1, FREQUENT_TERMS, (600, PASSAGE_WORDS))
        .astype(np.int32)
    )
    weights = TermWeights(
        np.append(0, np.full(NUM_TERMS - 1, 8)).astype(np.uint8), len(terms), 1.0
    )
    passages_df = spark.createDataFrame(
        pa.table(
            {"terms": [row.tobytes() for row in terms], "weight": np.ones(len(terms))}
        )
    )
    tracemalloc.start()
    try:
        LatentSpace(passages_df, weights, np.arange(FREQUENT_TERMS), rank=5)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 8 * FREQUENT_TERMS**2 // 2


def test_cosine_scores_match_exact_svd_over_all_passages_of_large_corpus(
    spark, monkeypatch
):
    spaces = []

    def latent_space_spy(*args):
        spaces.append(LatentSpace(*args))
        return spaces[-1]

    monkeypatch.setattr(decontamination, "LatentSpace", latent_space_spy)
    item = [f"w{n}" for n in range(1, 17)]
    texts = [" ".join(item[:6] + item[8:])] + [
        " ".join(generate_words(n, 16_000)) for n in range(100)
    ]
    docs_df = documents(spark, texts)
    benchmark_df = create_df(spark, BENCHMARK_SCHEMA, [(0, " ".join(item))])
    matches_df = find_contamination(
        docs_df, benchmark_df, RetrievalConfig(rank=3)
    ).filter("doc_id = 0")

    weights = TermWeights.of(docs_df.select("text"))
    terms = to_bags_of_words(Passages.of(pa.array([" ".join(item), *texts])).terms())
    vectors = np.column_stack(
        [
            (terms == term).sum(axis=1) * weights.idf(term)
            for term in np.unique(terms[0])
        ]
    )
    vectors /= weights.norms(terms)[:, None]
    matrix = np.vstack([vectors[:1], vectors[1:] / np.sqrt(len(vectors) - 1)])
    exact_svd = np.linalg.svd(matrix, full_matrices=False)
    assert spaces[0].singular_values == pytest.approx(exact_svd.S[:3], rel=1e-5)
    item_vec, doc_vec = vectors[:2] @ exact_svd.Vh[:3].T
    assert [row.cosine for row in matches_df.collect()] == pytest.approx(
        [doc_vec @ item_vec / (item_vec @ item_vec)], abs=6e-5
    )


def test_retrieval_has_high_recall_against_exhaustive_search(spark):
    rng = random.Random(0)
    items = [generate_words(("item", n), 14 + n % 50) for n in range(400)]
    paraphrases = [
        [
            word if rng.random() < 0.8 else "changed"
            for word in items[n]
            if rng.random() < 0.95
        ]
        for n in range(100)
    ]
    docs_df = documents(
        spark,
        [
            embed_in_random_text(words, n)
            for n, words in enumerate(paraphrases + [[]] * 20)
        ],
    )
    benchmark_df = create_df(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items)))
    retrieved, exhaustive = (
        set(
            collect_rows(
                find_contamination(docs_df, benchmark_df, config).select(
                    "doc_id", "item_id"
                )
            )
        )
        for config in (RetrievalConfig(), RetrievalConfig(rank=2, min_cosine=-np.inf))
    )
    assert len(exhaustive) > 85 and all(
        doc_id == item_id < 100 for doc_id, item_id in exhaustive
    )
    assert retrieved <= exhaustive and len(retrieved) >= 0.97 * len(exhaustive)


def test_flags_low_overlap_paraphrase_only_when_answer_is_present(spark):
    item = [f"term{n}" for n in range(20)]
    paraphrase = [word if n % 2 else "other" for n, word in enumerate(item)]
    texts = [
        f"{embed_in_random_text(paraphrase, 0)} Forty-Two!",
        embed_in_random_text(paraphrase, 1),
        embed_in_random_text(["forty", "two"], 2),
    ]
    docs_df = documents(
        spark, texts + [embed_in_random_text(item[::-1], n) for n in range(3, 9)]
    )
    matches_df = find_contamination(
        docs_df, create_df(spark, BENCHMARK_SCHEMA, [(7, " ".join(item), "forty two")])
    )
    assert_same_rows(
        matches_df.select("doc_id", "item_id", "answer_found"), [(0, 7, True)]
    )


def test_handles_edge_cases_in_both_inputs_with_sharded_benchmark(spark):
    short_item = generate_words("short", 14)
    long_item = generate_words("long", 200)
    items = [(1, " ".join(short_item))] * 2 + [
        (None, " ".join(long_item)),
        (3, None),
        (4, ""),
        (5, "word"),
    ]
    contaminated_rows = [
        (20, f"{'word ' * 50_000}{'!! '.join(short_item).upper()}"),
        (None, " ".join(long_item[90:130])),
    ] * 2
    docs_df = documents(spark, [*EDGE_CASE_TEXTS, *contaminated_rows, (20, "clean")])
    benchmark_df = create_df(spark, BENCHMARK_SCHEMA, items)
    matches_df = find_contamination(
        docs_df, benchmark_df, RetrievalConfig(share_passages=7)
    )
    assert_same_rows(
        matches_df.select("doc_id", "item_id", "overlap"),
        [(20, 1, 1.0), (None, None, 1.0)],
    )
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df),
        documents(spark, [*EDGE_CASE_TEXTS, (20, "clean")]),
    )


@pytest.mark.parametrize(
    ("texts", "items"), [([], ["a b c d e f"]), (["a b c d e f"], [])]
)
def test_handles_empty_input(spark, texts, items):
    assert (
        find_contamination(
            documents(spark, texts),
            create_df(spark, BENCHMARK_SCHEMA, enumerate(items)),
        ).collect()
        == []
    )
