import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from hazeline.llm.ngram_scoring import document_scores, fit_weight, score_documents
from tests.comparing import assert_same_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents


def tokens(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), "end"]


class ReferenceTrigramModel:
    """Dictionary-based reference implementation of an interpolated trigram model."""

    def __init__(self, texts: list, types: int) -> None:
        self.ngrams = Counter(
            trigram[-n:]
            for text in texts
            for trigram in self.trigrams(text)
            for n in (1, 2, 3)
        )
        self.contexts = Counter(ngram[:-1] for ngram in self.ngrams.elements())
        self.types = types

    @staticmethod
    def trigrams(text: str | None) -> list[tuple]:
        padded = ["start", "start", *tokens(text)]
        return list(zip(padded, padded[1:], padded[2:]))

    def estimate(self, ngram: tuple) -> tuple[float, int]:
        return (
            self.ngrams[ngram] / max(self.contexts[ngram[:-1]], 1),
            self.contexts[ngram[:-1]].bit_length(),
        )

    def probability(self, ngram: tuple, weights: dict) -> float:
        if not ngram:
            return 1 / (self.types + 1)
        estimate, bucket = self.estimate(ngram)
        weight = weights.get((len(ngram), bucket), 0)
        return weight * estimate + (1 - weight) * self.probability(ngram[1:], weights)

    def fit(self, validation_texts: list) -> dict:
        weights = {}
        for n in (1, 2, 3):
            ratios, weight = defaultdict(list), 0.5
            for ngram in (
                trigram[-n:]
                for text in validation_texts
                for trigram in self.trigrams(text)
            ):
                estimate, bucket = self.estimate(ngram)
                ratios[bucket].append(estimate / self.probability(ngram[1:], weights))
            for bucket in range(1, 64):
                weight = (
                    fit_weight(*np.unique(ratios[bucket], return_counts=True))
                    if ratios[bucket]
                    else weight
                )
                weights[n, bucket] = weight
        return weights


def test_expectation_maximisation_matches_grid_search():
    ratios = np.array([0, 0.5, 40])
    counts = np.array([700, 100, 200])
    grid = np.linspace(0.001, 0.999, 9981)
    log_likelihoods = [
        counts @ np.log(weight * ratios + 1 - weight) + np.log(weight * (1 - weight))
        for weight in grid
    ]
    assert fit_weight(ratios, counts) == pytest.approx(
        grid[np.argmax(log_likelihoods)], abs=1e-4
    )


def test_scores_match_normalised_reference_model(spark):
    rng = random.Random(0)
    random_walks = [
        np.cumsum(rng.choices([1, 1, 1, 2, 7], k=rng.randrange(60))) % 40
        for _ in range(200)
    ]
    texts = [
        " ".join(f"W{step}" for step in walk) + f" rare{n % 90}"
        for n, walk in enumerate(random_walks)
    ] + EDGE_CASE_TEXTS * 2
    train_texts, validation_texts = (
        [text for n, text in enumerate(texts) if n % 5 in folds]
        for folds in ((2, 3, 4), (1,))
    )
    vocabulary = {
        token for text in train_texts + validation_texts for token in tokens(text)
    }
    weights = ReferenceTrigramModel(train_texts, len(vocabulary)).fit(validation_texts)
    model = ReferenceTrigramModel(train_texts + validation_texts, len(vocabulary))
    for context in [("start", "start"), (b"w1", b"w2"), (b"unknown", b"w2")]:
        assert sum(
            model.probability((*context, token), weights)
            for token in [*vocabulary, b"?"]
        ) == pytest.approx(1)

    fold = col("doc_id") % 5
    scores = sorted(
        score_documents(
            documents(spark, texts), fold > 0, deleted=fold == 1, block_bytes=3000
        ).collect()
    )
    expected = [
        sum(
            math.log10(model.probability(trigram, weights))
            for trigram in model.trigrams(text)
        )
        for text in texts
    ]
    assert [row.score for row in scores] == pytest.approx(expected, rel=1e-3)


def test_sample_counts_are_exact_and_held_out_scores_beat_unigram_baseline(
    spark, data_dir, sample
):
    held_out = {
        doc["doc_id"]: zlib.crc32(b"%d" % doc["doc_id"]) % 5 == 1 for doc in sample
    }
    counts = Counter(
        token
        for doc in sample
        if not held_out[doc["doc_id"]]
        for token in tokens(doc["text"])
    )
    total, expected = counts.total(), []
    for doc in sample:
        token_counts = np.array([counts[token] for token in tokens(doc["text"])])
        base_score = float(
            np.log10((token_counts + 0.5) / (total + 0.5 * (len(counts) + 1))).sum()
        )
        expected.append(
            (
                doc["doc_id"],
                held_out[doc["doc_id"]],
                len(token_counts),
                int(np.count_nonzero(token_counts)),
                total,
                base_score,
            )
        )
    scores = document_scores(spark, data_dir).collect()
    assert_same_rows([row[:6] for row in scores], expected)
    assert np.mean([row.score > row.base_score for row in scores if row.held_out]) > 0.9


@pytest.mark.parametrize(
    "rows", [[], [(None, "a b"), (None, "a b")]], ids=["no rows", "no training"]
)
def test_handles_empty_training_set(spark, rows):
    scores_df = score_documents(documents(spark, rows), col("doc_id") > 0)
    assert_same_rows(scores_df, [(None, 3, 0, 0, 0.0, 0.0, 1.0)] * len(rows))
