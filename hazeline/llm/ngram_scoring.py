"""Text scoring with an n-gram language model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

    P_n(token | context) = w * count(context, token) / count(context) + (1 - w) * P_(n-1)(token | shorter context)

P_0 is uniform over the training vocabulary plus one unknown token. The weight w depends on n and on the bucket of the
context's count, and is 0 for unseen contexts. To fit the weights, some training documents are held out ("deleted")
from the counts, and their likelihood is maximised by expectation-maximisation, one order at a time. Texts are then
scored using the counts from all training documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from hazeline.llm.block_join import BLOCK_BYTES, BlockedCorpus
from hazeline.llm.corpus import is_in_fold, read_corpus_table
from hazeline.llm.ngram_counts import (
    DELETED,
    KEPT,
    UNSEEN,
    TokenCounts,
    count_ngrams,
    lookup_token_counts,
)
from hazeline.llm.stages import scratch_tables, store, sum_over_partitions

CONTEXT_BUCKETS = 64
# Held-out tokens are binned by the ratio of the higher- to the lower-order estimate, with 16 bins per power of two.
BINS_PER_OCTAVE = 16
RATIO_BINS = 128 * BINS_PER_OCTAVE

_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


def context_bucket(counts: np.ndarray) -> np.ndarray:
    """Map context counts to log2 buckets: 0 for unseen, 1 for a count of 1, 2 for 2-3, 3 for 4-7, and so on."""
    return np.frexp(counts)[1]


@dataclass(frozen=True)
class InterpolationModel:
    """Total and distinct training token counts, with interpolation weights per order and context bucket."""

    tokens: int
    types: int
    weights: tuple[np.ndarray, ...] = ()

    def estimate(
        self, events: pa.Table | pa.RecordBatch, n: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the order-n maximum-likelihood estimate and the context bucket for each event."""
        context_counts = (
            events[f"context{n}"].to_numpy()
            if n > 1
            else np.full(len(events), self.tokens)
        )
        return events[f"count{n}"].to_numpy() / np.maximum(
            context_counts, 1
        ), context_bucket(context_counts)

    def probabilities(self, events: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Return the probability of each event, interpolated across all orders with fitted weights."""
        probs = np.full(len(events), 1 / (self.types + 1))
        for n, weights in enumerate(self.weights, 1):
            estimate, bucket = self.estimate(events, n)
            probs += weights[bucket] * (estimate - probs)
        return probs


def _build_token_events(counts: TokenCounts, documents: int) -> pa.Table:
    """Return one row per token, with its n-gram counts and context counts."""
    orders = range(1, len(counts.ngrams) + 1)
    ngrams = {f"count{n}": counts.ngrams[n - 1] for n in orders}
    return pa.table(
        ngrams | {f"context{n}": counts.contexts(n, documents) for n in orders[1:]}
    )


def _bin_ratios(
    batches: Iterator[pa.RecordBatch], lower: InterpolationModel
) -> np.ndarray:
    """Count and sum the likelihood ratios of the next order to `lower`, per context bucket and ratio bin."""
    counts, sums = histogram = np.zeros((2, CONTEXT_BUCKETS * RATIO_BINS))
    for events in batches:
        estimate, bucket = lower.estimate(events, len(lower.weights) + 1)
        ratios = estimate / lower.probabilities(events)
        bins = np.floor(BINS_PER_OCTAVE * np.log2(ratios + 1e-300)) + RATIO_BINS // 2
        flat_indices = bucket * RATIO_BINS + np.clip(bins, 0, RATIO_BINS - 1).astype(
            np.int64
        )
        np.add.at(counts, flat_indices, 1.0)
        np.add.at(sums, flat_indices, ratios)
    return histogram


def fit_weight(
    ratios: np.ndarray, counts: np.ndarray, tolerance: float = 1e-7
) -> float:
    """Fit the higher-order weight by expectation-maximisation. One pseudocount per component keeps it below 1."""
    weight, prev_weight = 0.5, 0.0
    while abs(weight - prev_weight) > tolerance:
        responsibilities = weight * ratios / (weight * ratios + 1 - weight)
        weight, prev_weight = (counts @ responsibilities + 1) / (
            counts.sum() + 2
        ), weight
    return weight


def _fit_weights(
    events: DataFrame, model: InterpolationModel, order: int
) -> tuple[np.ndarray, ...]:
    for _ in range(order):
        histogram = sum_over_partitions(
            events, partial(_bin_ratios, lower=model), (2, CONTEXT_BUCKETS, RATIO_BINS)
        )
        weights = np.zeros(CONTEXT_BUCKETS)
        for bucket in range(1, CONTEXT_BUCKETS):
            counts, sums = histogram[:, bucket, histogram[0, bucket] > 0]
            # A bucket with no held-out tokens falls back to the previous bucket's weight.
            is_empty = len(counts) == 0 and bucket > 1
            weights[bucket] = (
                weights[bucket - 1] if is_empty else fit_weight(sums / counts, counts)
            )
        model = replace(model, weights=(*model.weights, weights))
    return model.weights


def _score_block(
    block: pa.RecordBatch, replies: pa.Table, model: InterpolationModel, documents: int
) -> Iterator[pa.RecordBatch]:
    counts = lookup_token_counts(block, replies, len(model.weights), "counts")
    unigram_counts = counts.ngrams[0]
    per_token = {
        "n_known": np.minimum(unigram_counts, 1),
        "base_score": np.log10(
            (unigram_counts + 0.5) / (model.tokens + 0.5 * (model.types + 1))
        ),
        "score": np.log10(model.probabilities(_build_token_events(counts, documents))),
    }
    sums = {
        name: np.add.reduceat(values, counts.offsets[:-1])
        for name, values in per_token.items()
    }
    yield pa.record_batch(
        {"doc_id": block["doc_id"], "n_tokens": np.diff(counts.offsets), **sums}
    )


def score_documents(
    docs: DataFrame,
    trains: Column,
    order: int = 3,
    deleted: Column | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the documents where `trains` is true, then score every document.

    Returns one row per input row: doc_id, n_tokens, n_known (tokens seen in training), train_tokens, base_score (log10
    probability under a unigram model with add-0.5 smoothing), score (log10 probability under the interpolated model)
    and perplexity.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Null or empty texts contain
    only the end token. Weights are fitted on the training documents where `deleted` is true (by default, one id in
    16), and are 0.5 if there are none. Duplicate rows are counted every time they occur. With no training documents,
    every token is unknown and all scores are 0.
    """
    deleted = pmod(xxhash64("doc_id"), lit(16)) == 0 if deleted is None else deleted
    corpus = BlockedCorpus(
        docs,
        when(trains & deleted, DELETED).when(trains, KEPT).otherwise(UNSEEN),
        block_bytes,
    )
    num_kept_docs, num_deleted_docs = (
        corpus.documents.get(split, 0) for split in (KEPT, DELETED)
    )
    replies = store(count_ngrams(corpus, order), "ngram-counts")
    tokens, types = (
        total or 0
        for total in replies.filter("n = 1")
        .agg(F.sum("tokens"), F.sum("types"))
        .first()
    )

    columns = [f"count{n}" for n in range(1, order + 1)] + [
        f"context{n}" for n in range(2, order + 1)
    ]
    deleted_events = corpus.join(
        replies.filter(col("part") == DELETED).select(
            "block", "n", "bucket", "kept_counts"
        ),
        lambda block, block_replies: _build_token_events(
            lookup_token_counts(block, block_replies, order, "kept_counts"),
            num_kept_docs,
        ).to_batches(1 << 16),
        ", ".join(f"{name} bigint" for name in columns),
        DELETED,
    )
    with scratch_tables() as checkpoint:
        events = checkpoint(deleted_events, "deleted-tokens")
        model = InterpolationModel(
            tokens,
            types,
            _fit_weights(
                events, InterpolationModel(tokens - events.count(), types), order
            ),
        )

    score_fn = partial(
        _score_block, model=model, documents=num_kept_docs + num_deleted_docs
    )
    return corpus.join(
        replies.select("block", "n", "bucket", "counts"), score_fn, _SCORE_SCHEMA
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "n_known",
        f"{tokens}L AS train_tokens",
        "base_score",
        "score",
        "pow(10, -score / n_tokens) AS perplexity",
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model, excluding the fifth marked `held_out` from training."""
    held_out = is_in_fold(1, 5)
    scores = score_documents(read_corpus_table(spark, data_dir), trains=~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
