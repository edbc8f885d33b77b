"""Detect verbatim or paraphrased benchmark items in training documents using latent semantic retrieval.

1. Split documents and items into overlapping passages, weighted by TF-IDF with frequencies from all documents.
2. Fit a latent space with a randomised SVD of all distinct item and document passages. The vocabulary is limited to
   benchmark terms, since no other term can make a passage similar to an item.
3. Project every document passage into that space and compare it with the item passages by cosine similarity.
4. Confirm a candidate if its longest common subsequence (LCS) with the item passage meets the overlap threshold. A
   lower threshold applies if the document also contains the item's answer.

Texts are only scanned; passage terms are shuffled once for deduplication. The benchmark is searched in shards of
bounded size, with one latent space and one corpus scan per shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, pmod, xxhash64

from hazeline.llm.arrays import iter_text_blocks, to_binary
from hazeline.llm.corpus import (
    ROW_KEY,
    join_on_row_key,
    read_corpus_table,
    row_key,
    select_texts,
    sanitise_text,
)
from hazeline.llm.passages import (
    BLOCK_BYTES,
    STRIDE,
    LatentSpace,
    Passages,
    TermWeights,
    to_bags_of_words,
    passage_matrix,
)
from hazeline.llm.stages import (
    releasing_memory,
    scratch_tables,
    store,
    with_memory_release,
)
from hazeline.llm.words import extract_alphanumeric_words

# Number of trailing words used as the answer when an item has no explicit one.
ANSWER_WORDS = 5
# Batch sizes for computing cosine similarities and for verifying candidates.
COSINES_TOGETHER = 1 << 19
CHECKED_TOGETHER = 1 << 10

_ITEM_PASSAGES = "item_id bigint, words binary, terms binary, answer binary"
_MATCHES = f"row_key {ROW_KEY}, item_id bigint, cosine float, overlap float, answer_found boolean"


@dataclass(frozen=True)
class RetrievalConfig:
    """Settings for candidate retrieval and verification.

    `overlap` is the fraction of an item passage's IDF weight covered by its weighted LCS with a document window, so
    common words alone cannot confirm a match. Items shorter than `min_words` are skipped as inconclusive.
    Each task holds the latent space for one shard of about `share_passages` item passages.
    """

    rank: int = 256
    min_cosine: float = 0.3
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.4
    min_words: int = 5
    share_passages: int = 4096


DEFAULT_RETRIEVAL = RetrievalConfig()


def weighted_lcs(
    queries: np.ndarray, weights: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    """Return, for each row, the maximum weight of a common subsequence of `queries` and `windows`."""
    windows = np.ascontiguousarray(windows.T)
    best = np.zeros((len(windows) + 1, windows.shape[1]), weights.dtype)
    for word, weight in zip(queries.T, weights.T):
        np.maximum.accumulate(
            np.maximum(best[1:], best[:-1] + weight * (windows == word)), out=best[1:]
        )
    return best[-1]


def _split_benchmark_items(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        passages, explicit = Passages.of(block["text"]), extract_alphanumeric_words(
            block["answer"]
        )
        tails = (
            words[-8 * ANSWER_WORDS :]
            for words in to_binary(passages.words, passages.offsets).to_pylist()
        )
        answers = [
            ans or tail
            for ans, tail in zip(
                to_binary(explicit.hashes(), explicit.offsets).to_pylist(), tails
            )
        ]
        row_offsets = np.arange(len(passages.text) + 1)
        columns = {
            "item_id": block["item_id"].take(passages.text),
            "words": to_binary(passages.windows(passages.words), row_offsets),
            "terms": to_binary(passages.terms(), row_offsets),
            "answer": pa.array(answers, pa.binary()).take(passages.text),
        }
        yield pa.record_batch(columns).filter(
            np.diff(passages.offsets)[passages.text] >= min_words
        )


class _BenchmarkIndex:
    """A latent semantic search index over one shard of benchmark passages."""

    @releasing_memory
    def __init__(
        self,
        items: DataFrame,
        corpus: DataFrame,
        weights: TermWeights,
        settings: RetrievalConfig,
    ) -> None:
        table = items.toArrow().sort_by([("words", "ascending")])
        self.settings, self.weights = settings, weights
        self.item_ids = table["item_id"].combine_chunks()
        self.answers = table["answer"].to_pylist()
        self.words = passage_matrix(table["words"], np.uint64)
        self.terms = passage_matrix(table["terms"], np.int32)

        # Give the corpus and the items equal total weight so that neither dominates the latent space.
        corpus_weight = math.sqrt(len(table) / weights.passages)
        combined = items.select("terms", lit(1.0).alias("weight")).union(
            corpus.select("terms", lit(corpus_weight))
        )
        self.space = LatentSpace(combined, weights, self.terms, settings.rank)

        # Divide by the squared norm retained by the projection so that an exact copy can reach cosine 1 at any rank.
        embeddings = self.space.project(self.terms)
        self.targets = (
            embeddings
            / np.maximum(np.square(embeddings).sum(axis=1, keepdims=True), 1e-6)
        ).T.copy()
        # Lower the threshold for short or low-IDF items, which are diluted by the other words in a matching passage.
        threshold_scale = np.minimum(
            weights.norms(to_bags_of_words(self.terms))
            / max(weights.typical_norm, 1e-6),
            1,
        )
        self.min_cosines = settings.min_cosine * threshold_scale

    def _candidates(
        self, passages: Passages
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (passage index, item passage index, cosine) for pairs that meet the cosine threshold."""
        embeddings = self.space.project(passages.terms())
        batch_size = max(COSINES_TOGETHER // len(self.words), 1)
        for offset in range(0, len(embeddings), batch_size):
            cosines = embeddings[offset : offset + batch_size] @ self.targets
            hits = np.flatnonzero(cosines >= self.min_cosines)
            for start in range(0, len(hits), CHECKED_TOGETHER):
                passage, item = np.divmod(
                    hits[start : start + CHECKED_TOGETHER], len(self.words)
                )
                yield offset + passage, item, cosines[passage, item]

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the confirmed matches in a partition of documents."""
        settings = self.settings
        for block in iter_text_blocks(batches, BLOCK_BYTES):
            passages = Passages.of(block["text"])
            hash_bytes = passages.words.tobytes()
            bounds = 8 * passages.offsets
            for passage, item, cosine in self._candidates(passages):
                weights = self.weights.idf(self.terms[item])
                windows = passages.windows(passages.words, passage, STRIDE)
                overlap = (
                    weighted_lcs(self.words[item], weights, windows)
                    / weights.cumsum(1)[:, -1]
                )
                mask = overlap >= min(
                    settings.min_overlap, settings.min_overlap_with_answer
                )
                doc, item, overlap = (
                    passages.text[passage[mask]],
                    item[mask],
                    overlap[mask],
                )
                answers = (self.answers[i] for i in item)
                has_answer = (
                    np.fromiter(
                        map(hash_bytes.find, answers, bounds[doc], bounds[doc + 1]),
                        np.int64,
                    )
                    >= 0
                )
                keys = {
                    "row_key": block["row_key"].take(doc),
                    "item_id": self.item_ids.take(item),
                }
                scores = {
                    "cosine": np.minimum(cosine[mask], 1),
                    "overlap": overlap,
                    "answer_found": has_answer,
                }
                yield pa.record_batch(keys | scores).filter(
                    has_answer | (overlap >= settings.min_overlap)
                )


def _extract_passage_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        terms = Passages.of(block["text"]).terms()
        yield pa.record_batch({"terms": to_binary(terms, np.arange(len(terms) + 1))})


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, settings: RetrievalConfig
) -> DataFrame:
    answer = (
        sanitise_text("answer")
        if "answer" in benchmark.columns
        else lit("").alias("answer")
    )
    sanitised = benchmark.select(col("item_id").cast("long"), sanitise_text(), answer)
    item_passages = sanitised.mapInArrow(
        partial(_split_benchmark_items, min_words=settings.min_words), _ITEM_PASSAGES
    )
    items = store(item_passages.distinct(), "item-passages")
    num_shards = math.ceil(items.count() / settings.share_passages)

    texts = select_texts(docs, row_key())
    weights = TermWeights.of(texts.select("text"))
    passages = texts.select("text").mapInArrow(
        with_memory_release(_extract_passage_terms), "terms binary"
    )

    matches = [docs.sparkSession.createDataFrame([], _MATCHES).limit(0)]
    with scratch_tables() as checkpoint:
        corpus = checkpoint(passages.distinct(), "corpus-passages")
        for shard_id in range(num_shards):
            shard = items.filter(
                pmod(xxhash64(*items.columns), lit(num_shards)) == shard_id
            )
            if not shard.isEmpty():
                index = _BenchmarkIndex(shard, corpus, weights, settings)
                matches.append(
                    store(
                        texts.mapInArrow(with_memory_release(index.search), _MATCHES),
                        "item-matches",
                    )
                )
    return reduce(DataFrame.union, matches)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: RetrievalConfig = DEFAULT_RETRIEVAL
) -> DataFrame:
    """Return one row per matching (document, item) pair: doc_id, item_id, cosine, overlap and answer_found.

    `benchmark` has item_id, text and optionally answer. Case, punctuation and whitespace are ignored. Each score is the
    maximum over the confirmed passage pairs. Null or empty text on either side never matches, null ids are reported
    as null, and rows with the same id and text are reported once.
    """
    pairs = _find_matches(docs, benchmark, settings).groupBy("row_key", "item_id")
    max_scores = [
        F.round(F.max(name).cast("double"), 4).alias(name)
        for name in ("cosine", "overlap")
    ]
    matches = pairs.agg(*max_scores, bool_or("answer_found").alias("answer_found"))
    return matches.select("row_key.doc_id", *matches.columns[1:])


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: RetrievalConfig = DEFAULT_RETRIEVAL
) -> DataFrame:
    """Drop the rows of `docs` flagged by `find_contamination`, preserving all columns."""
    contaminated = store(
        _find_matches(docs, benchmark, settings).select("row_key").distinct(),
        "contaminated",
    )
    return join_on_row_key(docs, contaminated, "left_anti")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain an item from the `benchmark` table, with their match scores."""
    return find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
