"""Language identification with segmentation-marginalised unigram models.

Each language has its own probability distribution over the subword pieces of a shared public vocabulary. The likelihood
of a text is the product of its piece probabilities, summed over all segmentations. Pieces never cross a space, so the
sum factorises over words and the forward algorithm runs once per distinct word rather than once per occurrence.

Text is lowercased and non-letters are ignored. Words longer than `WORD_BYTES` bytes are split into multiple words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from hazeline.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    iter_row_slices,
    spans,
    iter_text_blocks,
    to_binary,
)
from hazeline.llm.corpus import (
    doc_id,
    is_in_fold,
    limit_arrow_batches,
    read_corpus_table,
    select_texts,
    sanitise_text,
)
from hazeline.llm.segmentations import Lattice, PieceTrie
from hazeline.llm.stages import scratch_tables, sum_over_partitions, with_memory_release
from hazeline.llm.vocabularies import read_ranked_pieces, vocabulary_path
from hazeline.llm.words import SPACE, extract_letter_words

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
UNDETERMINED = "und"
WORD_BYTES = 128
BLOCK_BYTES = 12 << 20
LATTICE_WORDS = 1 << 15
# Fraction of each language's probability mass that is distributed uniformly, so no piece has zero probability.
SMOOTHING = 1e-3
# Every task holds the full model in memory, at about 0.15 MB per language.
MAX_LANGUAGES = 512


def _extract_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return each text's words as a ragged array, prefixing each with a space (the vocabulary's word-start marker)."""
    word_arrays, word_counts = [], []
    for start, end in iter_row_slices(
        lengths_to_offsets(pc.binary_length(texts).to_numpy())
    ):
        runs = extract_letter_words(texts[start:end])
        chunk_counts = -(-runs.lengths // WORD_BYTES)
        lengths = np.minimum(
            np.repeat(runs.lengths, chunk_counts) - WORD_BYTES * spans(0, chunk_counts),
            WORD_BYTES,
        )
        word_arrays.append(
            to_binary(runs.data[runs.data != SPACE], lengths_to_offsets(lengths))
        )
        word_counts.append(np.diff(lengths_to_offsets(chunk_counts)[runs.offsets]))
    words = pa.concat_arrays(word_arrays).dictionary_encode()
    prefixed = pc.binary_join_element_wise(b"", words.dictionary, b" ")
    return pa.DictionaryArray.from_arrays(words.indices, prefixed), lengths_to_offsets(
        np.concatenate(word_counts)
    )


def load_word_pieces(path: str) -> list[bytes]:
    """Return the single bytes and `.tiktoken` vocabulary pieces that can occur in a lowercase word."""
    valid_bytes = bytes(range(ord("a"), ord("z") + 1)) + bytes(range(128, 256))
    pieces = {
        piece
        for piece in read_ranked_pieces(path)
        if not piece.removeprefix(b" ").translate(None, valid_bytes)
    }
    return sorted(pieces - {b""} | {bytes([byte]) for byte in b" " + valid_bytes})


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with a log prior and a row of piece log probabilities for each language."""

    languages: list[str]
    log_priors: np.ndarray
    log_pieces: np.ndarray
    trie: PieceTrie

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return a log-likelihood matrix with one row per text and one column per language."""
        words, offsets = _extract_words(texts)
        scores = np.empty((len(self.languages), len(words.dictionary)), np.float32)
        for start in range(0, len(words.dictionary), LATTICE_WORDS):
            lattice = Lattice(self.trie, words.dictionary.slice(start, LATTICE_WORDS))
            scores[:, start : start + LATTICE_WORDS] = [
                lattice.log_likelihoods(row) for row in self.log_pieces
            ]
        text_indices = offsets_to_row_indices(offsets)
        word_indices = words.indices.to_numpy()
        return np.column_stack(
            [np.bincount(text_indices, row[word_indices], len(texts)) for row in scores]
        )

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            log_joint = (self.log_likelihoods(texts) + self.log_priors)[has_letters]
            labels[has_letters] = np.array(self.languages, object)[
                log_joint.argmax(axis=1)
            ]
            scores[has_letters] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang_pred", "score"]
        )

    def prediction(self) -> Column:
        """Return a struct column of `lang_pred` and `score`, predicted from the `text` column."""

        def predict_batch(texts: pa.Array) -> pa.Array:
            blocks = iter_text_blocks([pa.record_batch({"text": texts})], BLOCK_BYTES)
            return pa.concat_arrays([self._predict(block["text"]) for block in blocks])

        @arrow_udf("lang_pred string, score double")
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return with_memory_release(partial(map, predict_batch))(batches)

        return predict(sanitise_text())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        for language in pc.unique(block["lang"]):
            words, _ = _extract_words(
                block["text"].filter(pc.equal(block["lang"], language))
            )
            counts = np.bincount(words.indices.to_numpy())
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(counts)),
                    "word": words.dictionary,
                    "n": counts,
                }
            )


def _run_em_step(
    word_counts: DataFrame,
    languages: list[str],
    trie: PieceTrie,
    log_pieces: np.ndarray,
) -> np.ndarray:
    """Run one expectation-maximisation step over the word counts of all languages."""

    def compute_expected_counts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(log_pieces.shape)
        for batch in batches:
            for language in pc.unique(batch["lang"]):
                group = batch.filter(pc.equal(batch["lang"], language))
                idx = languages.index(language.as_py())
                counts[idx] += Lattice(trie, group["word"]).expected_counts(
                    log_pieces[idx], group["n"].to_numpy()
                )
        return counts

    counts = sum_over_partitions(word_counts, compute_expected_counts, log_pieces.shape)
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.log((1 - SMOOTHING) * probs + SMOOTHING / trie.size).astype(np.float32)


def train_language_model(
    docs: DataFrame, vocabulary: str | None = None, steps: int = 3
) -> LanguageModel:
    """Train on the full `text` of every document with a `lang` label, using `steps` expectation-maximisation steps.

    `vocabulary` is the path to a `.tiktoken` file. The texts are scanned once to count words per language, and each
    step runs on those counts. Duplicate rows are counted every time they occur.
    """
    labelled = select_texts(docs, col("lang").cast("string")).filter(
        col("lang") != UNDETERMINED
    )
    docs_per_language = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(docs_per_language) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    languages = list(docs_per_language)
    trie = PieceTrie(load_word_pieces(vocabulary or vocabulary_path(VOCABULARY)))
    partial_counts = labelled.mapInArrow(
        with_memory_release(_count_words), "lang string, word binary, n bigint"
    )
    totals = (
        partial_counts.groupBy("lang", "word")
        .agg(F.sum("n").alias("n"))
        .sortWithinPartitions("lang")
    )
    log_pieces = np.full((len(languages), trie.size), -np.log(trie.size), np.float32)
    with scratch_tables() as checkpoint:
        word_counts = checkpoint(totals, "words")
        for _ in range(steps if languages else 0):
            log_pieces = _run_em_step(word_counts, languages, trie, log_pieces)
    doc_counts = np.array(list(docs_per_language.values()), float)
    return LanguageModel(
        languages, np.log(doc_counts / doc_counts.sum()), log_pieces, trie
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, lang_pred and score (the predicted language's posterior probability) for each input row.

    Null texts and texts without letters get `und` with score 0, as do all texts if the model was trained without
    labelled documents. Ties are broken by language name.
    """
    limit_arrow_batches(docs.sparkSession)
    return docs.select(doc_id(), model.prediction().alias("prediction")).select(
        "doc_id", "prediction.*"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose language is identified with a score of at least `min_score`, preserving all columns.

    A model trained without labelled documents cannot score texts, so it only drops those without letters.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    limit_arrow_batches(docs.sparkSession)
    prediction = model.prediction()
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, excluding the quarter marked `held_out` from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = is_in_fold(2, 4)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
