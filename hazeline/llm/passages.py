"""TF-IDF vectors and latent semantic analysis (LSA) for overlapping text passages."""

import math
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hazeline.llm.arrays import from_binary, find_run_offsets, spans, iter_text_blocks
from hazeline.llm.stages import (
    SLICE_VALUES,
    releasing_memory,
    scratch_tables,
    sum_partition_arrays,
    sum_over_partitions,
    with_memory_release,
)
from hazeline.llm.words import extract_alphanumeric_words

PASSAGE_WORDS = 32
STRIDE = PASSAGE_WORDS // 2
# Number of feature hashing buckets. Term 0 is reserved for padding the passages of short texts.
NUM_TERMS = 1 << 20
# Cap term frequencies so that a word repeated around leaked text cannot mask the leak.
MAX_TERM_FREQUENCY = 2
BLOCK_BYTES = 1 << 20
# Passages per projection batch, sized to fit in the CPU cache.
PROJECTION_BATCH_SIZE = 256
OVERSAMPLING = 16
# Each task holds pairwise sums for this many terms (30 MiB in total). The value does not affect the result.
FREQUENT_TERMS = 2800
# Side length of the square tiles that store those sums, chosen so that each shuffled slice is one tile.
TILE_TERMS = math.isqrt(SLICE_VALUES)
# Target passages per SVD task. It is large because every task shuffles a full matrix.
PASSAGES_PER_TASK = 1 << 21


class Passages(NamedTuple):
    """Sliding-window passages over a batch of texts.

    `words` and `offsets` form a ragged array of word hashes. `text` and `starts` hold each passage's text index and
    first word offset. A passage starts every `STRIDE` words, and the last one is aligned to the end of its text.
    A text without words has no passages.
    """

    words: np.ndarray
    offsets: np.ndarray
    text: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Passages":
        words = extract_alphanumeric_words(texts)
        lengths = np.diff(words.offsets)
        last_starts = np.maximum(lengths - PASSAGE_WORDS, 0)
        counts = -(-last_starts // STRIDE) + (lengths > 0)
        text_idx = np.repeat(np.arange(len(lengths)), counts)
        starts = words.offsets[text_idx] + np.minimum(
            STRIDE * spans(0, counts), last_starts[text_idx]
        )
        return cls(words.hashes(), words.offsets, text_idx, starts)

    def windows(
        self,
        values: np.ndarray,
        indices: np.ndarray | slice = slice(None),
        margin: int = 0,
    ) -> np.ndarray:
        """Return one row of per-word `values` for each selected passage.

        Each window is extended by `margin` words on both sides and zero-padded outside its text.
        """
        steps = np.arange(-margin, PASSAGE_WORDS + margin)
        starts = self.starts[indices]
        text_idx = self.text[indices]
        padded = np.pad(values, (margin, len(steps)))
        rows = np.lib.stride_tricks.sliding_window_view(padded, len(steps))[starts]
        lower = self.offsets[text_idx] - starts
        upper = self.offsets[text_idx + 1] - starts
        clipped = np.flatnonzero((lower > steps[0]) | (upper <= steps[-1]))
        rows[clipped] *= (steps >= lower[clipped, None]) & (
            steps < upper[clipped, None]
        )
        return rows

    def terms(self) -> np.ndarray:
        """Return the term ids of each passage in word order."""
        return self.windows(np.maximum(self.words.astype(np.int32) & NUM_TERMS - 1, 1))


def to_bags_of_words(terms: np.ndarray, most: int = MAX_TERM_FREQUENCY) -> np.ndarray:
    """Sort each row's terms and cap their frequencies at `most`, replacing extra occurrences with 0."""
    terms = np.sort(terms)
    terms[:, most:] *= terms[:, most:] != terms[:, :-most]
    return terms


def _count_passage_frequencies(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """Count the passages containing each term. Index 0 (the padding term) holds the total passage count."""
    counts = np.zeros(NUM_TERMS, np.int32)
    num_passages = 0
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        terms = to_bags_of_words(Passages.of(block["text"]).terms(), most=1)
        np.add.at(counts, terms.ravel(), np.int32(1))
        num_passages += len(terms)
    counts[0] = num_passages
    return counts


class TermWeights(NamedTuple):
    """Inverse document frequencies over all `passages` of a corpus, and the typical TF-IDF vector norm.

    The table is serialised with every task, so `eighths` quantises each IDF to one byte, in units of 1/8.
    """

    eighths: np.ndarray
    passages: int
    typical_norm: float

    @classmethod
    @releasing_memory
    def of(cls, texts: DataFrame) -> "TermWeights":
        counts = np.rint(
            sum_over_partitions(texts, _count_passage_frequencies, [NUM_TERMS])
        )
        num_passages = max(int(counts[0]), 1)
        idf = np.log1p(num_passages / np.maximum(counts, 1))
        idf[0] = 0
        return cls(
            np.rint(8 * idf).astype(np.uint8),
            num_passages,
            float(np.sqrt(counts @ idf**2 / num_passages)),
        )

    def idf(self, terms: np.ndarray) -> np.ndarray:
        """Return the IDF of each term, or 0 for padding."""
        return self.eighths[terms] * np.float32(0.125)

    def norms(self, bags: np.ndarray) -> np.ndarray:
        """Return each passage's L2 norm. A term's second occurrence raises its squared frequency from 1 to 4."""
        squared_idf = np.square(self.idf(bags))
        repeats = squared_idf[:, 1:] * (bags[:, 1:] == bags[:, :-1])
        return np.sqrt(squared_idf.sum(axis=1) + 2 * repeats.sum(axis=1))


def _sum_rows(basis: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Sum the `basis` rows indexed by each row of `columns`. Row 0 of `basis` is zero and is mostly skipped."""
    columns, nnz = np.sort(columns)[:, ::-1], np.count_nonzero(columns, axis=1)
    row_order = np.argsort(nnz, kind="stable")
    sums = np.empty((len(columns), basis.shape[1]), basis.dtype)
    for batch_start in range(0, len(columns), PROJECTION_BATCH_SIZE):
        rows = row_order[batch_start : batch_start + PROJECTION_BATCH_SIZE]
        total = np.zeros((len(rows), basis.shape[1]), basis.dtype)
        for indices in columns[rows, : nnz[rows[-1]]].T:
            total += basis.take(indices, axis=0)
        sums[rows] = total
    return sums


def passage_matrix(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode a binary column into a matrix with one passage per row."""
    return from_binary(column, dtype)[0].reshape(-1, PASSAGE_WORDS)


class LatentSpace:
    """The top right singular vectors of a distributed matrix A, computed by randomised SVD (Halko et al., 2011).

    A has one row per passage: its `weight` times the L2-normalised TF-IDF vector of its `terms`, restricted to
    `vocabulary`. Each pass multiplies a tall, skinny sketch by the Gram matrix A'A. Rows that contain only the
    vocabulary's `frequent_terms` most frequent terms are pre-aggregated once into a tiled square matrix. The other
    rows are checkpointed separately. Tasks read both tables on each pass, so only sketches are collected to the driver.
    """

    def __init__(
        self,
        passages: DataFrame,
        weights: TermWeights,
        vocabulary: np.ndarray,
        rank: int,
        power_iterations: int = 1,
        frequent_terms: int = FREQUENT_TERMS,
    ) -> None:
        vocabulary = np.union1d(vocabulary, [0])
        self._weights = weights
        self._vocabulary = vocabulary
        self._idf = weights.idf(vocabulary)[:, None]
        idf_order = np.argsort(self._idf[:, 0], kind="stable")
        self._rarity = np.argsort(idf_order)
        self._frequent = idf_order[:frequent_terms]
        bands = np.split(
            self._frequent, range(TILE_TERMS, len(self._frequent), TILE_TERMS)
        )
        self._tile_terms = [
            (rows, columns)
            for band, rows in enumerate(bands)
            for columns in bands[: band + 1]
        ]

        num_tasks = max(
            passages.sparkSession.sparkContext.defaultParallelism,
            weights.passages // PASSAGES_PER_TASK,
        )
        passages = passages.coalesce(num_tasks)

        sketch = np.random.default_rng(0).standard_normal(
            (len(vocabulary), min(rank + OVERSAMPLING, len(vocabulary)))
        )
        with scratch_tables() as checkpoint:
            tiles = checkpoint(
                sum_partition_arrays(passages, self._frequent_pairs), "term-pairs"
            )
            rare_passages = checkpoint(
                passages.mapInArrow(
                    with_memory_release(self._with_rare_terms), passages.schema
                ),
                "rare-passages",
            )
            gram_inputs = rare_passages.unionByName(
                tiles, allowMissingColumns=True
            ).coalesce(num_tasks)

            def multiply_by_gram(sketch: np.ndarray) -> np.ndarray:
                multiply = partial(
                    self._times_gram, weighted=(self._idf * sketch).astype(np.float32)
                )
                return self._idf * sum_over_partitions(
                    gram_inputs, multiply, sketch.shape
                )

            for _ in range(power_iterations + 1):
                sketch = np.linalg.qr(multiply_by_gram(sketch)).Q
            eigenvalues, eigenvectors = np.linalg.eigh(
                sketch.T @ multiply_by_gram(sketch)
            )
        self.singular_values = np.sqrt(np.maximum(eigenvalues[::-1][:rank], 0))
        self._basis = (self._idf * (sketch @ eigenvectors[:, ::-1][:, :rank])).astype(
            np.float32
        )

    @cached_property
    def _column_of(self) -> np.ndarray:
        """Lookup from term id to vocabulary index (0 if absent). It is large, so each task builds it locally."""
        columns = np.zeros(NUM_TERMS, np.int32)
        columns[self._vocabulary] = np.arange(len(self._vocabulary))
        return columns

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_column_of"
        }

    def _rows(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's column indices and squared row scale factor."""
        terms = to_bags_of_words(passage_matrix(batch["terms"], np.int32))
        return self._column_of[terms], np.square(
            batch["weight"].to_numpy() / self._weights.norms(terms)
        )

    def _frequent_pairs(self, batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        """Accumulate the tiled lower triangle of A'A over rows with no rare terms.

        The diagonal is halved, and IDF weighting is not yet applied.
        """
        num_frequent = len(self._frequent)
        sums = np.zeros(len(self._tile_terms) * SLICE_VALUES)
        band, band_offset = np.divmod(np.arange(len(self._vocabulary)), TILE_TERMS)
        row_starts = band * (band + 1) // 2 * SLICE_VALUES + band_offset * TILE_TERMS
        column_offsets = band * SLICE_VALUES + band_offset
        for columns, squared_scales in map(self._rows, batches):
            term_ranks = np.sort(self._rarity[columns])
            nnz = np.count_nonzero(term_ranks, axis=1) * (
                term_ranks[:, -1] < num_frequent
            )
            # Put the densest rows and rarest terms first, so the rows with a term at each position form a prefix.
            row_order = np.argsort(-nnz)
            indices = np.ascontiguousarray(term_ranks[row_order, ::-1].T)
            squared_scales = squared_scales[row_order]
            starts = row_starts[indices]
            indices = column_offsets[indices]
            for pos in range(nnz.max(initial=0)):
                rows = slice(np.count_nonzero(nnz > pos))
                np.add.at(
                    sums,
                    starts[pos, rows] + indices[pos, rows],
                    squared_scales[rows] / 2,
                )
                for prev_starts in starts[:pos, rows]:
                    np.add.at(
                        sums, prev_starts + indices[pos, rows], squared_scales[rows]
                    )
        return sums

    def _with_rare_terms(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        is_rare = (self._rarity >= len(self._frequent))[self._column_of]
        for batch in batches:
            yield batch.filter(
                is_rare[passage_matrix(batch["terms"], np.int32)].any(axis=1)
            )

    def _times_gram(
        self, batches: Iterator[pa.RecordBatch], weighted: np.ndarray
    ) -> np.ndarray:
        product = np.zeros(weighted.shape)
        for batch in batches:
            self._add_tiles(
                product, batch.select(["slice", "total"]).drop_null(), weighted
            )
            self._add_passages(
                product, batch.select(["terms", "weight"]).drop_null(), weighted
            )
        return product

    def _add_tiles(
        self, product: np.ndarray, batch: pa.RecordBatch, weighted: np.ndarray
    ) -> None:
        tiles = batch["total"].flatten().to_numpy().reshape(-1, TILE_TERMS, TILE_TERMS)
        for tile_idx, padded in zip(batch["slice"].to_pylist(), tiles):
            rows, columns = self._tile_terms[tile_idx]
            tile = padded[: len(rows), : len(columns)]
            product[rows] += tile @ weighted[columns]
            product[columns] += tile.T @ weighted[rows]

    def _add_passages(
        self, product: np.ndarray, batch: pa.RecordBatch, weighted: np.ndarray
    ) -> None:
        columns, squared_scales = self._rows(batch)
        projections = _sum_rows(weighted, columns)
        rows = np.nonzero(columns)[0]
        targets = columns[columns > 0]
        target_order = np.argsort(targets)
        rows = rows[target_order]
        targets = targets[target_order]
        for start, end in pairwise(find_run_offsets(targets).tolist()):
            for batch_start in range(start, end, PROJECTION_BATCH_SIZE):
                batch_rows = rows[
                    batch_start : min(batch_start + PROJECTION_BATCH_SIZE, end)
                ]
                product[targets[start]] += squared_scales[
                    batch_rows
                ] @ projections.take(batch_rows, axis=0)

    def project(self, terms: np.ndarray) -> np.ndarray:
        """Project the passages' L2-normalised TF-IDF vectors into the latent space."""
        terms = to_bags_of_words(terms)
        projections = _sum_rows(self._basis, self._column_of[terms])
        projections /= self._weights.norms(terms)[:, None]
        return projections
