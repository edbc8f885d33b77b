"""Word shingling, MinHash signatures and exact set intersection sizes, computed one block of texts at a time."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hazeline.llm.arrays import (
    splitmix64_mix,
    lengths_to_offsets,
    offsets_to_row_indices,
    find_run_offsets,
    spans,
)
from hazeline.llm.words import split_on_whitespace

# Number of one-byte labels in a tree path. Together they fill a 64-bit integer.
TREE_DEPTH = 8
# Number of shingles per signature batch, chosen to fit in the CPU cache.
SIGNATURE_BATCH_SIZE = 1 << 16
COLUMN_BATCH_SIZE = 1 << 12


class ShingleSets(NamedTuple):
    """The sorted, distinct 64-bit shingle hashes of each text, stored as a ragged array."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Shingle lowercased texts, split on ASCII whitespace. A text with 1 to `width` words yields one shingle."""
        words = split_on_whitespace(pc.utf8_lower(texts))
        lengths = np.diff(words.offsets)
        padded_starts = words.offsets[:-1] + width * np.arange(len(lengths))
        padded = np.zeros(len(words.starts) + width * (len(lengths) + 1), np.uint64)
        padded[spans(padded_starts, lengths)] = words.hashes()
        windows = padded[:-width].copy()
        for step in range(1, width):
            windows *= 0x9E3779B97F4A7C15
            windows += padded[step : step - width]
        counts = np.maximum(lengths - width + 1, lengths > 0)
        hashes = splitmix64_mix(windows[spans(padded_starts, counts)])
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        return cls(hashes[is_first[:-1]], lengths_to_offsets(is_first)[offsets])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest per set. Identical sets have the same digest."""
        return [
            xxhash.xxh3_128_digest(self.hashes[start:end])
            for start, end in pairwise(self.offsets)
        ]

    def paths(self, num_trees: int) -> np.ndarray:
        """Return an int64 per set and tree, packing one-byte labels of independent MinHash values (0 if empty)."""
        multipliers = (
            splitmix64_mix(np.arange(1, num_trees * TREE_DEPTH + 1)).astype(np.uint32)
            | 1
        )
        minhashes = np.zeros((len(multipliers), len(self.sizes)), np.uint32)
        non_empty = np.flatnonzero(self.sizes)
        for start, end in pairwise(
            find_run_offsets(self.offsets[non_empty] // SIGNATURE_BATCH_SIZE)
        ):
            indices = non_empty[start:end]
            values = self.hashes[
                self.offsets[indices[0]] : self.offsets[indices[-1] + 1]
            ].astype(np.uint32)
            starts, permuted = self.offsets[indices] - self.offsets[
                indices[0]
            ], np.empty_like(values)
            minhashes[:, indices] = [
                np.minimum.reduceat(np.multiply(values, m, permuted), starts)
                for m in multipliers
            ]
        return np.ascontiguousarray(
            (splitmix64_mix(minhashes) >> 56).astype(np.uint8).T
        ).view(np.int64)


def count_shared_shingles(left: ShingleSets, right: ShingleSets) -> np.ndarray:
    """Compute the intersection size of every pair of left and right sets by multiplying incidence matrices."""
    codes, distinct = pd.factorize(np.concatenate([left.hashes, right.hashes]))
    sides = np.split(codes, [len(left.hashes)])
    left_counts, right_counts = (
        np.bincount(side, minlength=len(distinct)) for side in sides
    )
    # In a self-comparison, a shingle that occurs in only one set contributes only to the diagonal.
    is_shared = (
        left_counts > 1 if left is right else (left_counts > 0) & (right_counts > 0)
    )
    code_to_col = np.where(is_shared, np.cumsum(is_shared) - 1, -1)
    coords = [
        (offsets_to_row_indices(sets.offsets), code_to_col[side], len(sets.sizes))
        for sets, side in zip((left, right), sides)
    ]
    intersection_sizes = np.zeros((len(left.sizes), len(right.sizes)))
    num_cols = int(is_shared.sum())
    for start in range(0, num_cols, COLUMN_BATCH_SIZE):
        width = min(COLUMN_BATCH_SIZE, num_cols - start)
        matrices = []
        for rows, cols, height in coords:
            in_batch = (cols >= start) & (cols < start + width)
            matrices.append(np.zeros((height, width), np.float32))
            matrices[-1][rows[in_batch], cols[in_batch] - start] = 1
        intersection_sizes += matrices[0] @ matrices[1].T
    if left is right:
        np.fill_diagonal(intersection_sizes, left.sizes)
    return intersection_sizes
