"""The forward-backward algorithm over all segmentations of words into subword pieces."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from hazeline.llm.arrays import from_binary, find_run_offsets, spans

# End-of-word sentinel. This byte never occurs in valid UTF-8.
END = 0xFF


class PieceTrie:
    """A byte trie of vocabulary pieces. Node 0 is the root; `steps[i] = 256 * parent + byte` leads to node i + 1."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        prefixes = sorted(
            {piece[:length] for piece in pieces for length in range(len(piece) + 1)}
        )
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        self.size = len(pieces)
        self.steps = pd.Index(
            [256 * node_ids[prefix[:-1]] + prefix[-1] for prefix in prefixes[1:]]
        )
        self.piece_at = np.full(len(prefixes), -1, np.int32)
        self.piece_at[[node_ids[piece] for piece in pieces]] = np.arange(len(pieces))


class Lattice:
    """A segmentation lattice for a batch of words, where each piece match is an edge between two byte positions.

    Edges are grouped by their start and end offsets within the word. A group has at most one edge per word, so one
    vectorised operation advances all words. Groups are in topological order: each depends only on earlier ones.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array) -> None:
        data, offsets = from_binary(words)
        data = np.insert(data, offsets[1:], END)
        self.lengths = np.diff(offsets)
        self.firsts = offsets[:-1] + np.arange(len(words))
        self.lasts = self.firsts + self.lengths
        self.positions = len(data)
        pos_in_word = spans(0, self.lengths + 1).astype(np.uint16)
        starts = np.argsort(pos_in_word, kind="stable")
        nodes = np.zeros(len(data), np.int64)
        width = 0
        groups = {}
        while len(starts):
            next_bytes = data[starts + width]
            nodes = trie.steps.get_indexer(256 * nodes + next_bytes) + 1
            is_active = (nodes > 0) & (next_bytes != END)
            starts = starts[is_active]
            nodes = nodes[is_active]
            width = width + 1
            pieces = trie.piece_at[nodes]
            matches = starts[pieces >= 0]
            pieces = pieces[pieces >= 0]
            for start, end in pairwise(find_run_offsets(pos_in_word[matches])):
                groups[int(pos_in_word[matches[start]]), width] = (
                    matches[start:end],
                    width,
                    pieces[start:end],
                )
        self.groups = [groups[key] for key in sorted(groups)]

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalised over all its segmentations."""
        return self._forward(log_probs)[self.lasts]

    def expected_counts(self, log_probs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, using `weights` as word frequencies."""
        forward = self._forward(log_probs)
        backward = np.full(self.positions, -np.inf, log_probs.dtype)
        backward[self.lasts] = np.log(weights) - forward[self.lasts]
        counts = np.zeros(len(log_probs))
        for starts, width, pieces in reversed(self.groups):
            suffix_scores = log_probs[pieces] + backward[starts + width]
            backward[starts] = np.logaddexp(backward[starts], suffix_scores)
            np.add.at(
                counts,
                pieces,
                np.exp(forward[starts] + suffix_scores, dtype=np.float64),
            )
        return counts

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        forward = np.full(self.positions, -np.inf, log_probs.dtype)
        forward[self.firsts] = 0
        for starts, width, pieces in self.groups:
            ends = starts + width
            forward[ends] = np.logaddexp(
                forward[ends], forward[starts] + log_probs[pieces]
            )
        return forward
