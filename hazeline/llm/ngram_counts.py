"""Count how often each document's n-grams occur in the training documents.

Runs as a single `BlockedCorpus` join whose lookup table is built from the requests: each block sends its distinct
n-grams with their counts, and each bucket aggregates them and replies with the totals. No n-grams are pruned.

N-grams are shuffled as hashes. Unigrams use all 64 bits. Longer n-grams use the bucket id bits plus 48 more, which
keeps the hash collision rate below one in 10**7 lookups at any corpus size.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hazeline.llm.arrays import (
    from_binary,
    from_varints,
    splitmix64_mix,
    lengths_to_offsets,
    find_run_offsets,
    to_binary,
    to_varints,
)
from hazeline.llm.block_join import BlockedCorpus
from hazeline.llm.words import split_on_whitespace

# Corpus splits: training documents retained (KEPT) or held out (DELETED) while fitting weights, and all others.
KEPT, DELETED, UNSEEN = range(3)
START, END = np.uint64(1), np.uint64(2)

_REQUEST_SCHEMA = (
    "n int, bucket bigint, part int, heads binary, tails binary, counts binary"
)
_REPLY_SCHEMA = "block binary, n int, bucket bigint, part int, counts binary, kept_counts binary, types long, tokens long"


class TokenCounts(NamedTuple):
    """A ragged matrix in which `ngrams[n - 1]` holds the count of the n-gram ending at each token."""

    ngrams: np.ndarray
    offsets: np.ndarray

    def contexts(self, n: int, documents: int) -> np.ndarray:
        """Return the count of the (n - 1)-gram preceding each token. The start context occurs once per document."""
        context_counts = np.roll(self.ngrams[n - 2], 1)
        context_counts[self.offsets[:-1]] = documents
        return context_counts


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_on_whitespace(texts)
    return np.insert(words.hashes(), words.offsets[1:], END), words.offsets + np.arange(
        len(words.offsets)
    )


def _ngram_hashes(
    tokens: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[np.ndarray]:
    """For n from 1 to `order`, yield the hashes of the n-grams ending at each token, left-padded with start markers."""
    hashes = tokens
    yield hashes
    for _ in range(order - 1):
        hashes = np.roll(hashes, 1)
        hashes[offsets[:-1]] = START
        hashes = splitmix64_mix(splitmix64_mix(hashes) + tokens)
        yield hashes


def _key_bytes(n: int) -> int:
    return 8 if n == 1 else 6


def _build_ngram_requests(
    block: pa.RecordBatch, order: int, bits: int
) -> pa.RecordBatch:
    """Build a block's count requests, one per n-gram order and bucket.

    Keys are sorted, so their first bytes form long runs that compress well in a separate column.
    """
    split, requests = block["part"][0].as_py(), []
    for n, hashes in enumerate(_ngram_hashes(*_hash_tokens(block["text"]), order), 1):
        sorted_hashes = np.sort(hashes)
        run_offsets = find_run_offsets(sorted_hashes)
        buckets = (sorted_hashes[run_offsets[:-1]] >> 64 - bits).astype(np.int64)
        keys = (
            (sorted_hashes[run_offsets[:-1]] << bits)
            .astype(">u8")
            .view(np.uint8)
            .reshape(-1, 8)
        )
        bucket_offsets = find_run_offsets(buckets)
        columns = {
            "n": np.full(len(bucket_offsets) - 1, n, np.int32),
            "bucket": buckets[bucket_offsets[:-1]],
            "part": np.full(len(bucket_offsets) - 1, split, np.int32),
            "heads": to_binary(keys[:, 0], bucket_offsets),
            "tails": to_binary(keys[:, 1 : _key_bytes(n)], bucket_offsets),
            "counts": to_varints(
                np.diff(run_offsets) * (split != UNSEEN), bucket_offsets
            ),
        }
        requests.append(pa.record_batch(columns))
    return pa.concat_batches(requests)


def _count_bucket(requests: pa.Table) -> pa.Table:
    heads, offsets = from_binary(requests["heads"])
    width = _key_bytes(requests["n"][0].as_py())
    keys = np.zeros((len(heads), 8), np.uint8)
    keys[:, 0], keys[:, 1:width] = heads, from_binary(requests["tails"])[0].reshape(
        -1, width - 1
    )
    ngram_ids = pd.factorize(keys.view(np.uint64).ravel())[0]
    counts = from_varints(requests["counts"])[0]
    totals = np.bincount(ngram_ids, counts).astype(np.int64)
    deleted_sizes = np.diff(offsets) * (requests["part"].to_numpy() == DELETED)
    is_deleted = np.repeat(deleted_sizes > 0, np.diff(offsets))
    kept_counts = totals - np.bincount(
        ngram_ids[is_deleted], counts[is_deleted], len(totals)
    ).astype(np.int64)
    is_first_row = np.arange(len(requests)) == 0
    columns = {
        "counts": to_varints(totals[ngram_ids], offsets),
        "kept_counts": to_varints(
            kept_counts[ngram_ids[is_deleted]], lengths_to_offsets(deleted_sizes)
        ),
        "types": is_first_row * np.count_nonzero(totals),
        "tokens": is_first_row * totals.sum(),
    }
    return pa.table(
        {name: requests[name] for name in ("block", "n", "bucket", "part")} | columns
    )


def count_ngrams(corpus: BlockedCorpus, order: int) -> DataFrame:
    """Aggregate n-gram counts and return the replies for all blocks.

    Summing `types` and `tokens` per `n` gives the distinct and total number of training n-grams, respectively.
    """
    requests = corpus.requests(
        partial(_build_ngram_requests, order=order, bits=corpus.bucket_bits),
        _REQUEST_SCHEMA,
    )
    return requests.groupBy("n", "bucket").applyInArrow(_count_bucket, _REPLY_SCHEMA)


def lookup_token_counts(
    block: pa.RecordBatch, replies: pa.Table, order: int, column: str
) -> TokenCounts:
    """Map a block's replies back to its tokens. `column` is `counts` or, for a `DELETED` block, `kept_counts`."""
    tokens, offsets = _hash_tokens(block["text"])
    ngrams = np.empty((order, len(tokens)), np.int64)
    for n, hashes in enumerate(_ngram_hashes(tokens, offsets, order), 1):
        counts, _ = from_varints(
            replies.filter(pc.equal(replies["n"], n)).sort_by("bucket")[column]
        )
        sort_indices = np.argsort(hashes)
        ngrams[n - 1, sort_indices] = np.repeat(
            counts, np.diff(find_run_offsets(hashes[sort_indices]))
        )
    return TokenCounts(ngrams, offsets)
