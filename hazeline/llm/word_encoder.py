"""Word-by-word encoding that produces exactly the same ids as running `tokenizers` on the full texts.

A BPE tokenizer never merges across pre-tokenizer boundaries. A text can therefore be split at any guaranteed
boundary, and each distinct word needs to be encoded only once.
"""

import os
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hazeline.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    iter_row_slices,
    to_binary,
)

ID_TYPE = np.dtype("<u4")
WORDS_PER_STRING = 100
WORDS_PER_CALL = 10_000

_SPACES, _MARKS = b" \t\n\r", b'.,;:!?)"#$%&*'
_BYTE_KINDS = bytes(
    1 if byte in _SPACES else 2 if byte in _MARKS else 0 for byte in range(256)
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# Matches the second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MAY_BE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])

_PROBE_TEXT = 'It\'s 12,5  (or so)? Yes: "naïve" café.\n\n\tNext;\r\nline  end '


def _is_boundary(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where whitespace begins or punctuation follows a letter."""
    byte_kind = np.frombuffer(_BYTE_KINDS, np.uint8)[data[positions]]
    prev_byte = data[positions - 1]
    after_non_space = np.where(
        prev_byte < 128,
        prev_byte > 32,
        ~_MAY_BE_SPACE[data[np.maximum(positions - 2, 0)]],
    )
    return (byte_kind == 1) & after_non_space | (byte_kind == 2) & _IS_LETTER[prev_byte]


def pretokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts losslessly into a ragged array of dictionary-encoded words, preserving whitespace."""
    (text_bytes, text_offsets), words, counts = from_binary(texts), [], []
    for start, end in iter_row_slices(text_offsets):
        offsets = text_offsets[start : end + 1]
        data = text_bytes[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        candidates = np.flatnonzero(
            np.frombuffer(data.tobytes().translate(_BYTE_KINDS), np.uint8) > 0
        )
        is_split = np.zeros(len(data) + 1, bool)
        is_split[candidates[_is_boundary(data, candidates)]] = is_split[offsets] = True
        word_offsets = np.flatnonzero(is_split)
        words.append(to_binary(data, word_offsets))
        counts.append(np.diff(np.searchsorted(word_offsets, offsets)))
    return pa.concat_arrays(words).dictionary_encode(), lengths_to_offsets(
        np.concatenate(counts)
    )


def gather_token_ids(
    ids_by_word: pa.Array, indices: pa.Array, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand a ragged array of word indices into a ragged array of their token ids."""
    chunks, counts = [], []
    for start, end in iter_row_slices(text_offsets):
        offsets = text_offsets[start : end + 1]
        ids, word_offsets = from_binary(
            ids_by_word.take(indices[offsets[0] : offsets[-1]]), ID_TYPE
        )
        chunks.append(ids)
        counts.append(np.diff(word_offsets[offsets - offsets[0]]))
    return np.concatenate(chunks), lengths_to_offsets(np.concatenate(counts))


class WordEncoder:
    """A task-local tokenizer with a word cache, built from the contents of a tokenizer JSON file.

    If `specials_as_text` is set, special token strings are encoded as ordinary text. `encode_texts` caches token ids
    per word until the cache reaches `memory_bytes`, with no eviction. Raises ValueError for a tokenizer that merges
    across word boundaries.
    """

    def __init__(
        self,
        definition: str,
        specials_as_text: bool = False,
        memory_bytes: int = 48 << 20,
    ) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.post_processor = None
        self.tokenizer.encode_special_tokens = specials_as_text
        self._memory_bytes = memory_bytes
        self._known = pa.table(
            {"word": pa.array([], pa.binary()), "ids": pa.array([], pa.binary())}
        )
        probe = " ".join(
            [
                _PROBE_TEXT,
                *map(str, self.tokenizer.get_added_tokens_decoder().values()),
                _PROBE_TEXT,
            ]
        )
        words = [
            word.decode() for word in pretokenize(pa.array([probe]))[0].to_pylist()
        ]
        expected, *parts = (
            enc.ids
            for enc in self.tokenizer.encode_batch(
                [probe, *words], add_special_tokens=False
            )
        )
        if expected != [*chain.from_iterable(parts)]:
            raise ValueError(
                "This tokenizer does not encode words independently of each other"
            )

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Encode non-empty words and return their token ids as a binary column of `ID_TYPE` values."""
        chunks = [
            self._encode(words.slice(start, WORDS_PER_CALL))
            for start in range(0, len(words), WORDS_PER_CALL)
        ]
        return pa.chunked_array(chunks, pa.binary()).combine_chunks()

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts and return their token ids as a ragged array."""
        words, offsets = pretokenize(texts)
        cache_hits = self._known.filter(pc.is_in(self._known["word"], words.dictionary))
        cache_misses = words.dictionary.filter(
            pc.invert(pc.is_in(words.dictionary, cache_hits["word"]))
        )
        new_entries = pa.table(
            {"word": cache_misses, "ids": self.encode_words(cache_misses)}
        )
        if self._known.nbytes < self._memory_bytes:
            self._known = pa.concat_tables([self._known, new_entries])
        lookup = pa.concat_tables([cache_hits, new_entries])
        ids_by_word = (
            lookup["ids"]
            .take(pc.index_in(words.dictionary, lookup["word"]))
            .combine_chunks()
        )
        return gather_token_ids(ids_by_word, words.indices, offsets)

    def _encode(self, words: pa.Array) -> pa.Array:
        """Encode words, concatenating them where a boundary is preserved: `tokenizers` is much faster on long strings."""
        data, offsets = from_binary(words)
        is_string_start = ~_is_boundary(data, offsets[:-1])
        is_string_start[::WORDS_PER_STRING] = True
        strings = to_binary(
            data, np.append(offsets[:-1][is_string_start], len(data))
        ).cast(pa.string())
        encodings = self.tokenizer.encode_batch(
            strings.to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(chain.from_iterable(enc.ids for enc in encodings), ID_TYPE)
        token_starts = np.fromiter(
            map(itemgetter(0), chain.from_iterable(enc.offsets for enc in encodings)),
            np.int64,
        )
        char_offsets = lengths_to_offsets(
            pc.utf8_length(words.cast(pa.string())).to_numpy()
        )
        token_starts += np.repeat(
            char_offsets[:-1][is_string_start], list(map(len, encodings))
        )
        return to_binary(ids, np.searchsorted(token_starts, char_offsets))
