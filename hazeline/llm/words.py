"""Vectorised word tokenisation and hashing for Arrow string arrays."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hazeline.llm.arrays import from_binary, splitmix64_mix, lengths_to_offsets, spans

SPACE = 0x20
_LOW_BYTES = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


def _build_translation_table(is_word_byte) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ASCII delimiters to spaces."""
    return bytes(
        byte if byte > 127 or is_word_byte(bytes([byte])) else SPACE
        for byte in range(256)
    ).lower()


_NOT_SPACES = _build_translation_table(lambda byte: not byte.isspace())
_LETTERS = _build_translation_table(bytes.isalpha)
_LETTERS_AND_DIGITS = _build_translation_table(bytes.isalnum)


class Words(NamedTuple):
    """Tokenised texts stored in a shared byte buffer.

    Word i is `data[starts[i]:][:lengths[i]]` and is always preceded by a space. The words of text j have indices
    `offsets[j]:offsets[j + 1]`.
    """

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over 8-byte chunks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashed = splitmix64_mix(
            uint64_view[self.starts] & _LOW_BYTES[np.minimum(self.lengths, 8)]
        )
        hashed += self.lengths.astype(np.uint64)
        long_idx = np.flatnonzero(self.lengths > 8)
        extra_chunk_counts = (self.lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, extra_chunk_counts)
        byte_offsets = 8 * spans(1, extra_chunk_counts)
        chunks = (
            uint64_view[self.starts[word_idx] + byte_offsets]
            & _LOW_BYTES[np.minimum(self.lengths[word_idx] - byte_offsets, 8)]
        )
        hashed[long_idx] += np.add.reduceat(
            splitmix64_mix(chunks + splitmix64_mix(byte_offsets)),
            lengths_to_offsets(extra_chunk_counts)[:-1],
        )
        return splitmix64_mix(hashed)


def _split_words(texts: pa.Array, translation_table: bytes) -> Words:
    raw, text_offsets = from_binary(
        pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
    )
    data = np.frombuffer(
        raw.tobytes().translate(translation_table) + b" " * 8, np.uint8
    )
    is_word_byte = data != SPACE
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = boundaries[0::2] + 1
    return Words(
        data,
        starts,
        boundaries[1::2] - boundaries[0::2],
        np.searchsorted(starts, text_offsets),
    )


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, lowercasing only A-Z."""
    return _split_words(texts, _NOT_SPACES)


def extract_letter_words(texts: pa.Array) -> Words:
    """Extract lowercased runs of Unicode letters and combining marks."""
    return _split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM]+", " "),
        _LETTERS,
    )


def extract_alphanumeric_words(texts: pa.Array) -> Words:
    """Extract lowercased runs of Unicode letters, combining marks and digits."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]+", " "
    )
    return _split_words(normalised, _LETTERS_AND_DIGITS)
