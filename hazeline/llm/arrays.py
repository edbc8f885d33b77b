"""NumPy and Arrow helpers that run inside executor tasks.

A ragged array is a flat array with `offsets`: row i is `values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Per-row overhead added to the text size, so that a block of empty texts is also bounded.
ROW_BYTES = 64
SLICE_VALUES = 1 << 18


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def spans(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, start + 1, ..., start + length - 1`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def iter_row_slices(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over row ranges of about `SLICE_VALUES` values each, to keep temporary arrays small."""
    return pairwise(find_run_offsets((offsets[:-1] - offsets[0]) // SLICE_VALUES))


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """View a string or binary column without nulls as a ragged array."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View a ragged array as a binary column. The values may be the rows of a matrix."""
    width = values.itemsize * int(np.prod(values.shape[1:]))
    data = np.ascontiguousarray(values).reshape(-1).view(np.uint8)
    buffers = [None, pa.py_buffer(offsets.astype(np.int64) * width), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """View a ragged array as an array column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode a ragged array of non-negative integers as a binary column of LEB128 varints (seven bits per byte)."""
    widths = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << shift
    byte_offsets = lengths_to_offsets(widths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    remaining = values
    while len(remaining):
        has_more = remaining > 127
        data[positions] = (
            remaining.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        )
        positions = positions[has_more] + 1
        remaining = remaining[has_more] >> 7
    return to_binary(data, byte_offsets[offsets])


def from_varints(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column encoded by `to_varints` into a ragged array."""
    data, offsets = from_binary(column)
    end_positions = np.flatnonzero(data < 128)
    values = data[end_positions].astype(np.int64)
    pending_indices = np.flatnonzero(data[end_positions - 1] > 127)
    positions = end_positions[pending_indices] - 1
    while len(pending_indices):
        values[pending_indices] = values[pending_indices] << 7 | data[positions] & 127
        has_more = data[positions - 1] > 127
        pending_indices = pending_indices[has_more]
        positions = positions[has_more] - 1
    return values, np.searchsorted(end_positions, offsets)


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], key_column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches wherever an integer key column changes, yielding (key, slice) pairs."""
    for batch in batches:
        keys = batch[key_column].to_numpy()
        for start, end in pairwise(find_run_offsets(keys)):
            yield int(keys[start]), batch.slice(start, end - start)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into blocks, ending each once its `text` plus per-row overhead reaches `block_bytes`."""
    buffered, remaining_bytes = [], block_bytes
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES
        )
        start = 0
        while start < len(batch):
            end = min(
                int(
                    np.searchsorted(byte_offsets, byte_offsets[start] + remaining_bytes)
                ),
                len(batch),
            )
            buffered.append(batch.slice(start, end - start))
            remaining_bytes -= byte_offsets[end] - byte_offsets[start]
            start = end
            if remaining_bytes <= 0:
                block = pa.concat_batches(buffered)
                buffered = []
                remaining_bytes = block_bytes
                yield block
    if buffered:
        yield pa.concat_batches(buffered)
