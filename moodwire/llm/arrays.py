"""Vectorized array helpers for processing whole Arrow batches instead of individual rows."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))


def mix64(values: np.ndarray) -> np.ndarray:
    """Return the SplitMix64 hash of each ``uint64`` value."""
    mixed = values + GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine_hashes(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Combine each hash with a non-negative integer into a new, order-sensitive hash."""
    return mix64(
        hashes * GOLDEN_RATIO_64 + np.asarray(values).astype(np.uint64, copy=False)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to Arrow-style offsets: the start of each segment, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of identical rows, followed by the row count."""
    is_start = np.ones(len(columns[0]) + 1, bool)
    is_start[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``values``, split at ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def slices_by_bytes(
    texts: pa.Array, max_bytes: int, row_overhead_bytes: int = 0
) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_bytes``, including per-row overhead.

    A text that exceeds the limit gets its own slice.
    """
    offsets = lengths_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy() + row_overhead_bytes
    )
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return translate(data, _NOT_SPACE).view(bool)


def alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that belong to letters and digits.

    All non-ASCII characters count as alphanumeric, except those in the common punctuation blocks.
    """
    mask = translate(data, _ALPHANUMERIC).view(bool)
    lead_indices = np.flatnonzero(data >= 0xC2)
    # Exclude U+0080 to U+00BF, then U+2000 to U+203F and U+3000 to U+303F.
    mask[lead_indices[data[lead_indices] == 0xC2, None] + np.arange(2)] = False
    mask[
        lead_indices[
            ((data[lead_indices] | 1) == 0xE3) & (data[lead_indices + 1] == 0x80), None
        ]
        + np.arange(3)
    ] = False
    return mask


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values, splitting runs at ``offsets``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span, reading it in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = combine_hashes(
        mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]), lengths
    )
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, n_extra_blocks)
    block_offsets = 8 * concat_ranges(1, n_extra_blocks)
    blocks = (
        uint64_view[starts[span_ids] + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - block_offsets, 8)]
    )
    np.add.at(hashes, span_ids, combine_hashes(mix64(blocks), block_offsets))
    return hashes


class HashedWords(NamedTuple):
    """Word hashes for a batch of texts. Text ``i`` has the hashes ``hashes[offsets[i] : offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    # The lowercased byte buffer of all texts, and each word's start and end position in it.
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def rows(self) -> np.ndarray:
        """Return the row index of each word's source text."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def stems(self, n_bytes: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of words at least ``n_bytes`` long, and the hashes of their prefixes of that length."""
        word_indices = np.flatnonzero(self.ends - self.starts >= n_bytes)
        starts = self.starts[word_indices]
        return word_indices, mix64(hash_spans(self.data, starts, starts + n_bytes))


def hash_words(
    texts: pa.Array, is_word_byte: Callable[[np.ndarray], np.ndarray]
) -> HashedWords:
    """Lowercase, tokenize and hash each text. A word is a run of bytes for which ``is_word_byte`` is true."""
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    starts, ends = find_runs(is_word_byte(data), offsets)
    return HashedWords(
        hash_spans(data, starts, ends),
        np.searchsorted(starts, offsets),
        data,
        starts,
        ends,
    )
