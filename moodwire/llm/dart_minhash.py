"""Weighted shingling and DartMinHash signatures (Christiani, 2020)."""

from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from moodwire.llm.arrays import (
    GOLDEN_RATIO_64,
    combine_hashes,
    hash_words,
    mix64,
    not_space,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)

_ELEMENT_BITS = np.uint64(48)
_BAND_BITS = 8
_NO_DART = np.iinfo(np.uint64).max
_POISSON_TABLE_SIZE = 1 << 16
# Inverse CDF lookup table that maps a uniform 16-bit value to a Poisson(1) sample.
_POISSON_TABLE = np.searchsorted(
    np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)])),
    (np.arange(_POISSON_TABLE_SIZE) + 0.5) / _POISSON_TABLE_SIZE,
).astype(np.uint8)


class WeightedSets(NamedTuple):
    """Sparse vectors in COO format: set ``rows[i]`` contains the hash ``elements[i]`` with weight ``weights[i]``."""

    rows: np.ndarray
    elements: np.ndarray
    weights: np.ndarray


def count_shingles(texts: pa.Array, shingle_size: int) -> WeightedSets:
    """Count the shingles of ``shingle_size`` lowercased words in each text. Supports at most 65,536 texts.

    Words are split on whitespace. A text with fewer words, including an empty one, produces a single shingle.
    """
    words = hash_words(texts, not_space)
    lengths = np.diff(words.offsets)
    n_shingles = np.maximum(lengths - shingle_size, 0) + 1
    starts = lengths_to_offsets(n_shingles + shingle_size - 1)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = words.hashes

    hashes = np.zeros(starts[-1], np.uint64)
    for position in range(shingle_size):
        hashes *= GOLDEN_RATIO_64
        hashes += padded[position : position + len(hashes)]
    keys = np.repeat(
        np.arange(len(texts), dtype=np.uint64) << _ELEMENT_BITS, n_shingles
    )
    keys |= mix64(hashes[concat_ranges(starts[:-1], n_shingles)]) >> 64 - _ELEMENT_BITS
    keys.sort()
    runs = run_offsets(keys)
    rows, elements = np.divmod(keys[runs[:-1]], 1 << _ELEMENT_BITS)
    return WeightedSets(rows.view(np.int64), elements, np.diff(runs))


def dart_minhash(sets: WeightedSets, n_sets: int, n_coordinates: int) -> np.ndarray:
    """Return a signature of ``n_coordinates`` 16-bit values for each set.

    Two signatures match at each coordinate with probability equal to the sets' weighted Jaccard similarity.

    Each element's hash seeds random points (darts) in a weight-by-rank plane. A dart hits a set if its weight is below
    the element's weight in that set. Each dart is assigned to one coordinate, which keeps the hit with the lowest rank.
    Ranks are scanned in bands of doubling height until a set has a hit in every coordinate. The cost per set is its
    total weight plus about ``n log n`` darts for ``n`` coordinates, rather than the product of the two.
    """
    min_ranks = np.full((n_sets, n_coordinates), _NO_DART, np.uint64)
    is_active = sets.weights > 0
    for band in count():
        sets = WeightedSets(*(column[is_active] for column in sets))
        if not len(sets.rows):
            return mix64(min_ranks).astype("<u2")
        rows, darts = _find_dart_hits(sets, band)
        coordinates = (
            darts.view(np.int64) & _POISSON_TABLE_SIZE - 1
        ) * n_coordinates >> 16
        ranks = darts >> _BAND_BITS | np.uint64(band << 64 - _BAND_BITS)
        np.minimum.at(min_ranks.reshape(-1), rows * n_coordinates + coordinates, ranks)
        is_active = (min_ranks == _NO_DART).any(axis=1)[sets.rows]


def _find_dart_hits(sets: WeightedSets, band: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the set index and dart hash of each hit within one rank band.

    The band has height ``2 ** band`` and is split along the weight axis into unit-area cells, each with a
    Poisson-distributed number of darts. The lowest 16 bits of a dart's hash encode its coordinate, the next 16 its
    weight within the cell, and the high bits its rank.
    """
    widths = sets.weights * 2.0**band
    n_cells = np.ceil(widths).astype(np.int64)
    element_ids = np.repeat(np.arange(len(widths)), n_cells)
    columns = concat_ranges(0, n_cells)
    cell_hashes = combine_hashes(
        sets.elements[element_ids], columns << _BAND_BITS | band
    )
    n_darts = _POISSON_TABLE[cell_hashes.view(np.int64) & _POISSON_TABLE_SIZE - 1]
    cell_ids = np.repeat(np.arange(len(cell_hashes)), n_darts)
    element_ids = element_ids[cell_ids]
    darts = combine_hashes(
        cell_hashes[cell_ids],
        np.arange(len(cell_ids)) - lengths_to_offsets(n_darts)[cell_ids],
    )
    if (widths < n_cells).any():
        is_hit = (
            columns[cell_ids]
            + (darts.view(np.int64) >> 16 & _POISSON_TABLE_SIZE - 1)
            / _POISSON_TABLE_SIZE
            < widths[element_ids]
        )
        element_ids = element_ids[is_hit]
        darts = darts[is_hit]
    return sets.rows[element_ids], darts
