"""Weighted word shingles, DartMinHash signatures and exact weighted Jaccard similarity.

In DartMinHash (Christiani, 2020), each element's hash seeds random points ("darts") in a weight-rank plane.
A dart hits a weighted set if it falls below that element's weight. Each dart maps to one signature coordinate,
and each coordinate keeps its minimum-rank dart. Two signatures agree in a coordinate with probability equal to
the weighted Jaccard similarity, and ``k`` coordinates cost about ``k log k`` darts rather than ``k`` per element.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from nightloom.llm.batches import (
    FOLDED,
    Words,
    enumerate_groups,
    ngram_hashes,
    seeded_random_uint64,
)

# Inverse Poisson CDF lookup: the number of darts in a unit area, indexed by 16 bits of the area's hash.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
_DARTS_IN_AREA = np.searchsorted(
    _POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.int8)

_NO_DART = np.uint64((1 << 64) - 1)
# A dart's rank is fixed-point: its strip index, followed by this many bits of its hash.
_FRACTION_BITS = np.uint64(44)
_SETS_PER_BATCH = 32
_COLUMNS_PER_PRODUCT = 4096


@dataclass(frozen=True)
class Cells:
    """Integer-weighted sets expanded into unit-weight cells: an element of weight 3 becomes three distinct hashes.

    The weighted Jaccard similarity of two sets equals the unweighted Jaccard similarity of their cells.
    """

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of_shingles(cls, texts: pa.Array, length: int) -> "Cells":
        """Build cells from each text's ``length``-word shingles, weighted by frequency.

        A shorter text is a single shingle. A text with no words is one element that matches only identical texts.
        """
        words = Words.of(texts, FOLDED)
        sizes = np.maximum(words.counts - length + 1, 1)
        text_idx, pos = enumerate_groups(sizes)
        word_hashes = np.append(words.hashes(), np.uint64(0))
        shingles = ngram_hashes(
            word_hashes,
            words.bounds[text_idx] + pos,
            np.minimum(words.counts, length)[text_idx],
        )
        for cell_idx in np.flatnonzero((words.counts == 0)[text_idx]):
            shingles[cell_idx] = xxhash.xxh64_intdigest(
                texts[text_idx[cell_idx]].as_py() or ""
            )
        return cls(
            seeded_random_uint64(
                shingles, _occurrence_indices(shingles + text_idx.view(np.uint64))
            ),
            sizes,
        )

    def signatures(self, n_hashes: int) -> np.ndarray:
        """Return one signature row per set, holding the minimum dart rank for each of ``n_hashes`` coordinates."""
        splits = np.arange(_SETS_PER_BATCH, len(self.sizes), _SETS_PER_BATCH)
        batches = zip(
            np.split(self.hashes, self.sizes.cumsum()[splits - 1]),
            np.split(self.sizes, splits),
        )
        return np.concatenate(
            [_throw_darts(hashes, sizes, n_hashes) for hashes, sizes in batches]
        )

    def similarities(self) -> np.ndarray:
        """Compute exact pairwise weighted Jaccard similarities. Intersections skip cells unique to one set."""
        _, cell_idx, counts = np.unique(
            self.hashes, return_inverse=True, return_counts=True
        )
        is_shared = counts[cell_idx] > 1
        set_idx = np.repeat(np.arange(len(self.sizes)), self.sizes)[is_shared]
        block_idx, column_idx = np.divmod(
            (np.cumsum(counts > 1) - 1)[cell_idx[is_shared]], _COLUMNS_PER_PRODUCT
        )
        intersection = np.zeros((len(self.sizes), len(self.sizes)))
        for block in range(block_idx.max(initial=-1) + 1):
            in_block = block_idx == block
            incidence = np.zeros(
                (len(self.sizes), column_idx[in_block].max() + 1), np.float32
            )
            incidence[set_idx[in_block], column_idx[in_block]] = 1
            intersection += incidence @ incidence.T
        np.fill_diagonal(intersection, self.sizes)
        return intersection / (self.sizes[:, None] + self.sizes - intersection)


def _occurrence_indices(values: np.ndarray) -> np.ndarray:
    """Number the occurrences of each value from 0, in arbitrary order."""
    order = np.argsort(values)
    indices = np.empty(len(values), np.int64)
    sorted_values = values[order]
    pos = np.arange(len(values))
    indices[order] = pos - np.maximum.accumulate(
        np.where(sorted_values != np.roll(sorted_values, 1), pos, 0)
    )
    return indices


def _throw_darts(
    cell_hashes: np.ndarray, sizes: np.ndarray, n_hashes: int
) -> np.ndarray:
    """Generate all darts in successive rank strips until every signature coordinate of every set is filled."""
    min_ranks = np.full((len(sizes), n_hashes), _NO_DART)
    cell_to_set = np.repeat(np.arange(len(sizes)), sizes)
    strips_done = np.zeros(len(sizes), np.int64)
    target_darts = math.ceil(n_hashes * math.log(n_hashes + 1))
    while (unfinished := (min_ranks == _NO_DART).any(axis=1)).any():
        n_strips = -(-target_darts // sizes) * unfinished
        cell_idx, strip_idx = enumerate_groups(n_strips[cell_to_set])
        set_idx = cell_to_set[cell_idx]
        strip_idx += strips_done[set_idx]
        area_hashes = seeded_random_uint64(cell_hashes[cell_idx], strip_idx)
        area_idx, dart_idx = enumerate_groups(
            _DARTS_IN_AREA[area_hashes.astype(np.uint16)]
        )
        darts = seeded_random_uint64(area_hashes[area_idx], dart_idx)
        coordinate = darts.astype(np.uint16).astype(np.int64) * n_hashes >> 16
        rank = (strip_idx.view(np.uint64) << _FRACTION_BITS)[
            area_idx
        ] | darts >> np.uint64(64) - _FRACTION_BITS
        np.minimum.at(
            min_ranks.reshape(-1), (set_idx * n_hashes)[area_idx] + coordinate, rank
        )
        strips_done = strips_done + n_strips
        target_darts = n_hashes
    return min_ranks
