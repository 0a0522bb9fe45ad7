"""NumPy utilities for Arrow batches: size-bounded slicing, vectorized word splitting and hashing."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate bytes of text a task processes at once. Keeps arrays small regardless of Spark's batch size.
SLICE_BYTES = 1 << 20

_SPACE = ord(" ")

# Byte translation tables that map word separators to spaces. AS_WRITTEN splits on ASCII whitespace only.
# FOLDED also splits on ASCII punctuation and lowercases A-Z.
AS_WRITTEN = bytes(_SPACE if bytes([byte]).isspace() else byte for byte in range(256))
FOLDED = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else _SPACE for byte in range(256)
).lower()

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def seeded_random_uint64(
    values: np.ndarray, counter: np.ndarray | int = 0
) -> np.ndarray:
    """Return the ``counter``-th pseudo-random 64-bit integer for each seed in ``values``."""
    mixed = values + np.multiply(np.asarray(counter + 1).astype(np.uint64), GOLDEN)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def enumerate_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given consecutive group sizes."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return group_idx, np.arange(len(group_idx)) - counts_to_offsets(counts)[group_idx]


def find_true_runs(
    flags: np.ndarray, group: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of consecutive true flags within a group."""
    same_run = flags[1:] & flags[:-1] & (group[1:] == group[:-1])
    return np.flatnonzero(flags & ~np.r_[False, same_run]), np.flatnonzero(
        flags & ~np.r_[same_run, False]
    )


def lists_by_row(row_indices: np.ndarray, rows: int, values: pa.Array) -> pa.ListArray:
    """Group ``values`` into ``rows`` lists, one per row. The input must be sorted by ``row_indices``."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(rows + 1)), values
    )


def slice_by_bytes(texts: pa.Array) -> Iterator[slice]:
    """Return slices of about ``SLICE_BYTES`` each, without splitting any individual text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 256
    starts = np.flatnonzero(
        np.diff(counts_to_offsets(sizes)[:-1] // SLICE_BYTES, prepend=-1)
    )
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each contains about ``SLICE_BYTES`` of ``column``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch[column])
    )


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and each text's offsets into them."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy string array from UTF-8 bytes and offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def join_words(words: pa.Array, counts: np.ndarray) -> pa.Array:
    """Join each consecutive group of words with single spaces."""
    return pc.binary_join(
        pa.ListArray.from_arrays(counts_to_offsets(counts), words.cast(pa.string())),
        " ",
    )


def ngram_hashes(
    hashes: np.ndarray, starts: np.ndarray, length: np.ndarray | int
) -> np.ndarray:
    """Compute a polynomial rolling hash of ``length`` consecutive word hashes at each start, using prefix sums."""
    powers = np.full(len(hashes), GOLDEN).cumprod()
    inverse_powers = np.full(
        len(hashes), np.uint64(pow(int(GOLDEN), -1, 1 << 64))
    ).cumprod()
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), (hashes * powers).cumsum()])
    return seeded_random_uint64(
        (prefix_sums[starts + length] - prefix_sums[starts]) * inverse_powers[starts]
    )


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    Attributes:
        data: The translated bytes of the texts, each followed by a space.
        text_starts: The start offset of each text in ``data``.
        edges: The interleaved start and end offsets of each word in ``data``.
        bounds: The index of each text's first word, followed by the total word count.
    """

    data: np.ndarray
    text_starts: np.ndarray
    edges: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation: bytes) -> "Words":
        """Split texts on the bytes that ``translation`` maps to spaces. A null text has no words."""
        raw, offsets = flatten_to_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
        )
        data = np.frombuffer(raw.tobytes().translate(translation) + b" " * 8, np.uint8)
        edges = np.flatnonzero(np.diff(data != _SPACE, prepend=False))
        return cls(data, offsets[:-1], edges, np.searchsorted(edges, offsets) // 2)

    @property
    def starts(self) -> np.ndarray:
        return self.edges[0::2]

    @property
    def ends(self) -> np.ndarray:
        return self.edges[1::2]

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.text_starts)), self.counts)

    def take(self, numbers: np.ndarray) -> pa.Array:
        """Return the words at the given indices as strings."""
        return strings_from_offsets(
            self.data, np.append(self.edges, len(self.data))
        ).take(2 * numbers)

    def load(self, offsets: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes at each offset in ``data`` as a little-endian integer."""
        unaligned = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return unaligned[offsets] & _LOW_BYTES[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        starts = self.starts
        lengths = self.ends - self.starts
        hashes = seeded_random_uint64(self.load(starts, lengths), lengths)
        long_words = np.flatnonzero(lengths > 8)
        word, chunk = enumerate_groups((lengths[long_words] - 1) // 8)
        word, offset = long_words[word], 8 * (chunk + 1)
        np.add.at(
            hashes,
            word,
            seeded_random_uint64(
                self.load(starts[word] + offset, lengths[word] - offset), -offset
            ),
        )
        return hashes
