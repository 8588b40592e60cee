"""Shingle sets and the segment signatures used to generate candidate pairs for a set similarity join.

Based on Deng et al., "An Efficient Partition Based Method for Exact Set Similarity Joins" (2015). The
shingle universe is hash-partitioned into segments. Two sets that differ in at most ``gap`` shingles must
match in at least one of any ``gap + 1`` segments. A segment counts twice towards that number if its
one-deletion neighbourhood is also probed, which finds sets that differ there by one shingle.

Each pair is processed in the size band of its larger set; band ``b`` covers sizes up to ``2 ** b``. A set
is therefore assigned to its own (home) band and replicated to higher bands up to its ``reach``, the size
of its largest possible match. The fewer shingles it shares with other sets, the lower that bound is.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.llm.batches import (
    NON_SPACE_MASK,
    lengths_to_offsets,
    enumerate_items,
    hash_values,
    splitmix64,
    find_run_starts,
    split_words,
)

# Extra segments let a set skip those that are empty or contain only boilerplate.
_EXTRA_SEGMENTS_PERCENT = 30


class Signatures(NamedTuple):
    """Hashes of segment subsets, each with its set's row index, segment index and shingle count."""

    row: np.ndarray
    segment: np.ndarray
    signature: np.ndarray
    shingles: np.ndarray


@dataclass(frozen=True)
class BandBatch:
    """The sets at ``rows`` of a batch, each assigned to one ``band``; ``shingles`` holds their hashes, sorted by set."""

    home: bool
    rows: np.ndarray
    band: np.ndarray
    sizes: np.ndarray
    reach: np.ndarray
    segments: np.ndarray
    shingles: np.ndarray

    def subsets(self) -> Signatures:
        """Return the signature of each non-empty segment. Row indices are relative to this band batch."""
        row, segment, run_starts, hash_sums = self._split()
        return self._signed(
            row[run_starts],
            segment[run_starts],
            hash_sums,
            np.diff(run_starts, append=len(row)),
        )

    def empty_subsets(self) -> Signatures:
        """Return the signature of each empty segment."""
        occupied_row, occupied_segment, _, _ = self._split()
        row, segment = enumerate_items(self.segments)
        is_empty = np.ones(len(row), bool)
        is_empty[lengths_to_offsets(self.segments)[occupied_row] + occupied_segment] = (
            False
        )
        return self._signed(
            row[is_empty],
            segment[is_empty],
            np.uint64(0),
            np.zeros(np.count_nonzero(is_empty), int),
        )

    def neighbourhoods(self) -> Signatures:
        """Return one-deletion signatures: for each shingle, the signature of its segment without that shingle."""
        row, segment, run_starts, hash_sums = self._split()
        counts = np.diff(run_starts, append=len(row))
        return self._signed(
            row,
            segment,
            np.repeat(hash_sums, counts) - self.shingles,
            np.repeat(counts - 1, counts),
        )

    def telling_steps(self) -> np.ndarray:
        """Count each set's probe steps that avoid the empty subset: two per segment, or one if it has one shingle."""
        subsets = self.subsets()
        return np.bincount(subsets.row, np.minimum(subsets.shingles, 2)).astype(int)

    def _split(self) -> tuple[np.ndarray, ...]:
        row = np.repeat(np.arange(len(self.sizes)), self.sizes)
        segment = (self.shingles >> 32).view(np.int64) * np.repeat(
            self.segments, self.sizes
        ) >> 32
        run_starts = find_run_starts(row, segment)
        return row, segment, run_starts, np.add.reduceat(self.shingles, run_starts)

    def _signed(
        self,
        row: np.ndarray,
        segment: np.ndarray,
        hash_sums: np.ndarray,
        counts: np.ndarray,
    ) -> Signatures:
        return Signatures(
            row,
            segment,
            (hash_sums + splitmix64(self.band[row] << 32 | segment)).view(np.int64),
            counts,
        )


@dataclass(frozen=True)
class JaccardSimilarity:
    """Jaccard similarity over shingles of ``shingle_words`` words, with an inclusive threshold of ``percent``."""

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must lie between 1 and 100"
            )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the shingle set of one text as unhashed word tuples."""
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def links(self, left: set, right: set) -> bool:
        """Return whether two sets meet the similarity threshold. At least one must be non-empty."""
        num_shared = len(left & right)
        return 100 * num_shared >= self.percent * (len(left) + len(right) - num_shared)

    def hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct, sorted 64-bit shingle hashes in one flat array, and the set sizes."""
        words, word_offsets = split_words(texts, NON_SPACE_MASK)
        # Zero-pad each text so that one shorter than the shingle width still yields a shingle.
        width = self.shingle_words
        lengths = np.diff(word_offsets)
        padded = np.insert(hash_values(words), np.repeat(word_offsets[1:], width), 0)
        window_hashes = np.zeros(len(padded) - width, np.uint64)
        for offset in range(width):
            window_hashes = splitmix64(
                window_hashes ^ padded[offset : offset + len(window_hashes)]
            )
        counts = np.maximum(lengths - width + 1, lengths > 0)
        row, position = enumerate_items(counts)
        hashes = window_hashes[word_offsets[row] + width * row + position]
        for text_hashes in np.split(hashes, lengths_to_offsets(counts)[1:-1]):
            text_hashes.sort()
        distinct_idx = find_run_starts(row, hashes)
        return hashes[distinct_idx], np.bincount(
            row[distinct_idx], minlength=len(counts)
        )

    def gap(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference between two matching sets of these sizes."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def reach(self, size: Column, max_shared: Column) -> Column:
        """Return the maximum size of a set that matches one of ``size`` with at most ``max_shared`` common shingles."""
        return (
            F.call_function(
                "div", (100 + self.percent) * max_shared, F.lit(self.percent)
            )
            - size
        )

    def widest_gap(self, batch: BandBatch) -> np.ndarray:
        """Return the ``gap`` between each set and its largest possible match within its band."""
        return self.gap(batch.sizes, np.minimum(batch.reach, 1 << batch.band))

    def visits(
        self, hashes: np.ndarray, sizes: np.ndarray, reach: np.ndarray | None = None
    ) -> Iterator[BandBatch]:
        """Yield all non-empty sets in their home bands, then those replicated one band higher, and so on."""
        reach = 100 * sizes // self.percent if reach is None else reach
        home_band = get_size_band(sizes)
        max_band = get_size_band(np.maximum(sizes, reach))
        for step in range((max_band - home_band).max() + 1):
            active = (sizes > 0) & (home_band + step <= max_band)
            band = home_band[active] + step
            shingles = hashes[np.repeat(active, sizes)]
            segments = (
                self.gap(1 << band, 1 << band) * (100 + _EXTRA_SEGMENTS_PERCENT) // 100
                + 1
            )
            yield BandBatch(
                step == 0,
                np.flatnonzero(active),
                band,
                sizes[active],
                reach[active],
                segments,
                shingles,
            )


def get_size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the lowest band that covers each size."""
    return np.frexp(sizes - 1)[1].astype(np.int64)


def compute_parity_sketches(
    hashes: np.ndarray, sizes: np.ndarray, num_words: np.ndarray
) -> pa.Array:
    """Build a bitmap of ``num_words`` 64-bit words for each set, in which each shingle flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the number of shingles in which the sets
    differ. ``num_words`` values are powers of two, so a longer bitmap can be XOR-folded to a shorter length.
    """
    offsets = lengths_to_offsets(num_words)
    bitmaps = np.zeros(offsets[-1], np.uint64)
    word_idx = np.repeat(offsets[:-1], sizes) + (
        (hashes >> 6).view(np.int64) & np.repeat(num_words - 1, sizes)
    )
    np.bitwise_xor.at(bitmaps, word_idx, np.uint64(1) << (hashes & 63))
    return pa.ListArray.from_arrays(offsets, bitmaps.view(np.int64))
