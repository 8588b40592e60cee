"""Extract sparse binary text features from hashed word n-grams and skip-grams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchline.llm.batches import (
    ALPHANUMERIC_MASK,
    hash_values,
    splitmix64,
    find_run_starts,
    split_words,
)

CODE_BITS = 40

# Hash code and bucket reserved for the bias feature. Every text has it and no word hashes to it.
BIAS = 0


@dataclass(frozen=True)
class WordFeatures:
    """A feature hasher for text. Each feature is hashed to a code whose top ``bits`` bits are its bucket.

    Words are lowercased runs of ASCII letters, digits and non-ASCII characters. Each entry in ``patterns``
    lists the distances from a feature's first word to its other words: ``(1, 2)`` is a trigram, and ``(2,)``
    is a bigram that skips one word. Each word also produces a unigram and a prefix for each shorter length
    in ``stems``, so that inflections of a word share weights.
    """

    bits: int = 20
    patterns: tuple[tuple[int, ...], ...] = ((1,), (2,), (3,))
    stems: tuple[int, ...] = (4, 5, 6)

    def __post_init__(self) -> None:
        if not 1 <= self.bits <= 24:
            raise ValueError(
                "bits must lie between 1 and 24, since every task holds a number per bucket"
            )

    @property
    def buckets(self) -> int:
        return 1 << self.bits

    def bucket(self, codes: np.ndarray) -> np.ndarray:
        return codes >> (CODE_BITS - self.bits)

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct hash codes in ascending order, ``BIAS`` first, and the offsets delimiting each text."""
        row_keys = np.arange(len(texts) + 1, dtype=np.uint64) << CODE_BITS
        words, offsets = split_words(pc.utf8_lower(texts), ALPHANUMERIC_MASK)
        min_word_code = np.uint64(1 << (CODE_BITS - self.bits))
        feature_keys = [
            feature_rows | np.maximum(hashes >> (64 - CODE_BITS), min_word_code)
            for feature_rows, hashes in self._hashes(
                words, np.repeat(row_keys[:-1], np.diff(offsets))
            )
        ]
        packed_keys = np.sort(np.concatenate([row_keys[:-1] | BIAS, *feature_keys]))
        packed_keys = packed_keys[find_run_starts(packed_keys)]
        return (packed_keys & ((1 << CODE_BITS) - 1)).view(np.int64), np.searchsorted(
            packed_keys, row_keys
        )

    def _hashes(
        self, words: pa.Array, row_keys: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        encoded = words.dictionary_encode()
        vocabulary = encoded.dictionary.cast(pa.large_string())
        word_ids = encoded.indices.to_numpy()
        hashes = hash_values(vocabulary)[word_ids]
        word_lengths = pc.utf8_length(vocabulary).to_numpy()[word_ids]
        yield row_keys, hashes
        for stem_length in self.stems:
            is_longer = word_lengths > stem_length
            yield row_keys[is_longer], splitmix64(
                hash_values(pc.utf8_slice_codeunits(vocabulary, 0, stem_length))
            )[word_ids[is_longer]]
        for distances in self.patterns:
            start_indices = np.flatnonzero(
                row_keys[: -max(distances)] == row_keys[max(distances) :]
            )
            ngram_hashes = hashes[start_indices]
            for distance in distances:
                ngram_hashes = (
                    splitmix64(ngram_hashes + np.uint64(distance))
                    ^ hashes[start_indices + distance]
                )
            yield row_keys[start_indices], ngram_hashes
