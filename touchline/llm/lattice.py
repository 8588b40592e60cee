"""Subword segmentation lattices, with forward-backward sums over all segmentations of a word."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchline.llm.batches import to_flat_bytes, find_run_starts

# Per-byte scale factor that keeps the probabilities of short words within double-precision range.
_BYTE_SCALE = 1000.0
_SHORT_WORD_BYTES = 48


class PieceTrie:
    """A byte trie of a vocabulary's distinct pieces, with byte fallback so that any word can be segmented."""

    def __init__(self, vocabulary: Iterable[bytes]):
        pieces = sorted(
            {*filter(None, vocabulary), *(bytes([byte]) for byte in range(256))}
        )
        prefixes = {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        # Assigning node ids in order of prefix length keeps the edges sorted, and edge i leads to node i + 1.
        node_ids = {
            prefix: node_id
            for node_id, prefix in enumerate(
                sorted(prefixes, key=lambda p: (len(p), p))
            )
        }
        self._edges = np.array(
            [node_ids[prefix[:-1]] << 8 | prefix[-1] for prefix in node_ids if prefix]
        )
        self._piece_at = np.full(len(node_ids), -1, np.int32)
        self._piece_at[[node_ids[piece] for piece in pieces]] = np.arange(len(pieces))
        self.size = len(pieces)

    def digest(self) -> str:
        """Return a hash that is equal for two tries exactly when they have the same piece-to-id mapping."""
        return hashlib.sha256(
            np.concatenate([self._edges, self._piece_at]).astype("<i8")
        ).hexdigest()

    def step(
        self, nodes: np.ndarray, next_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Advance each node by one byte. Return a mask of valid transitions, their target nodes, and piece ids or -1."""
        edge_keys = nodes << 8 | next_bytes
        edge_indices = np.searchsorted(self._edges, edge_keys)
        has_edge = self._edges.take(edge_indices, mode="clip") == edge_keys
        next_nodes = edge_indices[has_edge] + 1
        return has_edge, next_nodes, self._piece_at[next_nodes]


class Lattice:
    """A segmentation lattice for a batch of words of any length, each prefixed with a space.

    States are byte boundaries. Arcs are pieces, grouped by start offset within the word and by
    length, so that each group is processed in one vectorised operation.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array):
        is_short = pc.binary_length(words).to_numpy() <= _SHORT_WORD_BYTES
        implementations = ((is_short, _ScaledLattice), (~is_short, _LogSpaceLattice))
        self._count = len(words)
        self._parts = [
            (mask, lattice_cls(trie, words.filter(mask)))
            for mask, lattice_cls in implementations
            if mask.any()
        ]

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Run the forward algorithm on ``probabilities`` of shape (pieces, models), returning shape (words, models)."""
        result = np.empty((self._count, probabilities.shape[1]))
        for mask, sublattice in self._parts:
            result[mask] = sublattice.log_likelihoods(probabilities)
        return result

    def add_expected_uses(
        self,
        expected_counts: np.ndarray,
        probabilities: np.ndarray,
        model_ids: np.ndarray,
        word_counts: np.ndarray,
    ) -> None:
        """Add each word's expected piece counts under its own model, times ``word_counts``, to ``expected_counts``."""
        for mask, sublattice in self._parts:
            sublattice.add_expected_uses(
                expected_counts, probabilities, model_ids[mask], word_counts[mask]
            )


class _ScaledLattice:
    """A lattice using scaled probabilities, which are several times faster to sum than log probabilities."""

    def __init__(self, trie: PieceTrie, words: pa.Array):
        data, offsets = to_flat_bytes(words)
        lengths = np.diff(offsets) + 1
        word_ids = np.arange(len(words))
        data = np.insert(data, offsets[:-1], ord(" "))
        word_starts = offsets[:-1] + word_ids
        self._first = word_starts + word_ids
        self._last = self._first + lengths
        self._states = len(data) + len(words)
        self._arcs = []
        for start in range(lengths.max(initial=0)):
            active_words = np.flatnonzero(lengths > start)
            nodes = np.zeros(len(active_words), np.int64)
            end = start
            while len(active_words):
                has_edge, nodes, piece_ids = trie.step(
                    nodes, data[word_starts[active_words] + end]
                )
                active_words = active_words[has_edge]
                end = end + 1
                matched_words = active_words[piece_ids >= 0]
                self._arcs.append(
                    (
                        matched_words,
                        self._first[matched_words] + start,
                        end - start,
                        piece_ids[piece_ids >= 0],
                    )
                )
                has_more_bytes = lengths[active_words] > end
                active_words = active_words[has_more_bytes]
                nodes = nodes[has_more_bytes]

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        forward = np.zeros((self._states, probabilities.shape[1]))
        forward[self._first] = 1
        for _, states, length, piece_ids in self._arcs:
            forward[states + length] += (
                forward.take(states, 0)
                * probabilities.take(piece_ids, 0)
                * _BYTE_SCALE**length
            )
        return (
            np.log(forward[self._last])
            - np.log(_BYTE_SCALE) * (self._last - self._first)[:, None]
        )

    def add_expected_uses(
        self,
        expected_counts: np.ndarray,
        probabilities: np.ndarray,
        model_ids: np.ndarray,
        word_counts: np.ndarray,
    ) -> None:
        arc_probs = [
            probabilities[piece_ids, model_ids[word_ids]] * _BYTE_SCALE**length
            for word_ids, _, length, piece_ids in self._arcs
        ]
        forward, backward = np.zeros((2, self._states))
        forward[self._first] = 1
        for (_, states, length, _), arc_prob in zip(self._arcs, arc_probs):
            forward[states + length] += forward[states] * arc_prob
        backward[self._last] = word_counts / forward[self._last]
        for (word_ids, states, length, piece_ids), arc_prob in zip(
            self._arcs[::-1], arc_probs[::-1]
        ):
            arc_backward = arc_prob * backward[states + length]
            backward[states] += arc_backward
            np.add.at(
                expected_counts.reshape(-1),
                piece_ids * expected_counts.shape[1] + model_ids[word_ids],
                forward[states] * arc_backward,
            )


class _LogSpaceLattice:
    """A log-space lattice, for the long runs of letters in scripts written without spaces.

    A position that no piece spans is a cut point shared by every segmentation. A word's likelihood is
    therefore the product over the chunks between cut points, and all chunks are computed in parallel.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array):
        data, offsets = to_flat_bytes(words)
        data = np.insert(data, offsets[:-1], ord(" "))
        offsets = offsets + np.arange(len(offsets))
        starts, ends, piece_ids = map(
            np.concatenate, zip(*self._occurrences(trie, data, offsets))
        )
        span_counts = np.cumsum(
            np.bincount(starts + 1, minlength=len(data) + 1) - np.bincount(ends)
        )
        cut_points = np.flatnonzero(span_counts == 0)
        chunk_ids = np.arange(len(cut_points) - 1)
        self._first = cut_points[:-1] + chunk_ids
        self._last = cut_points[1:] + chunk_ids
        self._word = np.searchsorted(offsets, cut_points[:-1], side="right") - 1

        arc_chunk_ids = np.searchsorted(cut_points, starts, side="right") - 1
        arc_offsets = starts - cut_points[arc_chunk_ids]
        lengths = ends - starts
        order = np.lexsort((lengths, arc_offsets))
        self._stretch = arc_chunk_ids[order]
        self._pieces = piece_ids[order]
        self._from, self._to = (
            starts[order] + self._stretch,
            ends[order] + self._stretch,
        )
        self._groups = np.append(
            find_run_starts(arc_offsets[order], lengths[order]), len(order)
        )

    @staticmethod
    def _occurrences(
        trie: PieceTrie, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the start, end and id of every piece that occurs within a word, in order of piece length."""
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        word_ends = np.repeat(offsets[1:], np.diff(offsets))
        length = 0
        while len(starts):
            has_edge, nodes, piece_ids = trie.step(nodes, data[starts + length])
            starts, length = starts[has_edge], length + 1
            yield starts[piece_ids >= 0], starts[piece_ids >= 0] + length, piece_ids[
                piece_ids >= 0
            ]
            has_more_bytes = word_ends[starts] > starts + length
            starts = starts[has_more_bytes]
            nodes = nodes[has_more_bytes]

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        forward = self._forward(np.log(probabilities)[self._pieces])
        return np.add.reduceat(forward[self._last], find_run_starts(self._word))

    def add_expected_uses(
        self,
        expected_counts: np.ndarray,
        probabilities: np.ndarray,
        model_ids: np.ndarray,
        word_counts: np.ndarray,
    ) -> None:
        indices = self._pieces, model_ids[self._word[self._stretch]]
        arc_log_probs = np.log(probabilities[indices])
        forward = self._forward(arc_log_probs)
        backward = np.full(len(forward), -np.inf)
        backward[self._last] = np.log(word_counts[self._word]) - forward[self._last]
        for end, start in pairwise(self._groups[::-1]):
            states = self._from[start:end]
            backward[states] = np.logaddexp(
                backward[states],
                arc_log_probs[start:end] + backward[self._to[start:end]],
            )
        np.add.at(
            expected_counts,
            indices,
            np.exp(forward[self._from] + arc_log_probs + backward[self._to]),
        )

    def _forward(self, arc_log_probs: np.ndarray) -> np.ndarray:
        forward = np.full((self._last[-1] + 1, *arc_log_probs.shape[1:]), -np.inf)
        forward[self._first] = 0
        for start, end in pairwise(self._groups):
            states = self._to[start:end]
            forward[states] = np.logaddexp(
                forward[states],
                forward[self._from[start:end]] + arc_log_probs[start:end],
            )
        return forward
