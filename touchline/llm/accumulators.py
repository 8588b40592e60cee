"""Exact term-at-a-time top-k retrieval, using score upper bounds to limit the number of accumulators.

This is a rank-safe variant of the "continue" strategy of Moffat and Zobel, "Self-Indexing Inverted Files
for Fast Text Retrieval" (1996): an upper bound on the remaining terms decides when to stop creating
accumulators, whereas the paper uses a fixed limit.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from touchline.llm.batches import top_k_indices


class PostingList(NamedTuple):
    """A term's ``documents`` in ascending index order, its ``impacts`` on them, and the maximum impact, ``best``."""

    documents: np.ndarray
    impacts: np.ndarray
    best: int


class Ranking(NamedTuple):
    """The top ``documents``, their exact ``scores``, and the number of ``accumulators`` created to find them."""

    documents: np.ndarray
    scores: np.ndarray
    accumulators: int


def top_k_documents(
    terms: Sequence[tuple[PostingList, int]], num_documents: int, k: int
) -> Ranking:
    """Return the top ``k`` documents with a positive score, breaking ties by lower document index.

    ``terms`` are (posting list, weight) pairs, rarest term first. A score is the sum of weight times impact.
    """
    remaining_bound = sum(weight * postings.best for postings, weight in terms)
    partial_scores = np.zeros(num_documents, np.int64)
    has_accumulator = np.zeros(num_documents, bool)
    seen_docs = np.empty(0, np.int64)
    threshold = 0
    term_index = 0
    # The comparison is inclusive because an unseen document can still score the full remaining bound and win a tie.
    while term_index < len(terms) and remaining_bound >= threshold:
        (documents, impacts, best), weight = terms[term_index]
        seen_docs = np.concatenate([seen_docs, documents[~has_accumulator[documents]]])
        has_accumulator[documents] = True
        partial_scores[documents] += weight * impacts
        remaining_bound = remaining_bound - weight * best
        threshold = _kth_largest(partial_scores[seen_docs], k)
        term_index = term_index + 1

    candidates = np.sort(seen_docs)
    scores = partial_scores[candidates]
    for (documents, impacts, best), weight in terms[term_index:]:
        can_reach_top_k = scores + remaining_bound >= threshold
        candidates = candidates[can_reach_top_k]
        scores = scores[can_reach_top_k]
        positions = np.minimum(documents.searchsorted(candidates), len(documents) - 1)
        scores += weight * impacts[positions] * (documents[positions] == candidates)
        remaining_bound = remaining_bound - weight * best
        threshold = _kth_largest(scores, k)

    best = top_k_indices(scores, k)
    best = best[scores[best] > 0]
    return Ranking(candidates[best], scores[best], len(seen_docs))


def _kth_largest(scores: np.ndarray, k: int) -> int:
    return np.partition(scores, -k)[-k] if len(scores) >= k else 0
