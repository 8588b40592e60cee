"""Detect licence notices using a positional index of their rarest words.

Each template is indexed by the key-phrase words with the highest inverse document frequency across the
templates. A text is only compared with a template where those words occur at the expected relative
positions. A match must then contain every key phrase and most of the template's other words.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise, permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from touchline.llm.batches import (
    ALPHANUMERIC_MASK,
    map_slices,
    find_run_starts,
    split_words,
)
from touchline.llm.corpus import prepare_documents
from touchline.llm.license_notices import TEMPLATES, Template

_RARE_WORDS = 3
_WORDS_PER_VERIFY_BATCH = 1 << 18
# Shorter templates are weaker evidence, so their scores are scaled down proportionally.
_MIN_CONFIDENT_WORDS = 5

_MATCHES_TYPE = "array<struct<template: int, label: string, start: bigint, end: bigint, score: double>>"


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.7,
    max_shift: int = 3,
) -> DataFrame:
    """Return each document's ``n_words`` and licence ``matches``, sorted by start and then template.

    A match contains the ``template`` index, the ``label``, the word positions ``start`` and ``end``
    (exclusive), and a ``score`` from 0 to 1. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lower-cased. A template word may occur up to ``max_shift`` words from its expected
    position, and the matched words must account for at least ``min_coverage`` of the template's weight.

    Matches may overlap. However, if one licence name is a prefix of another, as CC BY-NC is of
    CC BY-NC-ND, only the longer match is kept. Empty text has no matches.

    Null text is treated as empty and long text is not truncated. Rows with a null id are dropped, rows are
    deduplicated by id, other columns are ignored, and empty input returns no rows (see ``touchline.llm.corpus``).
    """
    index = TemplateIndex(templates, min_coverage, max_shift)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        return ([batch["doc_id"], *index.scan(batch["text"])] for batch in batches)

    return map_slices(
        prepare_documents(documents),
        scan_batches,
        f"doc_id bigint, n_words bigint, matches {_MATCHES_TYPE}",
    )


@dataclass(frozen=True)
class _EncodedTemplate:
    """A template encoded as word ids, with their ``weights`` and the positions of key ``phrases`` and ``rare`` words."""

    number: int
    words: np.ndarray
    weights: np.ndarray
    phrases: list[range]
    rare: list[int]


class TemplateIndex:
    """An inverted index of templates by their rarest key-phrase word. Its size depends only on the templates."""

    def __init__(
        self, templates: Sequence[Template], min_coverage: float, max_shift: int
    ):
        self._least_coverage = min_coverage
        self._slack = max_shift
        self._labels = pa.array([template.label for template in templates], pa.string())
        parsed_templates = [_parse_template(template) for template in templates]
        doc_freq = Counter(
            word for words, _ in parsed_templates for word in dict.fromkeys(words)
        )
        word_to_id = {word: word_id for word_id, word in enumerate(doc_freq)}
        self._vocabulary = pa.array(list(word_to_id), pa.large_binary())
        self._entries: dict[int, list[_EncodedTemplate]] = defaultdict(list)
        for template_id, (words, phrases) in enumerate(parsed_templates):
            weights = np.log1p(
                len(templates) / np.array([doc_freq[word] for word in words])
            )
            # Break ties by word length, since longer words are less likely to occur in ordinary text.
            key_positions = sorted(
                (pos for phrase in phrases for pos in phrase),
                key=lambda pos: (-weights[pos], -len(words[pos])),
            )
            entry = _EncodedTemplate(
                template_id,
                np.array([word_to_id[word] for word in words]),
                weights,
                phrases,
                key_positions[:_RARE_WORDS],
            )
            self._entries[entry.words[key_positions[0]]].append(entry)
        names = [words[: phrases[-1].stop] for words, phrases in parsed_templates]
        self._extensions = [
            (short_id, long_id)
            for short_id, long_id in permutations(range(len(names)), 2)
            if templates[short_id].label != templates[long_id].label
            and names[long_id][:-1][: len(names[short_id])] == names[short_id]
        ]

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return the word count and the matches for each text."""
        words, offsets = split_words(texts, ALPHANUMERIC_MASK)
        word_ids = pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy()
        hits = np.flatnonzero(np.isin(word_ids, list(self._entries)))
        hits = hits[np.argsort(word_ids[hits], kind="stable")]
        results = [(np.empty(0, np.int64),) * 4 + (np.empty(0),)]
        for run_start, end in pairwise([*find_run_starts(word_ids[hits]), len(hits)]):
            for entry in self._entries[word_ids[hits[run_start]]]:
                num_chunks = (end - run_start) * len(
                    entry.words
                ) // _WORDS_PER_VERIFY_BATCH + 1
                results += [
                    self._match(entry, chunk, word_ids, offsets)
                    for chunk in np.array_split(hits[run_start:end], num_chunks)
                ]
        columns = list(map(np.concatenate, zip(*results)))
        order = np.lexsort(columns[2::-1])
        order = order[
            ~self._extended(offsets[columns[0]] + columns[1], columns[2])[order]
        ]
        rows, start, template_ids, end, score = (column[order] for column in columns)
        fields = [
            template_ids.astype(np.int32),
            self._labels.take(template_ids),
            start,
            end,
            score,
        ]
        matches = pa.StructArray.from_arrays(
            fields, ["template", "label", "start", "end", "score"]
        )
        return np.diff(offsets), pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(offsets))), matches
        )

    def _extended(self, positions: np.ndarray, template_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the matches superseded by a longer licence name starting at the same position."""
        is_superseded = np.zeros(len(positions), bool)
        for short_id, long_id in self._extensions:
            is_superseded |= (template_ids == short_id) & np.isin(
                positions, positions[template_ids == long_id]
            )
        return is_superseded

    def _match(
        self,
        entry: _EncodedTemplate,
        hits: np.ndarray,
        word_ids: np.ndarray,
        offsets: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Verify the ``hits`` of the entry's rarest word. Return each match's row, start, template id, end and score."""
        shifts = np.arange(-self._slack, self._slack + 1)
        rows, candidate_starts = (
            np.searchsorted(offsets, hits, side="right") - 1,
            hits - entry.rare[0],
        )

        def compare_words(positions: np.ndarray) -> np.ndarray:
            """Return a (candidates, shifts, positions) mask of where the text matches the template's word."""
            indices = candidate_starts[:, None, None] + shifts[:, None] + positions
            in_bounds = (indices >= offsets[rows, None, None]) & (
                indices < offsets[rows + 1, None, None]
            )
            return in_bounds & (
                word_ids.take(indices, mode="clip") == entry.words[positions]
            )

        has_rare_words = compare_words(np.array(entry.rare)).any(axis=1).all(axis=1)
        rows, candidate_starts = rows[has_rare_words], candidate_starts[has_rare_words]
        word_matches = compare_words(np.arange(len(entry.words)))
        coverage = 1 - ~word_matches.any(axis=1) @ entry.weights / entry.weights.sum()
        is_match = coverage >= self._least_coverage
        for phrase in entry.phrases:
            phrase_matches = word_matches[:, :, phrase].all(axis=2)
            # The hit must be part of its own phrase, or a nearby occurrence of the word would create a duplicate match.
            is_match &= (
                phrase_matches[:, self._slack]
                if entry.rare[0] in phrase
                else phrase_matches.any(axis=1)
            )
        rows, start = rows[is_match], (candidate_starts - offsets[rows])[is_match]
        end = np.minimum(start + len(entry.words), offsets[rows + 1] - offsets[rows])
        score = coverage[is_match] * min(len(entry.words) / _MIN_CONFIDENT_WORDS, 1)
        return rows, np.maximum(start, 0), np.full(len(rows), entry.number), end, score


def _parse_template(template: Template) -> tuple[list[bytes], list[range]]:
    """Return a template's words and the index ranges of its key phrases."""
    words, offsets = split_words(
        pa.array(template.text.replace("]", "[").split("[")), ALPHANUMERIC_MASK
    )
    phrases = [
        range(start, end)
        for start, end in zip(offsets[1::2], offsets[2::2])
        if start < end
    ]
    if not phrases:
        raise ValueError(f"a template of {template.label} has no key phrase")
    return words.to_pylist(), phrases
