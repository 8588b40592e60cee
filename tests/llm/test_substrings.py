import hashlib
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    make_corpus,
    apply_random_edits,
    random_text,
    random_words,
    read_sample_column,
)
from tests.support import rows
from touchline.llm import queries, substrings
from touchline.llm.batches import to_flat_bytes
from touchline.llm.spans import merged_spans
from touchline.llm.substrings import (
    split_into_fragments,
    remove_duplicate_substrings,
    find_tied_suffixes,
)


def sliding_windows(data, window):
    return [data[offset : offset + window] for offset in range(len(data) - window + 1)]


def brute_force(texts, window):
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        substring for data in encoded for substring in sliding_windows(data, window)
    )
    for doc_id, data in enumerate(encoded):
        removed_mask = np.zeros(len(data), bool)
        for offset, substring in enumerate(sliding_windows(data, window)):
            if counts[substring] > 1:
                removed_mask[offset : offset + window] = True
        span_bounds = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        yield {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "n_removed": removed_mask.sum(),
            "spans": [{"start": start, "end": end} for start, end in span_bounds],
            "kept": np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
        }


def make_edge_case_texts():
    shared_text = random_text("shared", 70)
    inner_text = random_text("inner", 60)
    split_text = random_text("split", 90)[:300]
    return [
        *EDGE_CASE_TEXTS,
        *(
            f"{random_text(seed, 30)} {shared_text} {random_text(-seed, 25)}"
            for seed in range(1, 30)
        ),
        *("a" * 200, "b" * 201, "cd" * 101, "ef" * 100 + "e", "é" * 3000),
        f"{inner_text} 1 {random_text('between', 20)} 2 {inner_text}",
        *(split_text[:150], split_text[150:], split_text),
        *(
            f"{delimiter}{random_text(size, 60)[:size]}{delimiter}"
            for size in (199, 200)
            for delimiter in "12"
        ),
        *(f"{random_text('cut', 60)}{letter}" for letter in "éè"),
    ]


def test_substring_deduplication_matches_brute_force():
    texts = make_edge_case_texts() + read_sample_column("documents", "text")
    assert by_id(remove_duplicate_substrings(make_corpus(texts))) == list(
        brute_force(texts, 200)
    )


@pytest.mark.parametrize("window", [200, 7])
def test_splitting_skewed_anchors_preserves_result(window):
    texts = make_edge_case_texts() + make_edge_case_texts()[10:13]
    assert by_id(
        remove_duplicate_substrings(make_corpus(texts), window, anchor_bytes=2 * window)
    ) == list(brute_force(texts, window))


def test_duplicates_of_resplit_fragment_receive_merged_ranges():
    base_words = random_words("family", 120)
    texts = [" ".join(apply_random_edits(base_words, seed, 1)) for seed in range(150)]
    range_counts = []

    def merged_spans_spy(ranges):
        range_counts.append(ranges.count())
        return merged_spans(ranges)

    with mock.patch("touchline.llm.substrings.merged_spans", merged_spans_spy):
        assert by_id(
            remove_duplicate_substrings(make_corpus(texts), anchor_bytes=400)
        ) == list(brute_force(texts, 200))
    fragments = split_into_fragments(*to_flat_bytes(pa.array(texts)), 200, 50)
    assert len(range_counts) > 2 and range_counts[-1] <= 2 * len(fragments.row)


def test_periodic_text_is_not_split_into_one_fragment_per_byte():
    texts = [
        f"{random_text(seed, 10)} {'Is it so. ' * (100 + seed)}{random_text(-seed, 10)}"
        for seed in range(1, 41)
    ]
    original_resplit = substrings._cut_again
    fragment_counts = []

    def resplit_spy(*args):
        fragment_counts.append((fragments := original_resplit(*args)).count())
        return fragments

    with mock.patch.object(substrings, "_cut_again", resplit_spy):
        assert by_id(
            remove_duplicate_substrings(make_corpus(texts), anchor_bytes=4000)
        ) == list(brute_force(texts, 200))
    assert (
        len(fragment_counts) == 3 and max(fragment_counts) < sum(map(len, texts)) / 20
    )


@settings(deadline=None)
@given(
    st.lists(st.text("ab\0", max_size=90), min_size=1, max_size=5), st.integers(1, 30)
)
def test_tied_suffixes_are_returned_in_sorted_order(texts, depth):
    data, bounds = to_flat_bytes(pa.array(texts + texts[:1]))
    suffix_lengths = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(data))
    prefixes = {
        offset: data[offset : offset + depth].tobytes()
        for offset in np.flatnonzero(suffix_lengths >= depth)
    }
    counts = Counter(prefixes.values())
    actual = [
        prefixes[offset] for offset in find_tied_suffixes(data, suffix_lengths, depth)
    ]
    assert actual == sorted(
        prefix for prefix in prefixes.values() if counts[prefix] > 1
    )


def test_each_window_is_in_one_fragment_and_equal_windows_share_an_anchor():
    long_text = random_text("long", 15_000)
    texts = [long_text, "", "short", long_text[777:], "z" * 70_000]
    anchors, positions = {}, []
    for row, start, length, anchor, _ in zip(
        *split_into_fragments(*to_flat_bytes(pa.array(texts)), 40, 10)
    ):
        for offset, substring in enumerate(
            sliding_windows(texts[row][start : start + length], 40)
        ):
            positions.append((row, start + offset))
            assert anchors.setdefault(substring, anchor) == anchor
    assert positions == [
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - 39)
    ]


def test_report_counts_removed_spans_and_hashes_remaining_text(spark, output):
    texts = make_edge_case_texts()
    make_corpus(texts).write.parquet(f"{output}/documents.parquet")
    assert rows(
        queries.repeated_text_report(spark, output), "doc_id n_spans kept_sha256"
    ) == [
        (row["doc_id"], len(row["spans"]), hashlib.sha256(row["kept"]).hexdigest())
        for row in brute_force(texts, 200)
    ]
