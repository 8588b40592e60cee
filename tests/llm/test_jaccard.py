import random
import re
from collections import Counter
from itertools import combinations, count
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    apply_random_edits,
    random_words,
    read_sample_column,
)
from tests.support import rows
from touchline.llm import jaccard, segment_index
from touchline.llm.segments import JaccardSimilarity


def shingle_set(text, width=5):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def brute_force(texts, width=5, percent=75):
    shingle_sets, labels = [shingle_set(text, width) for text in texts], list(
        range(len(texts))
    )
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= percent * len(left | right):
            low, high = sorted((labels[left_id], labels[right_id]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingles), labels[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def make_borderline_texts():
    """Generate groups of texts near the similarity threshold, with sizes straddling several band boundaries."""
    word_lists = []
    for size in (6, 8, 12, 19, 21, 35, 37, 66, 70, 130, 134, 255, 265):
        base = random_words(size, size)
        word_lists += [
            base,
            *(
                apply_random_edits(base, (size, variant), 1 + variant * size // 120)
                for variant in range(6)
            ),
        ]
        word_lists += [
            base[: (size - 4) * percent // 100 + 4] for percent in (56, 74, 76)
        ]
    boilerplate = random_words("boilerplate", 80)
    word_lists += [
        boilerplate + random_words(("own", suffix_len), suffix_len)
        for suffix_len in range(8, 60, 2)
    ]
    random.Random(1).shuffle(word_lists)
    return [" ".join(words) for words in word_lists]


def test_components_match_brute_force():
    texts = (
        make_borderline_texts()
        + EDGE_CASE_TEXTS * 2
        + ["X", "x  ", "é É é"]
        + read_sample_column("documents", "text")
    )
    assert rows(jaccard.find_near_duplicates(make_corpus(texts))) == brute_force(texts)


@pytest.mark.parametrize(("width", "percent"), [(5, 75), (2, 40)])
def test_index_finds_all_matches_with_small_blocks_and_no_seed_pairs(width, percent):
    texts = make_borderline_texts()
    original_seed_pairs = jaccard._seed_pairs
    with mock.patch.object(
        jaccard, "_seed_pairs", lambda *args: original_seed_pairs(*args).limit(0)
    ):
        components_df = jaccard.find_near_duplicates(
            make_corpus(texts), JaccardSimilarity(width, percent), block_rows=2
        )
    assert rows(components_df) == brute_force(texts, width, percent)


def test_threshold_is_inclusive_and_clustering_is_transitive():
    words = [f"w{i}" for i in range(400)]
    boundary_cases = [words[:16], words[:13], words[100:117], words[100:113]]
    chain = [words[200 + 4 * step : 240 + 4 * step] for step in range(30, 0, -1)]
    actual = rows(
        jaccard.find_near_duplicates(
            make_corpus(" ".join(text) for text in boundary_cases + chain)
        )
    )
    assert actual[:4] == [(0, 12, 0), (1, 9, 0), (2, 13, 2), (3, 9, 3)]
    assert {component for _, _, component in actual[4:]} == {4}


def test_finds_match_when_all_shingles_hash_to_one_segment():
    def has_single_segment(words):
        first_visit = next(
            similarity.visits(*similarity.hashed_sets(pa.array([" ".join(words)])))
        )
        return len(first_visit.subsets().row) == 1

    similarity = JaccardSimilarity(shingle_words=1)
    words = next(
        filter(
            has_single_segment, ([f"{seed}w{i}" for i in range(8)] for seed in count())
        )
    )
    assert rows(
        jaccard.find_near_duplicates(
            make_corpus([" ".join(words[:6]), " ".join(words)]), similarity
        )
    ) == [
        (0, 6, 0),
        (1, 8, 0),
    ]


def run_with_join_metrics(texts):
    """Return the result rows, the index join's row count before filtering, and the number of pairs verified."""
    metrics = Counter()
    original_candidates = segment_index.candidates
    original_verified = jaccard._verified

    def count_join_rows(probes_df, postings_df, *args):
        metrics["met"] += probes_df.join(postings_df, segment_index.TILE_KEY).count()
        return original_candidates(probes_df, postings_df, *args)

    def count_verified_pairs(pairs_df, *args):
        metrics["verified"] += pairs_df.count()
        return original_verified(pairs_df, *args)

    with mock.patch.object(segment_index, "candidates", count_join_rows):
        with mock.patch.object(jaccard, "_verified", count_verified_pairs):
            return (
                rows(jaccard.find_near_duplicates(make_corpus(texts))),
                metrics["met"],
                metrics["verified"],
            )


def test_large_cluster_avoids_pairwise_expansion():
    base = random_words("base", 200)
    actual, num_joined, num_verified = run_with_join_metrics(
        [" ".join(apply_random_edits(base, seed, 2)) for seed in range(1500)]
    )
    assert {component for *_, component in actual} == {0}
    assert num_joined + num_verified < 3 * len(actual)


@pytest.mark.parametrize("members", [12, 60])
def test_join_cost_is_linear_for_groups_just_below_threshold(members):
    texts = []
    for prefix_len, suffix_len in ((400, 75), (1600, 290)):
        texts += [
            random_words(prefix_len, prefix_len)
            + random_words((prefix_len, member), suffix_len)
            for member in range(members)
        ]
    templated = [
        random_words("template", 400) + random_words(("filled", member), 75)
        for member in range(members)
    ]
    texts = [
        " ".join(words)
        for words in texts + templated + [words[:-1] for words in templated]
    ]
    actual, num_joined, num_verified = run_with_join_metrics(texts)
    assert actual == brute_force(texts)
    assert num_joined + num_verified <= 3 * len(texts)


def test_outliers_are_not_compared_with_every_cluster_member():
    base = random_words("original", 400)
    texts = [
        " ".join(apply_random_edits(base, seed, seed % 22))
        for seed in range(220, -1, -1)
    ]
    actual, num_joined, num_verified = run_with_join_metrics(texts)
    assert actual == brute_force(texts)
    assert 30 < len({component for *_, component in actual}) < 150
    assert num_verified <= 3 * len(texts) and num_joined < sum(
        size for _, size, _ in actual
    )


def test_long_sketch_distance_is_a_tight_lower_bound_at_all_sizes(spark):
    cases = [(random_words(size, size), size) for size in (20, 300, 520, 5000, 8200)]
    texts = [
        " ".join(words)
        for base, size in cases
        for words in (base, apply_random_edits(base, 1, size // 40)[: -size // 20])
    ]
    _, sketches, _ = segment_index.build_sketch_columns(
        JaccardSimilarity(), *JaccardSimilarity().hashed_sets(pa.array(texts))
    )
    distances = [
        len(shingle_set(left) ^ shingle_set(right))
        for left, right in zip(texts[::2], texts[1::2])
    ]
    pairs_df = spark.createDataFrame(
        pa.table(
            {"apart": distances, "longer": sketches[::2], "shorter": sketches[1::2]}
        )
    )
    for exact, estimate in rows(
        pairs_df.select(
            "apart", segment_index.sketch_distance(F.col("longer"), F.col("shorter"))
        )
    ):
        assert 0.88 * exact <= estimate <= exact
