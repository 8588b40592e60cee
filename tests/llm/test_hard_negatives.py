import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tests.support import rows
from touchline.llm.hard_negatives import MiningConfig, mine_hard_negatives
from touchline.llm.kronecker import PackedVectors, max_norm_bound


def make_embeddings(records, **columns):
    ids, vectors, labels = zip(*records)
    vectors = pa.array(vectors, pa.list_(pa.float64()))
    table = pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": vectors,
            "label": labels,
            **columns,
        }
    )
    return SparkSession.active().createDataFrame(table)


def brute_force(records, anchor_ids, config):
    valid = {
        vec_id: ([math.floor(config.scale * x) for x in vector], label)
        for vec_id, vector, label in records
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    triplets = []
    for anchor in valid.keys() & set(anchor_ids):
        vector, label = valid[anchor]
        scores = {
            vec_id: sum(x * y for x, y in zip(vector, other))
            for vec_id, (other, _) in valid.items()
            if vec_id != anchor
        }
        ranked = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))
        for positive in [vec_id for vec_id in ranked if valid[vec_id][1] == label][
            : config.positives
        ]:
            lower, upper = (
                percent * scores[positive]
                for percent in (config.least_percent, config.most_percent)
            )
            negatives = [
                vec_id
                for vec_id in ranked
                if valid[vec_id][1] != label and lower <= 100 * scores[vec_id] <= upper
            ]
            for rank, negative in enumerate(negatives[: config.negatives], start=1):
                triplets.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sorted(triplets)


@st.composite
def matrices(draw):
    dimensions = draw(st.integers(0, 6))

    def draw_matrix():
        max_abs = 1 << draw(st.integers(0, 30))
        component = st.one_of(
            st.sampled_from([-max_abs, max_abs]), st.integers(-max_abs, max_abs)
        )
        row = st.lists(component, min_size=dimensions, max_size=dimensions)
        return np.array(draw(st.lists(row, min_size=1, max_size=25)), np.int64)

    return draw_matrix(), draw_matrix()


@settings(deadline=None, max_examples=200)
@given(matrices())
def test_packed_dot_products_are_exact_for_all_field_widths(matrix_pair):
    anchors, vectors = matrix_pair
    actual = PackedVectors(vectors, max_norm_bound(anchors)).products(anchors)
    assert (
        actual.tolist() == (anchors.astype(object) @ vectors.astype(object).T).tolist()
    )


def test_packs_three_unit_vectors_per_word_and_raises_on_overflow():
    vectors = np.random.default_rng(0).normal(size=(50, 64))
    vectors = np.floor(
        256 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    ).astype(np.int64)
    assert PackedVectors(vectors, max_norm_bound(vectors)).fields == 3
    with pytest.raises(OverflowError):
        PackedVectors(vectors << 24, max_norm_bound(vectors << 24))


@pytest.mark.parametrize(
    ("mining", "block_components"),
    [(MiningConfig(), 1 << 21), (MiningConfig(2, 3, -50, 100, 2), 400)],
)
def test_triplets_match_brute_force(mining, block_components):
    rng = random.Random(3)
    records = [
        (vec_id, [rng.uniform(-1, 1) for _ in range(4)], rng.choice("aabc"))
        for vec_id in range(-20, 180)
    ]
    records += [
        (vec_id, [0.5, 0.5, -0.25, 0.0], "abc"[vec_id % 3])
        for vec_id in range(200, 300)
    ]
    edge_cases = [
        None,
        [],
        [0.9],
        [0.1] * 6,
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf],
        [0.0] * 4,
        [3e4, -3e4, 1.0, 0.0],
    ]
    records += [(300 + 5 * i, vector, "a") for i, vector in enumerate(edge_cases * 2)]
    records += [
        (500, [1.0] * 4, None),
        (None, [1.0] * 4, "a"),
        (510, [1.0] * 4, "alone"),
        *records[:30],
    ]
    conflicting_columns = dict.fromkeys(
        ["anchor", "block", "rank", "vector", "size", "row"], [1] * len(records)
    )
    triplets_df = mine_hard_negatives(
        make_embeddings(records, **conflicting_columns),
        F.col("vec_id") % 10 == 0,
        mining,
        block_components,
    )
    expected = brute_force(records, range(-20, 600, 10), mining)
    assert len(expected) > 100
    assert rows(triplets_df) == expected


def test_score_bounds_are_inclusive_and_ties_break_by_lowest_id():
    scores = {2: 91, 3: 90, 4: 30, 5: 29, 6: 90}
    records = [
        (0, [1.0], 0),
        (1, [100.0], 0),
        *((vec_id, [float(score)], 1) for vec_id, score in scores.items()),
    ]
    triplets_df = mine_hard_negatives(
        make_embeddings(records), F.col("vec_id") == 0, MiningConfig(scale=1)
    )
    assert rows(triplets_df) == [
        (0, 1, 1, 3, 100, 90),
        (0, 1, 2, 6, 100, 90),
        (0, 1, 3, 4, 100, 30),
    ]
