"""Toxicity classifier tests. The toxic terms are synthetic nonsense syllables."""

import math
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    make_corpus,
    random_text,
    random_words,
)
from tests.support import get_data_dir, rows
from touchline.llm import queries
from touchline.llm.ftrl import Ftrl
from touchline.llm.toxicity import fit_toxicity, read_model, score_toxicity, write_model
from touchline.llm.word_features import BIAS, WordFeatures


def spelled_features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text.lower())
    stems = {
        ("stem", word[:length])
        for word in words
        for length in (4, 5, 6)
        if len(word) > length
    }
    skip_grams = {
        (distance, *pair)
        for distance in (1, 2, 3)
        for pair in zip(words, words[distance:])
    }
    return {(), *words, *stems, *skip_grams}


def test_hashed_feature_overlap_matches_unhashed_feature_overlap():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    texts += [
        "a b c d",
        "A, x: C!",
        "d c b a",
        "ÉÉÉÉÉz b",
        "éééééy",
        random_text(1, 30),
    ]
    feature_hashes, bounds = WordFeatures().of(pa.array(texts))
    hashed = list(map(set, np.split(feature_hashes, bounds[1:-1])))
    unhashed = list(map(spelled_features, texts))
    assert set(feature_hashes[bounds[:-1]]) == {BIAS}
    assert [len(left & right) for left in hashed for right in hashed] == [
        len(left & right) for left in unhashed for right in unhashed
    ]


def test_ftrl_matches_per_coordinate_reference():
    rng = random.Random(2)
    learner = Ftrl(alpha=0.5, beta=1, l1=0.7, l1_growth=0.5, l2=0.3)
    examples = [[0, *rng.sample(range(1, 60), 6)] for _ in range(400)]
    labels = [int(min(example[1:]) < 4) for example in examples]
    z, n = defaultdict(float), defaultdict(float)

    def reference_weight(i):
        penalty = 0.7 + 0.5 * math.sqrt(n[i]) if i else 0
        return (
            0
            if abs(z[i]) <= penalty
            else (math.copysign(penalty, z[i]) - z[i]) / (2 + 2 * math.sqrt(n[i]) + 0.3)
        )

    for example, label in zip(examples, labels):
        gradient = 1 / (1 + math.exp(-sum(map(reference_weight, example)))) - label
        for i in example:
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / 0.5 * reference_weight(i)
            n[i] += gradient**2

    accumulators = np.zeros((2, 60))
    learner.learn(*accumulators, zip(map(np.array, examples), labels))
    assert learner.weights(*accumulators) == pytest.approx(
        [reference_weight(i) for i in range(60)]
    )
    assert 4 <= np.count_nonzero(learner.weights(*accumulators)) < 50


def insult_or_praise(seed):
    """Return a toxic text for odd seeds and a clean one for even seeds, distinguished only by the order of two non-adjacent words."""
    words = random_words(seed, 40)
    position = seed % 30
    words[position], words[position + 2] = (
        ("zug", "yex") if seed % 2 else ("yex", "zug")
    )
    return " ".join(words)


def make_labelled_corpus(seeds):
    return make_corpus(map(insult_or_praise, seeds), toxic=[seed % 2 for seed in seeds])


@pytest.fixture(scope="module")
def model():
    return fit_toxicity(
        make_labelled_corpus(range(600)),
        WordFeatures(bits=18),
        epochs=2,
        shard_bytes=40_000,
    )


def test_sharded_training_learns_skip_gram_with_sparse_weights(model):
    seeds = range(1000, 1200)
    scores = [
        row["score"]
        for row in by_id(score_toxicity(make_labelled_corpus(seeds), model))
    ]
    assert [int(score >= 0.7) for score in scores] == [seed % 2 for seed in seeds]
    assert len(model.codes) < 200


def test_long_text_score_reflects_trailing_words_despite_hash_collisions(model):
    filler = " ".join(random_words("long", 200_000, "pra sko twe fli bro"))
    (_, clean_score), (_, toxic_score) = rows(
        score_toxicity(
            make_corpus([f"{filler} yex pra zug", f"{filler} zug pra yex"]), model
        )
    )
    assert clean_score < 0.3 < 0.7 < toxic_score


def test_training_ignores_duplicates_row_order_and_invalid_labels(model):
    invalid_examples = make_corpus(["zug ka yex", None], toxic=[2, None])
    examples = (
        make_labelled_corpus([*range(599, -1, -1), *[7] * 300])
        .unionByName(invalid_examples)
        .repartition(5)
    )
    retrained = fit_toxicity(examples, model.features, epochs=2, shard_bytes=40_000)
    assert (retrained.codes.tolist(), retrained.weights.tolist()) == (
        model.codes.tolist(),
        model.weights.tolist(),
    )


def test_saved_model_scores_match_fitted_model(spark, output, model):
    write_model(spark, model, output)
    documents = make_corpus([insult_or_praise(1), *EDGE_CASE_TEXTS])
    assert rows(score_toxicity(documents, read_model(spark, output))) == rows(
        score_toxicity(documents, model)
    )


def test_empty_training_set_scores_every_text_one_half():
    untrained_model = fit_toxicity(make_labelled_corpus([0]).limit(0), epochs=1)
    assert rows(score_toxicity(make_corpus([None, "zug"]), untrained_model)) == [
        (0, 0.5),
        (1, 0.5),
    ]


def test_report_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    documents, labels = (
        pq.read_table(f"{get_data_dir('sf0.01')}/{name}.parquet")
        for name in ("documents", "labels")
    )
    label_by_doc_id = dict(
        zip(labels["doc_id"].to_pylist(), labels["toxic"].to_pylist())
    )
    held_out_ids = {
        doc_id
        for doc_id in documents["doc_id"].to_pylist()
        if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    report = by_id(queries.toxicity_report(spark, get_data_dir("sf0.01")))
    assert {row["doc_id"] for row in report if row["held_out"]} == held_out_ids
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in report
    )
    clean_scores, toxic_scores = (
        np.array(
            [
                row["score"]
                for row in report
                if row["held_out"] and label_by_doc_id.get(row["doc_id"]) == label
            ]
        )
        for label in (0, 1)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.9
    assert (toxic_scores >= 0.7).mean() > 0.6 and (clean_scores < 0.7).mean() > 0.97

    flipped_labels = [
        label ^ (doc_id in held_out_ids) for doc_id, label in label_by_doc_id.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(label_by_doc_id), "toxic": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    pq.write_table(documents.select(["doc_id", "text"]), tmp_path / "documents.parquet")
    assert by_id(queries.toxicity_report(spark, str(tmp_path))) == report
