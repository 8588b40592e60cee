from collections import Counter

import numpy as np
import pytest

from tests.llm.support import make_corpus
from tests.support import rows
from touchline.llm import batches, repeated_keys

OWNER_DTYPE = np.dtype([("doc_id", "i8")])


@pytest.mark.parametrize("fan_out", [repeated_keys.FAN_OUT, 10])
def test_counts_repeated_keys_within_and_across_batches(monkeypatch, fan_out):
    def extract_keys(batch):
        key_arrays = [
            np.array(text.split(), np.int64) for text in batch["text"].to_pylist()
        ]
        return key_batch_cls(
            batch["doc_id"].to_numpy().view(OWNER_DTYPE),
            np.array(list(map(len, key_arrays))),
            np.concatenate(key_arrays),
        )

    key_batch_cls = repeated_keys.KeyBatch
    rng = np.random.default_rng(3)
    monkeypatch.setattr(batches, "SLICE_BYTES", 200)
    monkeypatch.setattr(repeated_keys, "KEYS_AT_ONCE", 100)
    monkeypatch.setattr(repeated_keys, "FAN_OUT", fan_out)
    keys_by_doc = [
        [*rng.integers(1, 5000, doc_id % 20), *[0] * (doc_id % 3)]
        for doc_id in range(300)
    ]
    key_counts = Counter(key for doc_keys in keys_by_doc for key in doc_keys)
    expected = [
        (doc_id, sum(key_counts[key] > 1 for key in doc_keys))
        for doc_id, doc_keys in enumerate(keys_by_doc)
    ]

    documents = make_corpus(" ".join(map(str, doc_keys)) for doc_keys in keys_by_doc)
    assert (
        rows(
            repeated_keys.count_repeated_keys(
                documents, extract_keys, OWNER_DTYPE, 3000, all_owners=True
            )
        )
        == expected
    )
    assert rows(
        repeated_keys.count_repeated_keys(documents, extract_keys, OWNER_DTYPE, 100_000)
    ) == [row for row in expected if row[1]]


def count_repeats_with_unique_keys(spark, num_documents, num_unique_keys, common=()):
    """Count repeated keys in documents that each have ``num_unique_keys`` unique keys plus the ``common`` keys."""

    def extract_keys(batch):
        doc_ids = batch["doc_id"].to_numpy()
        keys = [
            key
            for doc_id in doc_ids
            for key in (
                *range(doc_id * num_unique_keys, (doc_id + 1) * num_unique_keys),
                *common,
            )
        ]
        return key_batch_cls(
            doc_ids.view(OWNER_DTYPE),
            np.full(len(doc_ids), num_unique_keys + len(common)),
            np.array(keys, np.int64),
        )

    key_batch_cls = repeated_keys.KeyBatch
    documents = spark.range(num_documents).selectExpr("id AS doc_id", "'x' AS text")
    return repeated_keys.count_repeated_keys(
        documents, extract_keys, OWNER_DTYPE, num_documents * 100, all_owners=True
    )


@pytest.fixture
def legs(monkeypatch):
    """Put each document in its own batch and capture the messages sent in each shuffle stage."""
    captured_messages = []
    original_answers = repeated_keys._answers
    monkeypatch.setattr(batches, "SLICE_BYTES", 1)
    monkeypatch.setattr(repeated_keys, "KEYS_AT_ONCE", 100)
    monkeypatch.setattr(repeated_keys, "FAN_OUT", 16)
    monkeypatch.setattr(
        repeated_keys,
        "_answers",
        lambda messages, spans: captured_messages.append(messages)
        or original_answers(messages, spans),
    )
    return captured_messages


def test_relays_bound_messages_per_batch_and_hot_key_copies(spark, legs):
    assert rows(count_repeats_with_unique_keys(spark, 256, 100, common=[-1])) == [
        (doc_id, 1) for doc_id in range(256)
    ]
    relay_messages, bucket_messages = legs
    assert max(relay_messages.count(), bucket_messages.count()) <= 256 * 16
    [(num_received_keys,)] = rows(
        bucket_messages.selectExpr("sum(octet_length(tags)) div 4")
    )
    assert 256 * 100 < num_received_keys <= 256 * 100 + 16


def test_relays_preserve_owners_without_keys(spark, legs):
    assert rows(count_repeats_with_unique_keys(spark, 40, 0)) == [
        (doc_id, 0) for doc_id in range(40)
    ]
    assert len(legs) == 2
