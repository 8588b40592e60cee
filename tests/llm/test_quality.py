import math
import random
import re
from collections import Counter

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    random_text,
    read_sample_column,
)
from tests.support import get_data_dir, rows
from touchline.llm.corpus import read_corpus_table
from touchline.llm.quality import score_quality

STATISTICS_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed"
)
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def brute_force(doc_id, text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_statistics_match_brute_force(spark):
    rng, fragments = random.Random(7), [
        "a",
        "b",
        "É",
        "😀",
        "<#>",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\v",
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(0, 400, 3)]
    texts += [
        " ".join(map(str, [*range(n_unique), *range(15)])) for n_unique in (34, 44, 45)
    ]
    texts += [*EDGE_CASE_TEXTS, "a a a a", *read_sample_column("documents", "text")]
    scored_df = score_quality(make_corpus(texts), spark.range(0).toDF("doc_id"))
    assert rows(scored_df, STATISTICS_COLUMNS) == [
        brute_force(doc_id, text or "") for doc_id, text in enumerate(texts)
    ]
    assert scored_df.filter("log_ratio != 0 OR kept = base_failed").isEmpty()


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    texts = ["one two, three", "one two one", "$$ one $$ four"]
    tokens = [re.findall(r"\w+|[^\w\s]+", text) for text in texts]
    ngrams = [
        [*doc_tokens, *zip(doc_tokens, [*doc_tokens[1:], None])]
        for doc_tokens in tokens
    ]
    raw_counts = Counter(sum(ngrams, []))
    target_counts = Counter(sum(ngrams[:2], []))
    weights = {
        ngram: math.log(
            (target_counts[ngram] + 4)
            / (raw_counts[ngram] * target_counts.total() / raw_counts.total() + 4)
        )
        for ngram in raw_counts
    }
    trusted_df = spark.createDataFrame(
        [(0,), (1,), (1,), (None,), (99,)], "doc_id bigint"
    )
    actual = rows(
        score_quality(make_corpus(texts), trusted_df, threshold=0, least_words=1),
        "doc_id log_ratio kept",
    )
    expected_scores = [
        sum(map(weights.get, doc_ngrams)) / len(doc_ngrams) for doc_ngrams in ngrams
    ]
    assert [row[1] for row in actual] == pytest.approx(expected_scores, abs=1e-6)
    assert [row[2] for row in actual] == [True, True, False]


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_classifies_held_out_documents_correctly(spark, size):
    docs, labels_df = (
        read_corpus_table(spark, get_data_dir(size), name)
        for name in ("documents", "labels")
    )
    scored_df = score_quality(docs, labels_df.filter("quality = 1 AND doc_id % 3 > 0"))
    confusion_matrix = Counter(
        rows(
            scored_df.filter("NOT base_failed AND doc_id % 3 = 0").join(
                labels_df, "doc_id"
            ),
            "quality kept",
        )
    )
    assert confusion_matrix[1, False] == 0 < confusion_matrix[1, True]
    assert confusion_matrix[0, True] == 0 < confusion_matrix[0, False]


def test_rejects_long_document_with_low_quality_tail(spark):
    texts = [random_text(seed, 300) for seed in range(40)]
    texts.append(
        f"{random_text('head', 3000)} {random_text('tail', 6000).replace(' ', '||| ')}"
    )
    scored_df = score_quality(make_corpus(texts), spark.range(30).toDF("doc_id"))
    assert rows(scored_df.filter("NOT kept"), "doc_id base_failed") == [(40, False)]


def test_keeps_high_quality_text_regardless_of_duplicate_count(spark):
    texts = [random_text(seed, 300) for seed in range(40)] + [
        random_text("copied", 300)
    ] * 500
    assert (
        score_quality(make_corpus(texts), spark.range(30).toDF("doc_id"))
        .filter("NOT kept")
        .isEmpty()
    )
