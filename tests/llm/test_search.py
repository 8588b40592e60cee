import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, random_text
from tests.support import rows
from touchline.llm.accumulators import PostingList, top_k_documents
from touchline.llm.search import Bm25, LexicalIndex, rank_documents

TEXTS = (
    [random_text(seed, 3 + seed * 7 % 200) for seed in range(150)]
    + EDGE_CASE_TEXTS
    + ["The SAME text, ka ka"] * 30
)
QUERIES = [
    *(random_text(seed, 12) for seed in range(140, 160)),
    "same_TEXT",
    "É",
    "é ab ab ab x",
    "unheard",
    "--",
    None,
]


def terms(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
        (text or "").encode().lower().decode(),
    )


def brute_force(texts, queries, top_k=10, k1=8, b=75):
    term_counts = [Counter(terms(text)) for text in texts]
    num_documents = sum(map(bool, term_counts))
    total_terms = sum(doc_terms.total() for doc_terms in term_counts)
    doc_freq = Counter(term for doc_terms in term_counts for term in doc_terms)

    def score(query, doc_terms):
        length_norm = k1 * (
            100 - b + b * doc_terms.total() * num_documents // total_terms
        )
        return sum(
            math.floor(
                1000 * math.log((2 * num_documents + 2) / (2 * doc_freq[term] + 1))
            )
            * (10**9 * tf // (1000 * tf + length_norm))
            for term in terms(query)
            if (tf := doc_terms[term])
        )

    results = []
    for item_id, query in queries.items():
        ranked = sorted(
            (-score(query, doc_terms), doc_id)
            for doc_id, doc_terms in enumerate(term_counts)
        )[:top_k]
        results += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(ranked, start=1)
            if neg_score
        ]
    return sorted(results)


def make_posting_list(impacts):
    doc_ids = np.array(sorted(impacts))
    return PostingList(
        doc_ids,
        np.array([impacts[doc_id] for doc_id in doc_ids]),
        max(impacts.values()),
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.dictionaries(st.integers(0, 11), st.integers(0, 3), min_size=1),
            st.integers(0, 4),
        )
    ),
    st.integers(1, 4),
)
def test_accumulator_pruning_preserves_ranking_including_ties(weighted_postings, top_k):
    scores = [
        sum(weight * impacts.get(doc_id, 0) for impacts, weight in weighted_postings)
        for doc_id in range(12)
    ]
    expected = [
        doc_id
        for doc_id in sorted(range(12), key=lambda doc_id: -scores[doc_id])
        if scores[doc_id]
    ][:top_k]
    result = top_k_documents(
        [(make_posting_list(impacts), weight) for impacts, weight in weighted_postings],
        12,
        top_k,
    )
    assert (result.documents.tolist(), result.scores.tolist()) == (
        expected,
        [scores[doc_id] for doc_id in expected],
    )


def test_common_term_scores_existing_candidates_without_adding_accumulators():
    rare = make_posting_list({5: 10, 7: 10, 9: 10})
    common = make_posting_list({doc_id: doc_id % 8 for doc_id in range(1000)})
    result = top_k_documents([(rare, 100), (common, 1)], 1000, 2)
    assert (result.documents.tolist(), result.scores.tolist(), result.accumulators) == (
        [7, 5],
        [1007, 1005],
        3,
    )


def test_rankings_match_brute_force(spark):
    item_ids = [*range(len(QUERIES)), 0, 0, None]
    texts = [*QUERIES, QUERIES[0], "A lesser text", "ka"]
    queries = spark.createDataFrame(
        pa.table(
            {"item_id": item_ids, "text": texts, "query": item_ids, "doc_id": item_ids}
        )
    )
    result = rank_documents(make_corpus(TEXTS, term=TEXTS, shard=TEXTS), queries)
    assert rows(result) == brute_force(TEXTS, dict(enumerate(QUERIES)))


def test_saved_index_with_small_shards_serves_queries_in_blocks(spark, output, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 8)
    LexicalIndex.build(make_corpus(TEXTS), shard_terms=1000).lists.write.parquet(output)
    index = LexicalIndex(spark.read.parquet(output))
    queries = {f"q{i}": text for i, text in enumerate(QUERIES)}
    assert index.lists.select("shard").distinct().count() > 6
    queries_df = spark.createDataFrame(
        pa.table({"item_id": list(queries), "text": QUERIES})
    )
    assert rows(
        index.search(queries_df, 3, Bm25(12, 40), block_terms=60)
    ) == brute_force(TEXTS, queries, 3, 12, 40)


def test_relative_lengths_avoid_int64_overflow_on_large_corpus():
    assert Bm25().relative_lengths(
        np.array([10**7]), documents=10**11, terms=10**14
    ).tolist() == [750_025]
