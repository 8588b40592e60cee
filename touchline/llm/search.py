"""Ranked lexical search: top-k documents per query by BM25, in exact integer arithmetic.

The inverted index is partitioned by document. Each task converts its input texts into shards of posting
lists, so no text is shuffled and list length is bounded by the shard size, even for very common terms.
Term weights are computed over the whole corpus. Each shard is then searched for one block of queries at a
time (``touchline.llm.accumulators``), and the per-shard top-k results are merged.

Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import alias_columns, total
from touchline.llm.accumulators import PostingList, top_k_documents
from touchline.llm.batches import (
    ALPHANUMERIC_MASK,
    lengths_to_offsets,
    map_slices,
    find_run_starts,
    limit_arrow_batch_size,
    split_words,
)
from touchline.llm.corpus import deduplicate_by_key, prepare_documents
from touchline.llm.expressions import alphanumeric_words, ascii_lower
from touchline.llm.ranking import top_k_per_group
from touchline.operators.skew import (
    broadcast_if_small,
    is_broadcastable,
    shard,
    repartition_and_group,
)
from touchline.storage import CheckpointFn, saved, scratch_tables

SHARD_TERMS = 2 << 20
BLOCK_TERMS = 50_000

# Sentinel that never occurs in text. Its posting list holds the length of each document in the shard that has terms.
ANY_TERM = ""

_POSTING_LIST_SCHEMA = "shard bigint, term string, df bigint, occurrences bigint, doc_ids array<bigint>, counts array<int>"


@dataclass(frozen=True)
class Bm25:
    """BM25 scoring, with k1 given in tenths and b in percent."""

    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 may not be negative, and b must lie between 0 and 100 percent"
            )

    def weight(self, doc_freq: Column, documents: int) -> Column:
        """Return the inverse document frequency, in thousandths, of a term found in ``doc_freq`` of ``documents``."""
        return F.floor(1000 * F.ln((2 * documents + 2) / (2 * doc_freq + 1)))

    def relative_lengths(
        self, lengths: np.ndarray, documents: int, terms: int
    ) -> np.ndarray:
        """Return each length as a percentage of the corpus mean, damped by b. The product may exceed 64 bits."""
        scaled = lengths.astype(object) * (self.b_percent * documents) // terms
        return 100 - self.b_percent + scaled.astype(np.int64)

    def impacts(
        self, term_freqs: np.ndarray, relative_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the saturated, length-normalized term frequencies, in millionths of the maximum."""
        return (
            1_000_000_000
            * term_freqs
            // (1000 * term_freqs + self.k1_tenths * relative_lengths)
        )


@dataclass(frozen=True)
class LexicalIndex:
    """An inverted index. ``lists`` has one row per ``shard`` and ``term``, with its ``doc_ids`` and their ``counts``.

    ``df`` and ``occurrences`` are the length and the sum of ``counts``. The table is self-contained,
    so it can be written once and searched by later jobs.
    """

    lists: DataFrame

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        queries: DataFrame | None = None,
        save: CheckpointFn = saved,
        shard_terms: int = SHARD_TERMS,
    ) -> Self:
        """Index all documents in shards of about ``shard_terms`` terms.

        If ``queries`` is given and its vocabulary is small enough to broadcast, only those terms are stored.
        """

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            buffer = []
            for batch in batches:
                terms, offsets = split_words(batch["text"], ALPHANUMERIC_MASK)
                if len(terms):
                    buffer.append(
                        (batch["doc_id"].to_numpy().copy(), np.diff(offsets), terms)
                    )
                if sum(len(terms) for _, _, terms in buffer) >= shard_terms:
                    yield from _build_posting_lists(*zip(*buffer))
                    buffer.clear()
            if buffer:
                yield from _build_posting_lists(*zip(*buffer))

        posting_lists = map_slices(
            prepare_documents(documents), build_shards, _POSTING_LIST_SCHEMA
        )
        # Shards depend on each task's input order, so they must be checkpointed before any shuffle.
        if queries is not None and is_broadcastable(
            vocabulary := save(queries.select(_explode_terms()).distinct())
        ):
            posting_lists = posting_lists.join(F.broadcast(vocabulary), "term", "semi")
        with limit_arrow_batch_size(documents.sparkSession):
            return cls(save(posting_lists))

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        scoring: Bm25 = Bm25(),
        block_terms: int = BLOCK_TERMS,
    ) -> DataFrame:
        """Run ``rank_documents`` against this index. Each task processes about ``block_terms`` query terms at a time."""
        with scratch_tables(queries.sparkSession) as save:
            unique_queries = deduplicate_by_key(
                queries.select("item_id", "text"), "item_id"
            )
            unique_queries = save(
                unique_queries.withColumn("query", F.monotonically_increasing_id())
            )
            query_terms = save(
                unique_queries.select("query", _explode_terms())
                .groupBy("query", "term")
                .count()
            )
            term_stats = save(self._statistics(query_terms.select("term").distinct()))
            corpus_stats = term_stats.filter(F.col("term") == ANY_TERM)
            num_documents, num_terms = corpus_stats.agg(
                total("df"), total("occurrences")
            ).first()

            block = shard(
                F.lit(max(math.ceil(query_terms.count() / block_terms), 1)), "query"
            ).alias("block")
            query_weight = F.array(
                "query", F.col("count") * scoring.weight(F.col("df"), num_documents)
            )
            weights_by_term = (
                query_terms.join(term_stats, "term")
                .groupBy(block, "term", "df")
                .agg(F.collect_list(query_weight).alias("uses"))
            )
            matched_lists = self.lists.drop("df", "occurrences").join(
                broadcast_if_small(save(weights_by_term)), "term"
            )

            def search_shard(posting_lists: pa.Table) -> pa.Table:
                return _search_shard(
                    posting_lists, k, scoring, num_documents, num_terms
                )

            schema = "query bigint, doc_id bigint, score bigint"
            shard_hits = repartition_and_group(
                matched_lists, "shard", "block"
            ).applyInArrow(search_shard, schema)
            top_hits = top_k_per_group(shard_hits, ["query"], "score", "doc_id", k)
            return saved(
                top_hits.join(unique_queries, "query").select(
                    "item_id", "rank", "doc_id", "score"
                )
            )

    def _statistics(self, vocabulary: DataFrame) -> DataFrame:
        shard_stats = self.lists.select("term", "df", "occurrences").join(
            broadcast_if_small(vocabulary), "term", "semi"
        )
        return shard_stats.groupBy("term").agg(
            *alias_columns(df=F.sum("df"), occurrences=F.sum("occurrences"))
        )


def rank_documents(
    documents: DataFrame, queries: DataFrame, k: int = 10, scoring: Bm25 = Bm25()
) -> DataFrame:
    """Return the top ``k`` documents (``rank``, ``doc_id``, ``score``) for each query (``item_id``, ``text``).

    A repeated query term counts once per occurrence. Only positive scores are ranked, and ties go to the
    lower ``doc_id``. Documents without terms do not count towards the corpus size. A query without an id
    or without terms returns no rows, and queries are deduplicated by id, keeping the greatest text.

    Null text is treated as empty and long text is not truncated. Rows with a null id are dropped, duplicate
    ids count once, other columns are ignored, and empty input returns no rows (``touchline.llm.corpus``).
    """
    with scratch_tables(documents.sparkSession) as save:
        return LexicalIndex.build(documents, queries, save).search(queries, k, scoring)


def _explode_terms() -> Column:
    terms = F.transform(alphanumeric_words(F.col("text").cast("string")), ascii_lower)
    return F.explode(F.array_append(terms, ANY_TERM)).alias("term")


def _build_posting_lists(
    doc_ids: tuple[np.ndarray], lengths: tuple[np.ndarray], terms: tuple[pa.Array]
) -> Iterator[list]:
    """Build one shard's posting lists from batches of document ids, document lengths and terms in document order."""
    doc_ids, lengths, terms = (
        np.concatenate(doc_ids),
        np.concatenate(lengths),
        pa.concat_arrays(terms).dictionary_encode(),
    )
    doc_ids, lengths = doc_ids[lengths > 0], lengths[lengths > 0]
    order = np.argsort(doc_ids)

    def build_columns(
        vocabulary: pa.Array,
        starts: np.ndarray,
        doc_indices: np.ndarray,
        counts: np.ndarray,
    ) -> list:
        offsets = np.append(starts, len(doc_indices))
        list_columns = (
            pa.ListArray.from_arrays(offsets, values)
            for values in (doc_ids[order][doc_indices], counts.astype(np.int32))
        )
        return [
            np.full(len(vocabulary), doc_ids.min()),
            vocabulary,
            np.diff(offsets),
            np.add.reduceat(counts, starts),
            *list_columns,
        ]

    yield build_columns(
        pa.array([ANY_TERM]), np.zeros(1, int), np.arange(len(doc_ids)), lengths[order]
    )
    term_doc_keys = terms.indices.to_numpy().astype(np.int64) * len(
        doc_ids
    ) + np.repeat(np.argsort(order), lengths)
    term_doc_keys, counts = np.unique(term_doc_keys, return_counts=True)
    term_indices, doc_indices = np.divmod(term_doc_keys, len(doc_ids))
    yield build_columns(
        terms.dictionary.cast(pa.string()),
        find_run_starts(term_indices),
        doc_indices,
        counts,
    )


def _search_shard(
    posting_lists: pa.Table, k: int, scoring: Bm25, documents: int, terms: int
) -> pa.Table:
    """Return one shard's top ``k`` documents for each query in the ``uses`` column of its ``posting_lists``."""

    def flatten_postings(table: pa.Table) -> Iterator[np.ndarray]:
        return (
            pc.list_flatten(table[name]).to_numpy().astype(np.int64)
            for name in ("doc_ids", "counts")
        )

    shard_doc_ids, lengths = flatten_postings(
        posting_lists.filter(pc.field("term") == ANY_TERM)
    )
    rarest_first = posting_lists.filter(pc.field("term") != ANY_TERM).sort_by("df")
    doc_ids, term_freqs = flatten_postings(rarest_first)
    doc_indices = np.searchsorted(shard_doc_ids, doc_ids)
    impacts = scoring.impacts(
        term_freqs, scoring.relative_lengths(lengths, documents, terms)[doc_indices]
    )

    query_plans = defaultdict(list)
    offsets = lengths_to_offsets(
        pc.list_value_length(rarest_first["counts"]).to_numpy()
    )
    for (start, end), query_weights in zip(
        pairwise(offsets), rarest_first["uses"].to_pylist()
    ):
        posting_list = PostingList(
            doc_indices[start:end], impacts[start:end], int(impacts[start:end].max())
        )
        for query, weight in query_weights:
            query_plans[query].append((posting_list, weight))

    results = [np.empty((3, 0), np.int64)]
    for query, plan in query_plans.items():
        top_hits = top_k_documents(plan, len(shard_doc_ids), k)
        results.append(
            np.broadcast_arrays(
                query, shard_doc_ids[top_hits.documents], top_hits.scores
            )
        )
    return pa.table(list(np.hstack(results)), ["query", "doc_id", "score"])
