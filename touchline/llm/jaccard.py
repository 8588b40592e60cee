"""An exact Jaccard similarity self-join on word shingles, reported as connected components.

Candidates are generated from the segment signatures of ``touchline.llm.segments`` and verified on the
actual shingles. Every pruning step is lossless:

1. Prune sets that have too many unshared segments to match any other set.
2. Deduplicate identical texts, then repeat the filter with one segment per shingle.
3. Compare each set with the representatives of a few of its segments, which links most near-duplicates.
4. Only shingles that occur in *another* component can add an edge. Their count bounds the size of a
   set's matches, which prunes groups of documents that share a template but otherwise differ too much.
5. Index the remaining sets by their segments and one-deletion neighbourhoods, and probe that index
   (``touchline.llm.segment_index``) to find every edge between different components.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import alias_columns
from touchline.llm import segment_index
from touchline.llm.batches import lengths_to_offsets, map_slices, limit_arrow_batch_size
from touchline.llm.corpus import total_text_bytes, prepare_documents
from touchline.llm.repeated_keys import KeyBatch, count_repeated_keys
from touchline.llm.segments import JaccardSimilarity
from touchline.operators.components import find_connected_components
from touchline.operators.selection import get_earliest_records
from touchline.operators.skew import broadcast_if_small
from touchline.storage import CheckpointFn, saved, scratch_tables

_TEXT_BYTES_PER_SIGNATURE = 8
_SEED_SEGMENTS = 16
_DEPTH_GROWTH = 64
# A shingle is rare for a set if the set's typical document frequency is at least this many times the shingle's.
_RARITY = 8
# A rank packs the log2 of its component's size above a serial number of this many bits.
_SERIAL_BITS = 57

# ``margin`` is the minimum number of segments a set must share in this band to have a match.
_PROBE_DTYPE = np.dtype(
    [("doc_id", "i8"), ("size", "i4"), ("margin", "i4"), ("home", "i1")]
)
_SET_DTYPE = np.dtype([("doc_id", "i8"), ("size", "i8")])


def find_near_duplicates(
    documents: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_rows: int = 256,
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, the lowest ``doc_id`` in its connected component.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text with fewer words than the shingle
    size is one shingle. Null or blank text has no shingles and matches nothing, not even other blank text.
    The similarity threshold is inclusive.

    Null text is treated as empty and long text is not truncated. Rows are deduplicated by id, null ids are
    dropped, other columns are ignored, and empty input returns no rows (see ``touchline.llm.corpus``).

    Long posting lists are joined in blocks of ``block_rows``; this does not affect the result.
    """
    documents = prepare_documents(documents)
    with limit_arrow_batch_size(documents.sparkSession), scratch_tables(
        documents.sparkSession
    ) as save:
        segment_stats = save(_prefilter_by_segments(documents, similarity))
        candidate_ids = broadcast_if_small(
            segment_stats.filter("size > 0 AND repeats >= margin").select("doc_id")
        )
        candidates = save(
            documents.join(candidate_ids, "doc_id", "semi").withColumn(
                "digest", F.sha2("text", 256)
            )
        )
        canonical_ids = save(
            candidates.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
        )
        distinct_texts = save(
            candidates.drop("digest").join(
                broadcast_if_small(canonical_ids.select("doc_id")), "doc_id", "semi"
            )
        )
        size_bounds = broadcast_if_small(
            save(_prefilter_by_shingles(distinct_texts, similarity))
        )
        sets = save(
            _add_shingles_and_sketches(
                distinct_texts.join(size_bounds, "doc_id"), similarity
            )
        )
        labels = save(
            _assign_components(
                canonical_ids,
                _find_connected_components(sets, similarity, block_rows, save),
            ).drop("doc_id")
        )
        members = candidates.select("doc_id", "digest").join(
            broadcast_if_small(labels), "digest"
        )
        output_cols = alias_columns(
            n_shingles=F.col("size").cast("bigint"),
            component_id=F.coalesce("component", "doc_id"),
        )
        return saved(
            segment_stats.filter("home = 1")
            .join(members, "doc_id", "left")
            .select("doc_id", *output_cols)
        )


def _prefilter_by_segments(
    documents: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the set ``size``, ``margin`` and number of shared segments (``repeats``) per document and band."""

    def extract_keys(batch: pa.RecordBatch) -> KeyBatch:
        ids = batch["doc_id"].to_numpy()
        hashes, sizes = similarity.hashed_sets(batch["text"])
        empty_sets = np.zeros(np.count_nonzero(sizes == 0), _PROBE_DTYPE)
        empty_sets["doc_id"], empty_sets["home"] = ids[sizes == 0], 1
        key_batches = [KeyBatch(empty_sets, empty_sets["size"], np.empty(0, np.int64))]
        for band in similarity.visits(hashes, sizes):
            subsets = band.subsets()
            segment_counts = np.bincount(subsets.row)
            is_home_band = np.full(len(band.rows), band.home)
            fields = [
                ids[band.rows],
                band.sizes,
                segment_counts - similarity.widest_gap(band),
                is_home_band,
            ]
            key_batches.append(
                KeyBatch(
                    np.rec.fromarrays(fields, _PROBE_DTYPE),
                    segment_counts,
                    subsets.signature,
                )
            )
        return KeyBatch(*map(np.concatenate, zip(*key_batches)))

    expected_keys = total_text_bytes(documents) // _TEXT_BYTES_PER_SIGNATURE
    return count_repeated_keys(
        documents, extract_keys, _PROBE_DTYPE, expected_keys, all_owners=True
    )


def _prefilter_by_shingles(
    distinct_texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Keep sets that share enough individual shingles to have a match. Boilerplate alone is rarely enough."""

    def extract_keys(batch: pa.RecordBatch) -> KeyBatch:
        hashes, sizes = similarity.hashed_sets(batch["text"])
        return KeyBatch(
            np.rec.fromarrays([batch["doc_id"].to_numpy(), sizes], _SET_DTYPE),
            sizes,
            hashes,
        )

    shared_counts = count_repeated_keys(
        distinct_texts,
        extract_keys,
        _SET_DTYPE,
        total_text_bytes(distinct_texts) // _TEXT_BYTES_PER_SIGNATURE,
    )
    return _filter_by_reach(shared_counts, "repeats", similarity).drop("repeats")


def _filter_by_reach(
    sets: DataFrame, shared: str, similarity: JaccardSimilarity
) -> DataFrame:
    """Keep ``sets`` whose ``shared`` shingle count can meet the threshold, and add ``reach``, the maximum size of a match."""
    shared_count = F.col(shared).cast("bigint")
    size = F.col("size")
    eligible = sets.filter(100 * shared_count >= similarity.percent * size)
    return eligible.withColumn("reach", similarity.reach(size, shared_count))


def _add_shingles_and_sketches(
    sets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Add each text's hashed ``shingles`` and its sketches."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            hashes, sizes = similarity.hashed_sets(batch["text"])
            shingles = pa.ListArray.from_arrays(
                lengths_to_offsets(sizes), hashes.view(np.int64)
            )
            yield [
                *batch.columns,
                shingles,
                *segment_index.build_sketch_columns(similarity, hashes, sizes),
            ]

    schema = f"doc_id bigint, text string, size bigint, reach bigint, shingles array<bigint>, {segment_index.SKETCH_SCHEMA}"
    return map_slices(
        sets.select("doc_id", "text", "size", "reach"), shingle_batches, schema
    )


def _find_connected_components(
    sets: DataFrame, similarity: JaccardSimilarity, block_rows: int, save: CheckpointFn
) -> DataFrame:
    """Return the root (``target``) of every set (``node``) that is not the lowest id in its component.

    While the posting lists are long, each pass probes only their first blocks and verifies only the most
    likely pair for each pair of components. The resulting edges merge components, which shortens the lists.
    The final pass always reads every block and verifies every candidate.
    """
    roots = find_connected_components(
        _verified(_seed_pairs(sets, similarity, save), sets, similarity), save
    )
    base_cols, depth = sets.columns, 1
    while True:
        sets = save(
            _find_active_sets(
                _assign_components(sets.select(*base_cols), roots), similarity, save
            )
        )
        probe_plan = segment_index.ProbePlan(sets, similarity, save)
        if (mean_cost := probe_plan.mean_cost()) is None:
            return roots
        is_final_pass = mean_cost <= depth * block_rows
        pairs = segment_index.candidates(
            *probe_plan.tiles(block_rows, None if is_final_pass else depth),
            sets,
            similarity,
        )
        if not is_final_pass:
            pairs = get_earliest_records(
                pairs, ["node", "target"], "distance", "doc_id", "other"
            )
        roots = find_connected_components(
            roots.union(_verified(pairs, sets, similarity)), save
        )
        if is_final_pass:
            return roots
        depth *= _DEPTH_GROWTH


def _assign_components(rows: DataFrame, roots: DataFrame) -> DataFrame:
    with_roots = rows.join(
        broadcast_if_small(roots.withColumnRenamed("node", "doc_id")), "doc_id", "left"
    )
    return with_roots.withColumn("component", F.coalesce("target", "doc_id")).drop(
        "target"
    )


def _seed_pairs(
    sets: DataFrame, similarity: JaccardSimilarity, save: CheckpointFn
) -> DataFrame:
    """Pair each set with the top representative of its leading segments, by vote count and by rarity-weighted vote.

    A segment's representative is the set containing it with the least unique content, and so closest to the others.
    """

    def extract_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            reach = batch["reach"].to_numpy()
            for band in similarity.visits(
                *similarity.hashed_sets(batch["text"]), reach
            ):
                subsets = band.subsets()
                row, _, signature, _ = (
                    column[subsets.segment < _SEED_SEGMENTS] for column in subsets
                )
                yield [
                    signature,
                    (band.sizes / band.reach)[row],
                    band.sizes[row],
                    ids[band.rows[row]],
                ]

    schema = "signature bigint, oddness double, size bigint, doc_id bigint"
    signatures = save(
        map_slices(sets.select("doc_id", "text", "reach"), extract_signatures, schema)
    )
    representative_id = F.min(F.struct("oddness", "size", "doc_id"))["doc_id"]
    representatives = save(
        signatures.groupBy("signature")
        .agg(*alias_columns(other=representative_id, holders=F.count("*")))
        .filter("holders > 1")
    )
    votes = signatures.join(broadcast_if_small(representatives), "signature").filter(
        "other != doc_id"
    )
    score_exprs = {"most": F.count("*"), "rarest": F.sum(1 / F.col("holders"))}
    pair_scores = (
        votes.repartition("doc_id")
        .groupBy("doc_id", "other")
        .agg(*alias_columns(**score_exprs))
    )
    top_ids = F.array_distinct(
        F.array(*[F.max(F.struct(name, "other"))["other"] for name in score_exprs])
    )
    top_pairs = pair_scores.groupBy("doc_id").agg(F.explode(top_ids).alias("other"))
    return top_pairs.selectExpr(
        "greatest(doc_id, other) AS node",
        "least(doc_id, other) AS target",
        "doc_id",
        "other",
    )


def _find_active_sets(
    sets: DataFrame, similarity: JaccardSimilarity, save: CheckpointFn
) -> DataFrame:
    """Return the sets that may still match another component, with the columns ``segment_index`` needs.

    A shingle counts for a set if it occurs in at least two components and passes the set-size filter.
    ``crowd`` is the geometric mean document frequency of those shingles. A component that accounts for
    at least half of it gets no ``rare`` shingles.
    """
    set_cols = ["doc_id", "component", "size"]
    doc_frequency = F.count("*").alias("sharers")
    postings = sets.select(*set_cols, "reach", F.explode("shingles").alias("shingle"))
    bound_aggs = alias_columns(
        between=F.min("component") < F.max("component"),
        smallest=F.min("size"),
        farthest=F.max("reach"),
    )
    cross_component_shingles = save(
        postings.groupBy("shingle").agg(doc_frequency, *bound_aggs).filter("between")
    )
    eligible_postings = postings.join(cross_component_shingles, "shingle").filter(
        "smallest <= reach AND size <= farthest"
    )
    mean_frequency = F.exp(F.avg(F.ln("sharers")))
    rare = F.filter(
        F.collect_list(F.struct("shingle", "sharers")),
        lambda x: _RARITY * x["sharers"] <= mean_frequency,
    )
    set_stats = eligible_postings.groupBy(*set_cols).agg(
        *alias_columns(shared=F.count("*"), crowd=mean_frequency, rare=rare["shingle"])
    )
    active_sets = save(_filter_by_reach(set_stats, "shared", similarity))

    rank = (
        F.shiftleft(F.floor(F.log2("count")), _SERIAL_BITS)
        + F.monotonically_increasing_id()
    )
    ranked = (
        active_sets.join(
            save(active_sets.groupBy("component").count().withColumn("rank", rank)),
            "component",
        )
        .withColumn(
            "rare",
            F.when(2 * F.col("count") < F.col("crowd"), F.col("rare")).otherwise(
                F.array()
            ),
        )
        .withColumn(
            "probe_reach",
            similarity.reach(F.col("size"), F.col("shared") - F.size("rare")),
        )
        .select("doc_id", "rank", "reach", "probe_reach", "rare")
    )
    return sets.drop("reach").join(broadcast_if_small(ranked), "doc_id")


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return ``node`` and ``target`` for each pair (``doc_id``, ``other``) whose unhashed shingles meet the threshold."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        get_shingles = lru_cache(maxsize=4)(similarity.shingles)
        for batch in batches:
            text_pairs = zip(
                *(
                    batch[name].cast(pa.binary()).to_pylist()
                    for name in ("text", "other_text")
                )
            )
            is_match = [
                similarity.links(get_shingles(left), get_shingles(right))
                for left, right in text_pairs
            ]
            yield batch.select(["node", "target"]).filter(pa.array(is_match)).columns

    # Join the potentially skewed side last, when rows are at full size, so Spark can detect and split the skew.
    other_texts = sets.selectExpr("doc_id AS other", "text AS other_text")
    with_texts = pairs.join(sets.select("doc_id", "text"), "doc_id").join(
        other_texts, "other"
    )
    return map_slices(
        with_texts.select("node", "target", "text", "other_text"),
        verify_batches,
        "node bigint, target bigint",
    )
