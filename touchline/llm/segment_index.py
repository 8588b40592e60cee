"""Generate candidate pairs from an inverted index of segment subsets and their one-deletion neighbourhoods.

Each set has the ``rank`` of its connected component and probes only for matches of a higher rank. Large
components rank highest, so an isolated near-duplicate probes for its cluster, but not the other way round.
Each set probes the cheapest posting lists. A list has zero cost, and is skipped, if its bounds on rank, size
and reach rule out a match; postings are pruned against a list's probes in the same way.

A set just below the similarity threshold of a large cluster can match only the few members that share its
edits. Each of its ``rare`` shingles is therefore a separate segment, whose short posting list is always probed.
Any other match lacks all of these shingles, which gives a lower ``probe_reach`` for the hashed segments and
prunes the cluster's posting lists.
"""

from collections.abc import Callable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import array_sum, alias_columns, coalesce_zero
from touchline.llm.batches import map_slices
from touchline.llm.segments import (
    JaccardSimilarity,
    get_size_band,
    compute_parity_sketches,
)
from touchline.operators.skew import (
    broadcast_if_small,
    explode_shards,
    shard,
    repartition_by_keys,
)
from touchline.storage import CheckpointFn

SKETCH_SCHEMA = (
    "short_sketch array<bigint>, long_sketch array<bigint>, needy_bands bigint"
)

# The short sketch is joined to every posting. The long one has 8 to 16 bits per shingle and is read once per pair.
_SHORT_SKETCH_WORDS = 16
_SHINGLES_PER_WORD = 8

_FILTER_COLUMNS = ["rank", "size", "reach", "home"]
_POSTING_SCHEMA = (
    "doc_id bigint, rank bigint, size bigint, reach bigint, probe_reach bigint, home boolean, "
    "band int, allowance int, segment int, signature bigint, deleted boolean"
)
_POSTING_LIST_KEY = ["signature", "deleted"]
# Probes read the same partition of a list if they have the same ``led`` flag and maximum match size (``ceiling``).
_LIST_PARTITION_KEY = [*_POSTING_LIST_KEY, "led", "ceiling"]
TILE_KEY = [*_LIST_PARTITION_KEY, "probe_block", "block"]

# Whether ``one`` must be compared with ``other``. Each side is a single set or a group's ``_aggregate_filter_bounds``.
_CANDIDATE_PAIR_CONDITION = "one.rank < other.rank AND one.size <= other.reach AND other.size <= one.reach AND (one.home OR other.home)"


def build_sketch_columns(
    similarity: JaccardSimilarity, hashes: np.ndarray, sizes: np.ndarray
) -> list:
    """Build the ``SKETCH_SCHEMA`` columns. ``needy_bands`` is a bitmask of bands where a set must probe empty subsets."""
    empty_subset_bands = np.zeros(len(sizes), np.int64)
    for visit in similarity.visits(hashes, sizes):
        empty_subset_bands[visit.rows] |= (
            visit.telling_steps() <= similarity.widest_gap(visit)
        ) << visit.band
    short_widths = np.full(len(sizes), _SHORT_SKETCH_WORDS)
    long_widths = np.maximum(
        (1 << get_size_band(sizes)) // _SHINGLES_PER_WORD, short_widths
    )
    return [
        compute_parity_sketches(hashes, sizes, short_widths),
        compute_parity_sketches(hashes, sizes, long_widths),
        empty_subset_bands,
    ]


class ProbePlan:
    """The index probes for all ``sets``, and the postings that they must read."""

    def __init__(
        self, sets: DataFrame, similarity: JaccardSimilarity, save: CheckpointFn
    ):
        def build_singleton_segments(shingles_col: str) -> DataFrame:
            segment_columns = alias_columns(
                signature=F.explode(shingles_col),
                deleted=F.lit(False),
                home=F.lit(True),
            )
            return sets.select("doc_id", "rank", "size", "reach", *segment_columns)

        hashed_postings = save(_postings(sets, similarity))
        full_scan_columns = {
            "led": F.lit(False),
            "leader": F.lit(0),
            "ceiling": F.lit(0),
        }
        selected_probes = _select_probe_lists(
            hashed_postings, save(_compute_posting_list_stats(hashed_postings))
        )
        self._probes = save(
            selected_probes.unionByName(
                build_singleton_segments("rare").withColumns(full_scan_columns)
            )
        )
        list_partitions = save(
            self._probes.groupBy(*_LIST_PARTITION_KEY, "leader").agg(
                F.count("*").alias("probes"), *_aggregate_filter_bounds(F.min)
            )
        )
        self._postings = save(
            hashed_postings.select("doc_id", *_FILTER_COLUMNS, *_POSTING_LIST_KEY)
            .unionByName(build_singleton_segments("shingles"))
            .alias("other")
            .join(broadcast_if_small(list_partitions).alias("one"), _POSTING_LIST_KEY)
            .filter(
                f"{_CANDIDATE_PAIR_CONDITION} AND NOT (led AND other.rank = leader)"
            )
            .select(
                *_LIST_PARTITION_KEY,
                "probes",
                "doc_id",
                *(f"other.{name}" for name in _FILTER_COLUMNS),
            )
        )
        self._parts = save(
            self._postings.groupBy(*_LIST_PARTITION_KEY, "probes").agg(
                F.count("*").alias("postings")
            )
        )

    def mean_cost(self) -> float | None:
        """Return the average number of postings read per probe, or None if there are none to read."""
        return self._parts.agg(
            F.expr("sum(double(probes) * postings) / sum(probes)")
        ).first()[0]

    def tiles(self, block_rows: int, depth: int | None) -> tuple[DataFrame, DataFrame]:
        """Replicate probes and postings into tiles of about ``block_rows`` per side, so that each pair is joined once.

        If ``depth`` is set, a probe is joined with at most that many blocks of its posting list.
        """
        list_partitions = broadcast_if_small(self._parts)
        num_probe_blocks, num_posting_blocks = (
            F.ceil(F.col(count_col) / block_rows)
            for count_col in ("probes", "postings")
        )
        blocks_to_read = (
            num_posting_blocks
            if depth is None
            else F.least(num_posting_blocks, F.lit(depth))
        )
        probe_tiles = (
            self._probes.join(list_partitions, _LIST_PARTITION_KEY)
            .withColumn("probe_block", shard(num_probe_blocks, "doc_id"))
            .withColumn("block", explode_shards(blocks_to_read))
        )
        posting_tiles = (
            self._postings.drop("probes")
            .join(list_partitions, _LIST_PARTITION_KEY)
            .withColumn("block", shard(num_posting_blocks, "doc_id"))
            .filter(F.col("block") < blocks_to_read)
            .withColumn("probe_block", explode_shards(num_probe_blocks))
        )
        return probe_tiles.select(
            *TILE_KEY, "doc_id", *_FILTER_COLUMNS
        ), posting_tiles.select(*TILE_KEY, "doc_id", *_FILTER_COLUMNS)


def _postings(sets: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Build postings for each set's segment subsets and their neighbourhoods (``deleted``), in all its bands.

    Probing a segment's subset is one step, and probing its neighbourhood is a second. A set's ``allowance``
    is the number of steps it can skip in a band without missing a match there.

    Nearly every set has empty subsets, so these have the longest posting lists. They are indexed only in
    bands where some set would otherwise have too few steps.
    """
    empty_subset_bands = sets.agg(coalesce_zero(F.bit_or("needy_bands"))).first()[0]
    passthrough_cols = ["doc_id", "rank", "size", "reach", "probe_reach"]

    def generate_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for visit in similarity.visits(
                *similarity.hashed_sets(batch["text"]), batch["reach"].to_numpy()
            ):
                include_empty = (empty_subset_bands >> visit.band) & 1 == 1
                num_steps = np.where(
                    include_empty, 2 * visit.segments, visit.telling_steps()
                )
                set_columns = [
                    batch[name].to_numpy()[visit.rows] for name in passthrough_cols
                ]
                max_distance = similarity.widest_gap(
                    replace(visit, reach=set_columns[-1])
                )
                set_columns += [
                    np.full(len(num_steps), visit.home),
                    visit.band,
                    num_steps - max_distance - 1,
                ]
                signature_groups = (
                    (visit.subsets(), False),
                    (visit.empty_subsets(), False),
                    (visit.neighbourhoods(), True),
                )
                for signatures, deleted in signature_groups:
                    keep_mask = (signatures.shingles > 0) | include_empty[
                        signatures.row
                    ]
                    row, segment, signature, _ = (
                        column[keep_mask] for column in signatures
                    )
                    yield [
                        *(column[row] for column in set_columns),
                        segment,
                        signature,
                        np.full(len(row), deleted),
                    ]

    return map_slices(
        sets.select(*passthrough_cols, "text"), generate_postings, _POSTING_SCHEMA
    )


def _aggregate_filter_bounds(rank: Callable[[str], Column]) -> list[Column]:
    """Aggregate the filter columns into bounds that pass the candidate condition if any set in the group does."""
    return alias_columns(
        rank=rank("rank"),
        size=F.min("size"),
        reach=F.max("reach"),
        home=F.bool_or("home"),
    )


def _compute_posting_list_stats(postings: DataFrame) -> DataFrame:
    """Compute each list's ``length``, most frequent rank (``leader``), count of other postings (``rest``) and bounds."""
    rank_aggs = alias_columns(count=F.count("*"), largest=F.max("size"))
    by_rank = postings.groupBy(*_POSTING_LIST_KEY, F.col("rank").alias("own")).agg(
        *rank_aggs, *_aggregate_filter_bounds(F.max)
    )
    list_aggs = alias_columns(
        length=F.sum("count"),
        leader=F.max_by("own", "count"),
        rest=F.sum("count") - F.max("count"),
    )
    return by_rank.groupBy(*_POSTING_LIST_KEY).agg(
        *list_aggs, F.max("largest").alias("largest"), *_aggregate_filter_bounds(F.max)
    )


def _select_probe_lists(postings: DataFrame, list_stats: DataFrame) -> DataFrame:
    """Select the posting lists that each set probes, skipping its most expensive steps up to its allowance.

    A list's cost is its length. For a set in the list's dominant component (``led``), only the other
    components' postings count. Zero-cost steps cannot produce matches and have no rows.
    """
    # A subset is looked up among subsets and then among neighbourhoods; a neighbourhood only among subsets.
    lookup_expr = "inline(if(deleted, array((2, false)), array((1, false), (2, true)))) AS (step, deleted)"
    probe_cols = ["doc_id", "band", "allowance", *_FILTER_COLUMNS]
    in_dominant_component = F.expr("one.rank = leader")
    cost = F.when(in_dominant_component, F.col("rest")).otherwise(F.col("length"))
    list_partition = F.struct(
        *_POSTING_LIST_KEY,
        "leader",
        *alias_columns(
            led=in_dominant_component, ceiling=F.least("one.reach", "largest")
        ),
    )
    steps = (
        postings.withColumn("reach", F.col("probe_reach"))
        .selectExpr(*probe_cols, "segment", "signature", lookup_expr)
        .alias("one")
        .join(list_stats.alias("other"), _POSTING_LIST_KEY)
        .filter(_CANDIDATE_PAIR_CONDITION)
        .select(
            *(f"one.{name}" for name in probe_cols),
            "segment",
            "step",
            *alias_columns(part=list_partition, cost=cost),
        )
        .filter("cost > 0")
        .repartition("doc_id")
        .groupBy(*probe_cols, "segment", "step")
        .agg(*alias_columns(price=F.sum("cost"), parts=F.collect_list("part")))
    )
    # Costs are cumulative within a segment, so step 2 is always skipped before step 1. If step 2
    # has no row, skipping step 1 counts as skipping both.
    segment_window = Window.partitionBy("doc_id", "band", "segment").orderBy("step")
    skips_both_steps = (F.col("step") == 1) & F.lead("step").over(
        segment_window
    ).isNull()
    weighted_steps = steps.withColumns(
        {
            "price": F.sum("price").over(segment_window),
            "weight": 1 + skips_both_steps.cast("int"),
        }
    )
    cumulative_skips = F.sum("weight").over(
        Window.partitionBy("doc_id", "band").orderBy(F.desc("price"), "segment")
    )
    selected_steps = weighted_steps.withColumn("given_up", cumulative_skips).filter(
        "given_up > allowance"
    )
    return selected_steps.select("doc_id", *_FILTER_COLUMNS, F.inline("parts"))


def candidates(
    probing: DataFrame,
    posted: DataFrame,
    sets: DataFrame,
    similarity: JaccardSimilarity,
) -> DataFrame:
    """Return the distinct pairs (``doc_id``, ``other``) that share a tile and pass both sketch filters.

    ``node`` and ``target`` are their components, and ``distance`` is a lower bound on their true distance.
    """
    percent = similarity.percent
    word_cols = [f"bits_{index}" for index in range(_SHORT_SKETCH_WORDS)]

    def is_within_threshold(distance: Column) -> Column:
        return (100 + percent) * distance.cast("bigint") <= (100 - percent) * F.expr(
            "one.size + other.size"
        )

    sketch_words = (
        F.col("short_sketch")[index].alias(name) for index, name in enumerate(word_cols)
    )
    short_sketches = broadcast_if_small(sets.select("doc_id", *sketch_words))
    probes, postings = (
        repartition_by_keys(side.join(short_sketches, "doc_id"), *TILE_KEY)
        for side in (probing, posted)
    )
    ids_by_size = "if(one.size > other.size, array(one.doc_id, other.doc_id), array(other.doc_id, one.doc_id))"
    pairs = (
        probes.alias("one")
        .join(postings.alias("other"), TILE_KEY)
        .filter(
            F.expr(_CANDIDATE_PAIR_CONDITION)
            & is_within_threshold(
                sum(
                    F.expr(f"bit_count(one.{name} ^ other.{name})")
                    for name in word_cols
                )
            )
        )
        .selectExpr(f"{ids_by_size}[0] AS larger", f"{ids_by_size}[1] AS smaller")
        .distinct()
    )
    long_sketches = broadcast_if_small(
        sets.select("doc_id", "component", "size", "long_sketch")
    )
    return (
        pairs.join(long_sketches.alias("one"), F.expr("larger = one.doc_id"))
        .join(long_sketches.alias("other"), F.expr("smaller = other.doc_id"))
        .withColumn(
            "distance",
            sketch_distance(F.col("one.long_sketch"), F.col("other.long_sketch")),
        )
        .filter(is_within_threshold(F.col("distance")))
        .selectExpr(
            "greatest(one.component, other.component) AS node",
            "least(one.component, other.component) AS target",
            "larger AS doc_id",
            "smaller AS other",
            "distance",
        )
    )


def sketch_distance(longer: Column, shorter: Column) -> Column:
    """Return the Hamming distance between two sketches after XOR-folding ``longer`` to the length of ``shorter``."""

    def count_differing_bits(word: Column, index: Column) -> Column:
        fold_indices = F.sequence(index, F.size(longer) - 1, F.size(shorter))
        return F.bit_count(
            F.aggregate(fold_indices, word, lambda acc, i: acc.bitwiseXOR(longer[i]))
        )

    return array_sum(F.transform(shorter, count_differing_bits))
