"""Mine exact hard negatives for contrastive training from labelled embeddings.

A useful negative scores high against the anchor, but clearly below a positive: one that scores as high
is often a mislabelled positive. Vectors are quantised, so scores are integers and ranks do not depend
on floating-point rounding.

Anchors are processed in rounds of bounded size. All rows are sharded into blocks by id, regardless of
label or vector, and each block is packed (``touchline.llm.kronecker``) and scored against the round's
anchors. Each task emits only its block's top-k rows per anchor. The first pass finds the positives, which
determine the score range for the second pass.
"""

import functools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import alias_columns, coalesce_zero
from touchline.llm.batches import top_k_indices
from touchline.llm.corpus import deduplicate_by_key
from touchline.llm.kronecker import PackedVectors, max_norm_bound
from touchline.llm.ranking import top_k_per_group
from touchline.operators.skew import explode_shards, shard, repartition_and_group
from touchline.storage import saved, scratch_tables

BLOCK_COMPONENTS = 1 << 21

# Blocks are this many times larger than rounds, so replicating the anchors adds little shuffle volume.
_ROWS_PER_ANCHOR = 4
_SCORES_PER_BATCH = 1 << 19

_POSITIVE_COLUMNS = ["anchor_id", "positive_id", "positive_score"]
_NEGATIVE_COLUMNS = [*_POSITIVE_COLUMNS, "negative_id", "negative_score"]


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings: the number of ``positives`` per anchor and of ``negatives`` per positive.

    A negative must score between ``least_percent`` and ``most_percent`` of its positive, inclusive. Each
    vector component ``x`` is quantised to ``floor(scale * x)``.
    """

    positives: int = 5
    negatives: int = 10
    least_percent: int = 30
    most_percent: int = 90
    scale: int = 256

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives, self.scale) < 1:
            raise ValueError("positives, negatives and scale must be at least 1")

    def score_range(self, positive_score: int) -> tuple[int, int]:
        """Return the minimum and maximum score allowed for a negative."""
        return (
            -(-self.least_percent * positive_score // 100),
            self.most_percent * positive_score // 100,
        )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    mining: MiningConfig = MiningConfig(),
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Mine triplets from ``embeddings`` (``vec_id``, ``embedding``, ``label``) for rows matching ``is_anchor``.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.
    A score is the inner product with the anchor. Positives are the highest-scoring other rows with the same
    label, and negatives are the highest-scoring rows with a different label in the range set by ``mining``.
    Ties go to the lower id. If too few rows qualify, all are used; a positive with no negatives yields no row.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Rows are
    deduplicated by id, keeping the greatest vector. Shorter or empty vectors are zero-padded.
    Other columns are ignored, and empty input returns no rows. Norms so large that a score could
    overflow 64 bits raise an error rather than produce a wrong rank.

    Each task holds about ``block_components`` vector components; this does not affect the result.
    """
    spark = embeddings.sparkSession
    with scratch_tables(spark) as checkpoint:
        vectors = checkpoint(_quantise_embeddings(embeddings, is_anchor, mining.scale))
        n_rows, n_anchors, dimensions = vectors.agg(
            F.count("*"), F.count_if("anchor"), coalesce_zero(F.max("size"))
        ).first()
        block_rows = math.ceil(block_components / (dimensions + 1))
        n_blocks = max(
            math.ceil(n_rows / block_rows), spark.sparkContext.defaultParallelism
        )
        n_rounds = max(math.ceil(n_anchors * _ROWS_PER_ANCHOR / block_rows), 1)
        round_id = F.when(F.col("anchor"), shard(F.lit(n_rounds), "vec_id"))
        round_dfs = [
            checkpoint(
                _mine_round(vectors.filter(round_id == i), vectors, n_blocks, mining)
            )
            for i in range(n_rounds)
        ]
        return saved(functools.reduce(DataFrame.union, round_dfs))


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    input_cols = alias_columns(
        vec_id=F.col("vec_id").cast("bigint"),
        label=F.col("label").cast("string"),
        embedding=F.col("embedding").cast("array<double>"),
        anchor=is_anchor,
    )
    # Spark orders NaN above infinity, so this also rejects NaN.
    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    valid_df = deduplicate_by_key(
        embeddings.select(*input_cols), "vec_id", "embedding"
    ).filter(F.isnotnull("label") & is_finite)
    vector = F.transform("embedding", lambda component: F.floor(scale * component))
    return valid_df.select(
        "vec_id",
        "label",
        "anchor",
        *alias_columns(vector=vector, size=F.size("embedding")),
    )


def _mine_round(
    anchors: DataFrame, vectors: DataFrame, n_blocks: int, mining: MiningConfig
) -> DataFrame:
    candidates = vectors.select(
        "vec_id", "label", "vector", shard(F.lit(n_blocks), "vec_id").alias("block")
    )

    def search_all_blocks(
        queries: DataFrame,
        search_fn: Callable[..., Iterator[tuple]],
        columns: list[str],
    ) -> DataFrame:
        def search_block(block_queries: pa.Table, block: pa.Table) -> pa.Table:
            results = (
                search_fn(block_queries, block.sort_by("vec_id"), mining)
                if len(block_queries) and len(block)
                else ()
            )
            chunks = [
                np.empty((len(columns), 0), np.int64),
                *(np.broadcast_arrays(*result) for result in results),
            ]
            return pa.table(list(np.hstack(chunks)), columns)

        replicated = repartition_and_group(
            queries.withColumn("block", explode_shards(F.lit(n_blocks))), "block"
        )
        schema = ", ".join(f"{name} bigint" for name in columns)
        return replicated.cogroup(
            repartition_and_group(candidates, "block")
        ).applyInArrow(search_block, schema)

    anchors = anchors.selectExpr(
        "vec_id AS anchor_id", "label AS anchor_label", "vector AS anchor_vector"
    )
    block_positives = search_all_blocks(anchors, _positives_in_block, _POSITIVE_COLUMNS)
    positives = top_k_per_group(
        block_positives,
        ["anchor_id"],
        "positive_score",
        "positive_id",
        mining.positives,
    )
    positives_by_anchor = positives.groupBy("anchor_id").agg(
        F.collect_list(F.array(*_POSITIVE_COLUMNS)).alias("positives")
    )
    block_negatives = search_all_blocks(
        anchors.join(positives_by_anchor, "anchor_id"),
        _negatives_in_block,
        _NEGATIVE_COLUMNS,
    )
    triplets = top_k_per_group(
        block_negatives,
        ["anchor_id", "positive_id"],
        "negative_score",
        "negative_id",
        mining.negatives,
    )
    return triplets.select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def _positives_in_block(
    anchors: pa.Table, block: pa.Table, mining: MiningConfig
) -> Iterator[tuple]:
    """Yield each anchor's top-k rows with the same label. Rows with other labels are not scored."""
    anchor_labels, labels = _encode_labels(anchors, block)
    for label in np.intersect1d(anchor_labels, labels):
        label_anchors = anchors.filter(anchor_labels == label)
        label_rows = block.filter(labels == label)
        ids = label_rows["vec_id"].to_numpy()
        for anchor_id, scores in zip(
            label_anchors["anchor_id"].to_numpy(),
            _iter_anchor_scores(label_anchors, label_rows),
        ):
            top_indices = top_k_indices(scores, mining.positives + 1)
            top_indices = top_indices[ids[top_indices] != anchor_id][: mining.positives]
            yield anchor_id, ids[top_indices], scores[top_indices]


def _negatives_in_block(
    anchors: pa.Table, block: pa.Table, mining: MiningConfig
) -> Iterator[tuple]:
    """For each anchor and positive, yield the top-k rows with a different label in the positive's score range."""
    (anchor_labels, labels), ids = (
        _encode_labels(anchors, block),
        block["vec_id"].to_numpy(),
    )
    for label, positives, scores in zip(
        anchor_labels,
        anchors["positives"].to_pylist(),
        _iter_anchor_scores(anchors, block),
    ):
        ranges = [mining.score_range(score) for _, _, score in positives]
        candidate_indices = np.flatnonzero(
            (scores >= min(ranges)[0]) & (labels != label)
        )
        candidate_scores = scores[candidate_indices]
        for positive, (min_score, max_score) in zip(positives, ranges):
            in_range = candidate_indices[
                (candidate_scores >= min_score) & (candidate_scores <= max_score)
            ]
            top_indices = in_range[top_k_indices(scores[in_range], mining.negatives)]
            yield *positive, ids[top_indices], scores[top_indices]


def _encode_labels(anchors: pa.Table, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    labels = block["label"].combine_chunks().dictionary_encode()
    return (
        pc.index_in(anchors["anchor_label"], labels.dictionary)
        .fill_null(-1)
        .to_numpy(),
        labels.indices.to_numpy(),
    )


def _iter_anchor_scores(anchors: pa.Table, block: pa.Table) -> Iterator[np.ndarray]:
    """Yield each anchor's scores against all rows of the block."""
    columns = anchors["anchor_vector"], block["vector"]
    dimensions = max(pc.max(pc.list_value_length(column)).as_py() for column in columns)
    anchor_matrix, block_matrix = (_to_matrix(column, dimensions) for column in columns)
    packed = PackedVectors(block_matrix, max_norm_bound(anchor_matrix))
    batch_size = math.ceil(_SCORES_PER_BATCH / len(block))
    for start in range(0, len(anchor_matrix), batch_size):
        yield from packed.products(anchor_matrix[start : start + batch_size])


def _to_matrix(vectors: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    value_mask = (
        np.arange(dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    )
    matrix[value_mask] = pc.list_flatten(vectors).to_numpy()
    return matrix
