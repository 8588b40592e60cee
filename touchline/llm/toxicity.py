"""Score texts for toxicity with a sparse logistic model over hashed word features.

Training uses FTRL-proximal (``touchline.llm.ftrl``) with iterative parameter mixing, as in McDonald et al.,
"Distributed Training Strategies for the Structured Perceptron" (2010). Examples are partitioned into shards
of bounded size. In each epoch, every shard trains from the same accumulators and the updates are averaged.
Only the accumulators, two numbers per hash bucket, are collected to the driver.

A long text hits a large fraction of all buckets and would pick up weights through hash collisions alone.
To prevent this, each weight that is nonzero after L1 regularization is keyed by the full hash code of its
bucket's most frequent feature.
"""

import dataclasses
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.columns import alias_columns, total
from touchline.llm.batches import (
    map_slices,
    find_run_starts,
    slice_batches,
    limit_arrow_batch_size,
)
from touchline.llm.corpus import prepare_documents
from touchline.llm.ftrl import Ftrl, sigmoid
from touchline.llm.word_features import WordFeatures
from touchline.operators.selection import get_latest_records
from touchline.operators.skew import shard, repartition_and_group
from touchline.storage import scratch_tables

SHARD_BYTES = 12 << 20

# Updates are encoded as fixed-point integers in this unit, so their sum does not depend on task completion order.
_FIXED_POINT_UNIT = 2.0**-24
_NUM_STRIPES = 256
_STRIPE_SCHEMA = "stripe int, change binary"


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model of feature hash ``codes`` and their ``weights``: usually a few hundred, at most one per bucket."""

    features: WordFeatures
    codes: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        codes, offsets = self.features.of(texts)
        weight_indices = (
            pc.index_in(codes, pa.array(self.codes)).fill_null(-1).to_numpy()
        )
        return sigmoid(
            np.add.reduceat(np.append(self.weights, 0)[weight_indices], offsets[:-1])
        )


def fit_toxicity(
    examples: DataFrame,
    features: WordFeatures = WordFeatures(),
    optimizer: Ftrl = Ftrl(),
    epochs: int = 4,
    shard_bytes: int = SHARD_BYTES,
) -> ToxicityModel:
    """Train on the full ``text`` of every row whose ``toxic`` label is 0 or 1, in shards of about ``shard_bytes``.

    Examples are deduplicated by text and label, so a widely copied text does not dominate training.
    Null text is treated as empty, other columns are ignored, and the model is independent of row order
    and partitioning. With no examples, the model scores every text 0.5.
    """
    spark = examples.sparkSession
    input_columns = alias_columns(
        text=F.coalesce(F.col("text").cast("string"), F.lit("")),
        toxic=F.col("toxic").cast("double"),
    )
    accumulators = np.zeros((2, features.buckets))
    with limit_arrow_batch_size(spark), scratch_tables(spark) as save:
        deduplicated = save(
            examples.select(*input_columns).filter("toxic IN (0, 1)").distinct()
        )
        num_shards = max(
            math.ceil(
                deduplicated.agg(total(F.octet_length("text"))).first()[0] / shard_bytes
            ),
            1,
        )
        for epoch in range(epochs):
            with_sort_key = deduplicated.withColumn(
                "turn", F.xxhash64(F.lit(epoch), "text", "toxic")
            )
            broadcast_state = spark.sparkContext.broadcast(accumulators)
            updates = _compute_shard_updates(
                with_sort_key.withColumn("shard", shard(F.lit(num_shards), "turn")),
                broadcast_state,
                features,
                optimizer,
            )
            stripes = (
                save(_sum_updates(updates))
                .toArrow()
                .sort_by("stripe")["change"]
                .to_pylist()
            )
            broadcast_state.destroy()
            if stripes:
                accumulators = accumulators + np.frombuffer(
                    b"".join(stripes), np.int64
                ).reshape(accumulators.shape) * (_FIXED_POINT_UNIT / num_shards)
        weights = optimizer.weights(*accumulators)
        codes = _find_most_frequent_codes(
            deduplicated, features, np.flatnonzero(weights)
        )
    return ToxicityModel(features, codes, weights[features.bucket(codes)])


def _compute_shard_updates(
    examples: DataFrame,
    broadcast_state: Broadcast,
    features: WordFeatures,
    optimizer: Ftrl,
) -> DataFrame:
    """Train one pass per shard from ``broadcast_state`` and return the accumulator updates, split into stripes."""

    def iter_labelled_features(
        shard_table: pa.Table,
    ) -> Iterator[tuple[np.ndarray, int]]:
        for batch in slice_batches(shard_table.sort_by("turn").to_batches()):
            codes, offsets = features.of(batch["text"])
            for buckets, label in zip(
                np.split(features.bucket(codes), offsets[1:-1]),
                batch["toxic"].to_pylist(),
            ):
                yield buckets[find_run_starts(buckets)], label

    def train_shard(shard_table: pa.Table) -> pa.Table:
        accumulators = broadcast_state.value.copy()
        optimizer.learn(*accumulators, iter_labelled_features(shard_table))
        stripes = np.array_split(
            np.rint(
                (accumulators - broadcast_state.value).ravel() / _FIXED_POINT_UNIT
            ).astype(np.int64),
            _NUM_STRIPES,
        )
        return pa.table(
            {
                "stripe": np.arange(_NUM_STRIPES, dtype=np.int32),
                "change": [stripe.tobytes() for stripe in stripes],
            }
        )

    return repartition_and_group(examples, "shard").applyInArrow(
        train_shard, _STRIPE_SCHEMA
    )


def _sum_updates(updates: DataFrame) -> DataFrame:
    """Sum the updates by stripe. Each task holds only running totals, regardless of the number of shards."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        totals = {}
        for batch in batches:
            for stripe, update in zip(
                batch["stripe"].to_pylist(), batch["change"].to_pylist()
            ):
                totals[stripe] = totals.get(stripe, 0) + np.frombuffer(update, np.int64)
        yield [list(totals), [update.tobytes() for update in totals.values()]]

    return map_slices(
        updates.repartition("stripe"), sum_partition, _STRIPE_SCHEMA, "change"
    )


def _find_most_frequent_codes(
    examples: DataFrame, features: WordFeatures, buckets: np.ndarray
) -> np.ndarray:
    """Return the hash code with the highest document frequency in each of ``buckets``."""

    def count_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        bucket_mask = np.bincount(buckets, minlength=features.buckets) > 0
        for batch in batches:
            codes, _ = features.of(batch["text"])
            codes, counts = np.unique(
                codes[bucket_mask[features.bucket(codes)]], return_counts=True
            )
            yield [features.bucket(codes), codes, counts]

    partial_counts = map_slices(
        examples.select("text"), count_codes, "bucket bigint, code bigint, texts bigint"
    )
    code_counts = partial_counts.groupBy("bucket", "code").agg(
        F.sum("texts").alias("texts")
    )
    return np.sort(
        get_latest_records(code_counts, ["bucket"], "texts", "code")
        .select("code")
        .toArrow()["code"]
        .to_numpy()
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Compute each document's ``score`` from 0 to 1 using only its text. Text without words is scored by the intercept.

    Null text is treated as empty and long text is not truncated. Rows with a null id are dropped, rows are
    deduplicated by id, other columns are ignored, and empty input returns no rows (``touchline.llm.corpus``).
    """
    broadcast_params = documents.sparkSession.sparkContext.broadcast(
        (model.codes, model.weights)
    )
    features = model.features

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        local_model = ToxicityModel(features, *broadcast_params.value)
        return (
            [batch["doc_id"], local_model.scores(batch["text"])] for batch in batches
        )

    return map_slices(
        prepare_documents(documents), score_batches, "doc_id bigint, score double"
    )


def write_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Save ``model`` as a new single-row Parquet table, so that later corpora can be scored without labels."""
    row = (
        *dataclasses.astuple(model.features),
        model.codes.tolist(),
        model.weights.tolist(),
    )
    schema = "bits int, patterns array<array<int>>, stems array<int>, codes array<bigint>, weights array<double>"
    spark.createDataFrame([row], schema).write.parquet(path)


def read_model(spark: SparkSession, path: str) -> ToxicityModel:
    """Load the model that ``write_model`` saved at ``path``."""
    row = spark.read.parquet(path).first()
    features = WordFeatures(row.bits, tuple(map(tuple, row.patterns)), tuple(row.stems))
    return ToxicityModel(
        features, np.array(row.codes, int), np.array(row.weights, float)
    )
