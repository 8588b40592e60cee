"""Frequent itemset mining over the players in current squads.

Each snapshot has its own minimum support, which MLlib's FP-growth cannot express. This module uses the
partition (SON) algorithm of Savasere, Omiecinski and Navathe (1995): an itemset that is frequent in a
snapshot is frequent in at least one shard of its squads, so one pass generates candidates per shard and
a second counts them across all shards.
"""

import functools
import operator
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.skew import (
    explode_shards,
    compute_shard_counts,
    assign_shards,
    repartition_and_group,
)
from touchline.operators.squads import get_current_squads
from touchline.storage import checkpoint

SQUADS_PER_SHARD = 100_000

_SETS_PER_BATCH = 10_000
_SHARD_COLUMNS = ["snapshot_id", "gw", "members", "needed", "shards", "shard"]
_SET_COUNTS_SCHEMA = ", ".join(
    [
        *[f"{name} bigint" for name in _SHARD_COLUMNS],
        "player_ids string",
        "squads bigint",
    ]
)


def mine_frequent_player_sets(
    picks: DataFrame,
    min_support_pct: int = 5,
    fewest_squads: int = 6,
    squads_per_shard: int = SQUADS_PER_SHARD,
) -> DataFrame:
    """Find all frequent sets of two or more players in the current squads.

    A set must appear in at least ``min_support_pct`` percent of squads and in at least ``fewest_squads`` squads.
    """
    current_squads = checkpoint(get_current_squads(picks))
    min_count = F.greatest(
        F.ceil(F.col("members") * min_support_pct / 100), F.lit(fewest_squads)
    )
    squads = assign_shards(
        current_squads,
        compute_shard_counts(current_squads, squads_per_shard).withColumn(
            "needed", min_count
        ),
    )
    single_shard_squads = squads.filter("shards = 1")
    multi_shard_squads = squads.filter("shards > 1")

    candidates = (
        repartition_and_group(multi_shard_squads, *_SHARD_COLUMNS)
        .applyInArrow(_mine_shard, _SET_COUNTS_SCHEMA)
        .drop("shard", "squads")
        .distinct()
        .withColumn("shard", explode_shards(F.col("shards")))
    )
    multi_shard_itemsets = (
        repartition_and_group(multi_shard_squads, *_SHARD_COLUMNS)
        .cogroup(repartition_and_group(candidates, *_SHARD_COLUMNS))
        .applyInArrow(_count_in_shard, _SET_COUNTS_SCHEMA)
        .groupBy("snapshot_id", "gw", "members", "needed", "player_ids")
        .agg(F.sum("squads").alias("squads"))
        .filter("squads >= needed")
    )
    single_shard_itemsets = (
        repartition_and_group(single_shard_squads, *_SHARD_COLUMNS)
        .applyInArrow(_mine_shard, _SET_COUNTS_SCHEMA)
        .select(*multi_shard_itemsets.columns)
    )
    return single_shard_itemsets.union(multi_shard_itemsets).selectExpr(
        "snapshot_id",
        "player_ids",
        "gw",
        "array_size(split(player_ids, ',')) AS set_size",
        "squads",
        "squads / members AS support",
    )


def _build_player_bitsets(squads: pa.Table, min_count: int) -> dict[str, int]:
    """Map each player in at least ``min_count`` squads to a bitset of those squads, in ascending id order."""
    player_lists = squads["players"].combine_chunks()
    ids, player_idx, counts = np.unique(
        player_lists.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    squads_by_player = np.split(
        player_lists.value_parent_indices().to_numpy()[np.argsort(player_idx)],
        counts.cumsum()[:-1],
    )

    def to_bitset(squad_idx: np.ndarray) -> int:
        return int.from_bytes(
            np.packbits(np.bincount(squad_idx, minlength=len(player_lists))).tobytes()
        )

    return {
        str(player_id): to_bitset(squad_idx)
        for player_id, squad_idx in zip(ids, squads_by_player)
        if len(squad_idx) >= min_count
    }


def _extensions(
    prefix: str, candidates: list[tuple[str, int]], min_count: int
) -> Iterator[tuple[str, int]]:
    """Extend ``prefix`` depth-first with ``candidates``, yielding each frequent itemset and its support count."""
    frequent = [
        (player_id, bitset)
        for player_id, bitset in candidates
        if bitset.bit_count() >= min_count
    ]
    for index, (player_id, bitset) in enumerate(frequent):
        if prefix:
            yield prefix + player_id, bitset.bit_count()
        next_candidates = [
            (other_id, bitset & other_bitset)
            for other_id, other_bitset in frequent[index + 1 :]
        ]
        yield from _extensions(f"{prefix}{player_id},", next_candidates, min_count)


def _mine_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lazily yield the itemsets that meet the snapshot's minimum support count, scaled to this shard's size."""
    squads = pa.Table.from_batches(batches)
    local_min_count = -(
        -squads["needed"][0].as_py() * len(squads) // squads["members"][0].as_py()
    )
    for itemsets in batched(
        _extensions(
            "",
            list(_build_player_bitsets(squads, local_min_count).items()),
            local_min_count,
        ),
        _SETS_PER_BATCH,
    ):
        shard_columns = {
            name: pa.repeat(squads[name][0], len(itemsets)) for name in _SHARD_COLUMNS
        }
        yield pa.record_batch(
            shard_columns | dict(zip(("player_ids", "squads"), zip(*itemsets)))
        )


def _count_in_shard(squads: pa.Table, nominated: pa.Table) -> pa.Table:
    """Count the squads in this shard that contain each candidate itemset in ``nominated``."""
    player_bitsets = _build_player_bitsets(squads, 1)

    def count_support(player_ids: str) -> int:
        bitsets = (
            player_bitsets.get(player_id, 0) for player_id in player_ids.split(",")
        )
        return functools.reduce(operator.and_, bitsets).bit_count()

    return nominated.append_column(
        "squads",
        pa.array(map(count_support, nominated["player_ids"].to_pylist()), pa.int64()),
    )
