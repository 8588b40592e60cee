"""Manager communities: connected components of managers who share private leagues."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.components import find_connected_components
from touchline.operators.skew import (
    SaltingPlan,
    compute_shard_counts,
    assign_shards,
    repartition_and_group,
)
from touchline.operators.squads import MANAGER_KEY
from touchline.storage import checkpoint

MANAGERS_PER_SHARD = 200_000

_NODE_KEY = ["snapshot_id", "node"]
_TARGET_KEY = ["snapshot_id", "target"]
_LABELLED_SCHEMA = (
    "snapshot_id bigint, manager_id bigint, league_ids array<bigint>, node bigint"
)


def find_league_communities(
    managers: DataFrame, managers_per_shard: int = MANAGERS_PER_SHARD
) -> DataFrame:
    """Return each manager's community, identified by its lowest manager id, and the community's size.

    Components are first computed locally within each shard of a snapshot's managers, which fully
    resolves single-shard snapshots. Components from different shards that share a league are then
    merged by ``find_connected_components``.
    """
    private_leagues = F.filter(
        "leagues",
        lambda league: (league["league_type"] == "private") & league["id"].isNotNull(),
    )
    profiles = managers.select(
        *MANAGER_KEY, private_leagues["id"].alias("league_ids")
    ).distinct()
    shards = repartition_and_group(
        assign_shards(profiles, compute_shard_counts(managers, managers_per_shard)),
        "snapshot_id",
        "shard",
    )
    local_labels = checkpoint(shards.applyInArrow(_label_shard, _LABELLED_SCHEMA))
    # A league has at most one component per shard, so this join has no hot keys.
    league_nodes = local_labels.select(
        *_NODE_KEY, F.explode("league_ids").alias("league_id")
    ).distinct()
    min_nodes = league_nodes.groupBy("snapshot_id", "league_id").agg(
        F.min("node").alias("target")
    )
    cross_shard_edges = (
        league_nodes.join(min_nodes, ["snapshot_id", "league_id"])
        .filter("node > target")
        .select(*_NODE_KEY, "target")
    )

    local_components = (
        local_labels.groupBy(*_NODE_KEY)
        .count()
        .join(find_connected_components(cross_shard_edges), _NODE_KEY, "left")
        .withColumn("target", F.coalesce("target", "node"))
    )
    sizes = local_components.groupBy(*_TARGET_KEY).agg(
        F.sum("count").alias("community_size")
    )
    global_labels = SaltingPlan(local_components, _TARGET_KEY).join(
        local_components, sizes, _TARGET_KEY, spread_by=["node"]
    )
    labelled = SaltingPlan(local_labels, _NODE_KEY).join(
        local_labels, global_labels, _NODE_KEY
    )
    return labelled.selectExpr(*MANAGER_KEY, "target AS community_id", "community_size")


def _label_shard(profiles: pa.Table) -> pa.Table:
    """Run union-find on one shard, setting ``node`` to the lowest manager id in each local component."""
    managers = profiles["manager_id"].to_pylist()
    parent = {manager: manager for manager in managers}
    first_member = {}

    def find_root(manager: int) -> int:
        while parent[manager] != manager:
            parent[manager] = parent[parent[manager]]
            manager = parent[manager]
        return manager

    for manager, leagues in zip(managers, profiles["league_ids"].to_pylist()):
        for league in leagues or []:
            low, high = sorted(
                (
                    find_root(manager),
                    find_root(first_member.setdefault(league, manager)),
                )
            )
            parent[high] = low
    return profiles.select([*MANAGER_KEY, "league_ids"]).append_column(
        "node", pa.array(map(find_root, managers))
    )
