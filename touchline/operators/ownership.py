"""Player ownership metrics: shares per gameweek, elite differentials and co-owned pairs."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import array_sum, alias_columns, coalesce_zero, total
from touchline.operators.calendar import get_next_gameweek
from touchline.operators.matches import TEAM_KEY
from touchline.operators.partitions import ITEMS_PER_ROW, repartition_by_rows
from touchline.operators.players import PLAYER_KEY, aggregate_season_stats, with_teams
from touchline.operators.schedule import summarize_upcoming_matches
from touchline.operators.selection import current_results, deduplicate_players
from touchline.operators.skew import SaltingPlan, compute_score_ranks
from touchline.operators.squads import (
    GAMEWEEK_KEY,
    MANAGER_KEY,
    SQUAD_KEY,
    get_current_squads,
    filter_picks_by_gameweeks,
    build_player_map,
    collect_player_sets,
)
from touchline.rules import NUM_STARTERS
from touchline.storage import checkpoint, saved

# 2^13 HyperLogLog registers give a standard error of about 1.2% and use at most 8 KB per player.
SKETCH_BITS = 13

_PAIR_COLUMNS = [
    *GAMEWEEK_KEY,
    "player_a",
    "player_b",
    "together",
    "squads",
    "pair_rank",
    "owners_a",
    "owners_b",
]
_PAIR_COUNTS_SCHEMA = ", ".join(f"{name} bigint" for name in _PAIR_COLUMNS)


def compute_ownership(picks: DataFrame) -> DataFrame:
    """Count the squads that own, start and captain each picked player per gameweek.

    ``effective_ownership`` weights each squad by the player's multiplier, so it can exceed 1.
    """
    squads = picks.groupBy(*SQUAD_KEY).agg(
        F.sort_array(F.collect_set(F.struct("slot", "player_id", "multiplier"))).alias(
            "places"
        ),
        F.collect_set(F.when(F.col("is_captain"), F.col("player_id"))).alias(
            "armbands"
        ),
    )
    # A player duplicated within a squad is counted once, in their first slot.
    is_first_slot = (
        F.array_position("players", F.col("player_id")) == F.col("index") + 1
    )
    aggregates = alias_columns(
        squads_counted=F.count_if(F.col("index") == 0),
        owners=F.count_if("holds"),
        starters=F.count_if(F.col("holds") & (F.col("slot") <= NUM_STARTERS)),
        captains=F.count_if(
            F.col("holds") & F.array_contains("armbands", F.col("player_id"))
        ),
        weight=total("multiplier"),
    )
    return (
        squads.withColumn("players", F.col("places.player_id"))
        .select(
            *GAMEWEEK_KEY,
            "players",
            "armbands",
            F.posexplode("places").alias("index", "place"),
        )
        .select("*", "place.*")
        .withColumn("holds", is_first_slot)
        .groupBy(*GAMEWEEK_KEY, "player_id")
        .agg(*aggregates)
        .withColumn(
            "squads", F.sum("squads_counted").over(Window.partitionBy(*GAMEWEEK_KEY))
        )
        .selectExpr(
            *GAMEWEEK_KEY,
            "player_id",
            "squads",
            "owners",
            "starters",
            "captains",
            "owners / squads AS ownership",
            "weight / squads AS effective_ownership",
        )
    )


def count_owners(squads: DataFrame) -> DataFrame:
    """Count each player's ``owners`` and the total ``squads`` per gameweek from ``collect_player_sets`` output."""
    return (
        squads.select(
            *GAMEWEEK_KEY, F.posexplode("players").alias("index", "player_id")
        )
        .groupBy(*GAMEWEEK_KEY, "player_id")
        .agg(
            F.count("*").alias("owners"),
            F.count_if(F.col("index") == 0).alias("squads"),
        )
        .withColumn("squads", F.sum("squads").over(Window.partitionBy(*GAMEWEEK_KEY)))
    )


def estimate_season_owners(picks: DataFrame) -> DataFrame:
    """Estimate the number of distinct managers who owned or captained each player during a season."""

    def estimate_distinct_count(manager_expr: str) -> Column:
        return coalesce_zero(
            F.hll_sketch_estimate(F.hll_sketch_agg(F.expr(manager_expr), SKETCH_BITS))
        )

    return picks.groupBy(*PLAYER_KEY).agg(
        estimate_distinct_count("manager_id").alias("owners"),
        estimate_distinct_count("if(is_captain, manager_id, NULL)").alias("captainers"),
        F.min("gw").alias("first_gw"),
        F.max("gw").alias("last_gw"),
    )


def captain_leaders(counts: DataFrame, players: DataFrame, top: int = 3) -> DataFrame:
    """Return the ``top`` players by ``captains`` count for each gameweek, with their names."""
    rank_window = Window.partitionBy(*GAMEWEEK_KEY).orderBy(
        F.desc("captains"), "player_id"
    )
    leaders = counts.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= top
    )
    leader_records = players.join(
        leaders.selectExpr("snapshot_id", "player_id AS id"),
        ["snapshot_id", "id"],
        "left_semi",
    )
    return leaders.join(
        deduplicate_players(leader_records), PLAYER_KEY, "left"
    ).selectExpr(
        *GAMEWEEK_KEY,
        "bigint(rank) AS captain_rank",
        "player_id",
        "web_name AS name",
        "captains",
    )


def compute_elite_differentials(
    picks: DataFrame, manager_gameweeks: DataFrame, one_in_n: int = 10
) -> DataFrame:
    """Compare current ownership between the top 1 / ``one_in_n`` of managers and the rest.

    Managers are ranked by total points before the current gameweek. Ties at the cutoff count as elite.
    """
    results_agg = F.collect_list(F.struct("gw", "net_points")).alias("results")
    points_history = (
        current_results(manager_gameweeks).groupBy(*MANAGER_KEY).agg(results_agg)
    )
    prior_points = array_sum(
        "results",
        lambda result: F.when(result["gw"] < F.col("gw"), result["net_points"]),
    )
    squad_totals = checkpoint(
        get_current_squads(picks)
        .join(points_history, MANAGER_KEY, "left")
        .select(*SQUAD_KEY, "players", prior_points.alias("total"))
    )
    cutoffs = (
        compute_score_ranks(squad_totals, ["snapshot_id"], "total")
        .filter((F.col("rank") - 1) * one_in_n < F.col("members"))
        .groupBy("snapshot_id")
        .agg(
            *alias_columns(
                bar=F.min("total"),
                elite=F.sum("tied"),
                others=F.max("members") - F.sum("tied"),
            )
        )
    )
    return (
        SaltingPlan(squad_totals)
        .join(squad_totals, cutoffs, ["snapshot_id"])
        .withColumn("player_id", F.explode("players"))
        .groupBy(*PLAYER_KEY, "gw", "elite", "others")
        .agg(
            F.expr("count_if(total >= bar) AS elite_owners"),
            F.expr("count_if(total < bar) AS other_owners"),
        )
        .withColumn("elite_share", F.try_divide("elite_owners", "elite"))
        .withColumn("other_share", F.try_divide("other_owners", "others"))
        .drop("elite", "others")
    )


def find_co_owned_pairs(
    picks: DataFrame, top: int = 20, fewest_squads: int = 2
) -> DataFrame:
    """Return each gameweek's ``top`` player pairs by exact co-occurrence count, with their lift.

    A gameweek's squads are collected in one task, which counts the pairs and emits only the top ones.
    Large gameweeks are split into parts, and their partial counts are summed before ranking.
    """
    picks = picks.dropna(subset=[*GAMEWEEK_KEY, "player_id"])
    squads = SaltingPlan(picks, GAMEWEEK_KEY).split(collect_player_sets(picks))
    grouped_squads = (
        repartition_by_rows(
            squads, *GAMEWEEK_KEY, "part", size=picks.count() // ITEMS_PER_ROW
        )
        .groupBy(*GAMEWEEK_KEY, "part", (F.col("parts") == 1).alias("whole"))
        .agg(F.collect_list("players").alias("squads"))
    )
    pair_counts = saved(
        grouped_squads.mapInArrow(
            partial(_count_pairs, top=top, fewest_squads=fewest_squads),
            _PAIR_COUNTS_SCHEMA,
        )
    )

    pair_key = [*GAMEWEEK_KEY, "player_a", "player_b"]
    partial_counts = pair_counts.filter("pair_rank IS NULL")
    owner_counts = (
        partial_counts.filter("player_a = player_b")
        .groupBy(*GAMEWEEK_KEY, F.col("player_a").alias("player_id"))
        .agg(*alias_columns(owners=F.sum("together"), squads=F.sum("squads")))
        .groupBy(*GAMEWEEK_KEY)
        .agg(
            F.sum("squads").alias("squads"),
            F.expr("map_from_entries(collect_list((player_id, owners))) AS owners"),
        )
    )
    rank_window = Window.partitionBy(*GAMEWEEK_KEY).orderBy(
        F.desc("together"), "player_a", "player_b"
    )
    merged_pairs = (
        repartition_by_rows(partial_counts.filter("player_a < player_b"), *pair_key)
        .groupBy(*pair_key)
        .agg(F.sum("together").alias("together"))
        .filter(F.col("together") >= fewest_squads)
        .withColumn("pair_rank", F.row_number().over(rank_window))
        .filter(F.col("pair_rank") <= top)
        .join(owner_counts, GAMEWEEK_KEY)
        .withColumns(
            {f"owners_{suffix}": F.expr(f"owners[player_{suffix}]") for suffix in "ab"}
        )
    )
    top_pairs = pair_counts.filter("pair_rank IS NOT NULL").unionByName(
        merged_pairs.drop("owners")
    )
    lift = F.expr("double(together) * squads / (double(owners_a) * owners_b) AS lift")
    return top_pairs.select(
        *GAMEWEEK_KEY, "pair_rank", "player_a", "player_b", "together", lift
    )


def _count_pairs(
    batches: Iterator[pa.RecordBatch], top: int, fewest_squads: int
) -> Iterator[pa.RecordBatch]:
    """Yield ranked top pairs for unsplit (``whole``) gameweeks, and unranked partial counts of all pairs otherwise.

    Partial counts include one self-pair per player, where ``together`` is the player's owner count and
    ``squads`` is the number of squads that list the player first.
    """
    for batch in batches:
        ranked_pairs = []
        for *key, is_unsplit, squads in zip(
            *(batch[name] for name in (*GAMEWEEK_KEY, "whole", "squads"))
        ):
            key, squad_sizes = [
                value.as_py() for value in key
            ], squads.values.value_lengths().to_numpy()
            ids, player_idx, owner_counts = np.unique(
                squads.values.flatten().to_numpy(),
                return_inverse=True,
                return_counts=True,
            )
            squad_idx = np.repeat(np.arange(len(squad_sizes)), squad_sizes)
            if is_unsplit.as_py():
                a, b, pair_counts = _find_top_pairs(
                    squad_idx, player_idx, owner_counts, top, fewest_squads
                )
                metrics = (np.arange(len(a)) + 1, owner_counts[a], owner_counts[b])
                ranked_pairs.append(
                    np.stack(
                        np.broadcast_arrays(
                            *key,
                            ids[a],
                            ids[b],
                            pair_counts,
                            len(squad_sizes),
                            *metrics,
                        )
                    )
                )
            else:
                (a, b, pair_counts), first_player_idx = (
                    _compute_cooccurrences(squad_idx, player_idx),
                    player_idx[np.cumsum(squad_sizes) - squad_sizes],
                )
                for columns in (
                    (ids[a], ids[b], pair_counts, 0),
                    (
                        ids,
                        ids,
                        owner_counts,
                        np.bincount(first_player_idx, None, len(ids)),
                    ),
                ):
                    yield _to_counts_batch(
                        np.stack(np.broadcast_arrays(*key, *columns))
                    )
        if ranked_pairs:
            yield _to_counts_batch(np.concatenate(ranked_pairs, axis=1))


def _to_counts_batch(columns: np.ndarray) -> pa.RecordBatch:
    null_columns = [pa.nulls(columns.shape[1], pa.int64())] * (
        len(_PAIR_COLUMNS) - len(columns)
    )
    return pa.record_batch([*columns, *null_columns], names=_PAIR_COLUMNS)


def _find_top_pairs(
    squad_idx: np.ndarray,
    player_idx: np.ndarray,
    owner_counts: np.ndarray,
    top: int,
    min_count: int,
) -> np.ndarray:
    """Return the ``top`` pairs from ``_compute_cooccurrences`` that reach ``min_count``, most frequent first.

    A first pass over a few of the most-owned players raises the threshold, so most pairs are never
    generated. A pair's count cannot exceed either player's owner count, so players below the threshold
    can be pruned.
    """

    def rank_candidate_pairs(candidate_mask: np.ndarray) -> np.ndarray:
        pairs = _compute_cooccurrences(
            squad_idx[candidate_mask[player_idx]],
            player_idx[candidate_mask[player_idx]],
        )
        top_idx = np.argsort(-pairs[2], kind="stable")[:top]
        return pairs[:, top_idx[pairs[2, top_idx] >= min_count]]

    # Use enough players to generate about 2 * top pairs.
    initial_counts = rank_candidate_pairs(
        owner_counts >= np.sort(owner_counts)[-2 * math.isqrt(top) - 3 :][0]
    )[2]
    return rank_candidate_pairs(
        owner_counts
        >= (initial_counts[-1] if 0 < top == len(initial_counts) else min_count)
    )


def _compute_cooccurrences(squad_idx: np.ndarray, player_idx: np.ndarray) -> np.ndarray:
    """Return a 3 x N array with the two player indices and the squad count of each co-occurring pair.

    The inputs are parallel arrays and must be sorted by squad, then by player.
    """
    num_following = (
        np.cumsum(np.bincount(squad_idx))[squad_idx] - np.arange(len(squad_idx)) - 1
    )
    left = np.repeat(np.arange(len(squad_idx)), num_following)
    num_players = player_idx.max(initial=0) + 1
    right = (
        left
        + 1
        + np.arange(len(left))
        - (np.cumsum(num_following) - num_following)[left]
    )
    encoded_pairs, pair_counts = np.unique(
        player_idx[left] * num_players + player_idx[right], return_counts=True
    )
    return np.stack([*np.divmod(encoded_pairs, num_players), pair_counts])


def player_outlook(
    players: DataFrame,
    teams: DataFrame,
    gameweeks: DataFrame,
    fixtures: DataFrame,
    appearances: DataFrame,
    picks: DataFrame,
    weeks_back: int = 4,
    weeks_ahead: int = 3,
) -> DataFrame:
    """Build the transfer planning table: name, price, recent points, upcoming matches and last gameweek's ownership."""
    next_gameweek = get_next_gameweek(gameweeks)
    recent_appearances = appearances.join(next_gameweek, "snapshot_id").filter(
        (F.col("next_gw") - F.col("gw")).between(1, weeks_back)
    )
    last_squads = collect_player_sets(
        filter_picks_by_gameweeks(
            picks, next_gameweek.withColumn("gw", F.col("next_gw") - 1)
        )
    )
    ownership_lookup = build_player_map(
        count_owners(last_squads), GAMEWEEK_KEY, F.col("owners") / F.col("squads")
    )
    return (
        with_teams(players.join(next_gameweek, "snapshot_id", "left_semi"), teams)
        .join(aggregate_season_stats(recent_appearances), PLAYER_KEY, "left")
        .join(
            summarize_upcoming_matches(fixtures, gameweeks, weeks_ahead),
            TEAM_KEY,
            "left",
        )
        .join(ownership_lookup, "snapshot_id", "left")
        .selectExpr(
            *PLAYER_KEY,
            "full_name AS name",
            "now_cost",
            "coalesce(total_points, 0) AS recent_points",
            "coalesce(matches, 0) AS matches",
            "mean_difficulty",
            "if(by_player IS NULL, NULL, coalesce(try_element_at(by_player, player_id), 0)) AS ownership",
        )
    )
