"""Select the highest-scoring valid squad within budget, with a guaranteed optimality gap.

Spark aggregates player histories and prunes dominated players. The remaining few hundred candidates
per snapshot are solved by branch and bound with a Lagrangian relaxation of the budget constraint.
"""

from collections import Counter
from collections.abc import Callable, Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.players import PLAYER_KEY, aggregate_season_stats
from touchline.operators.selection import deduplicate_players
from touchline.operators.skew import repartition_and_group
from touchline.rules import (
    BUDGET,
    SQUAD_POSITION_QUOTAS,
    SQUAD_SIZE,
    MAX_PLAYERS_PER_TEAM,
)


class Candidate(NamedTuple):
    player_id: int
    element_type: int
    team: int
    now_cost: int
    total_points: int


Squad = frozenset[Candidate]


def select_best_squad(
    players: DataFrame,
    appearances: DataFrame,
    budget: int = BUDGET,
    tolerance: float = 0.02,
) -> DataFrame:
    """Return one squad per feasible snapshot, with points within a relative ``tolerance`` of the optimum."""
    valid_players = deduplicate_players(players).filter(
        F.col("element_type").isin(*SQUAD_POSITION_QUOTAS)
    )
    # Players with the same team, position and price are interchangeable, and a squad can hold only a few of them.
    peer_window = Window.partitionBy("snapshot_id", "team", "element_type", "now_cost")
    candidates = (
        aggregate_season_stats(appearances)
        .join(valid_players.filter("team IS NOT NULL AND now_cost > 0"), PLAYER_KEY)
        .withColumn(
            "place",
            F.row_number().over(
                peer_window.orderBy(F.desc("total_points"), "player_id")
            ),
        )
        .filter(F.col("place") <= MAX_PLAYERS_PER_TEAM)
        .select("snapshot_id", *Candidate._fields)
    )

    def solve_snapshot(snapshot_table: pa.Table) -> pa.Table:
        pool = [
            Candidate(**row)
            for row in snapshot_table.select(Candidate._fields).to_pylist()
        ]
        squad = _branch_and_bound(sorted(pool), budget, tolerance) or ()
        return snapshot_table.filter([candidate in squad for candidate in pool])

    return (
        repartition_and_group(candidates, "snapshot_id")
        .applyInArrow(solve_snapshot, candidates.schema.toNullable())
        .groupBy("snapshot_id")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list("player_id")).cast("array<string>"), ","
            ).alias("player_ids"),
            F.sum("now_cost").alias("cost"),
            F.sum("total_points").alias("points"),
        )
    )


def _total_cost(squad: Iterable[Candidate]) -> int:
    return sum(player.now_cost for player in squad)


def _total_points(squad: Iterable[Candidate]) -> int:
    return sum(player.total_points for player in squad)


def _branch_and_bound(
    candidates: list[Candidate], budget: int, tolerance: float
) -> Squad | None:
    """Branch on one player at a time until no upper bound exceeds the best squad by more than the tolerance."""
    best_squad = None
    branches = [(candidates, frozenset())]
    while branches:
        pool, fixed = branches.pop()
        bracket = _bracket_budget(pool, fixed, budget)
        if bracket is None:
            continue
        affordable, expensive = bracket
        best_squad = (
            affordable
            if best_squad is None
            else max(best_squad, affordable, key=_total_points)
        )
        if expensive == affordable:
            continue
        remaining_budget = budget - _total_cost(affordable)
        upper_bound = _total_points(affordable) + (
            _total_points(expensive) - _total_points(affordable)
        ) * remaining_budget // (_total_cost(expensive) - _total_cost(affordable))
        if upper_bound - tolerance * abs(upper_bound) > _total_points(best_squad):
            branch_player = max(
                sorted(expensive - affordable), key=lambda player: player.now_cost
            )
            remaining_pool = [player for player in pool if player != branch_player]
            branches += [
                (remaining_pool, fixed),
                (remaining_pool, fixed | {branch_player}),
            ]
    return best_squad


def _bracket_budget(
    pool: list[Candidate], fixed: Squad, budget: int
) -> tuple[Squad, Squad] | None:
    """Return the adjacent squads on either side of the budget on the upper convex hull of (cost, points).

    No squad lies above the line between them. They are equal if the budget constraint is not binding.
    """
    expensive = _find_max_weight_squad(pool, fixed, lambda player: player.total_points)
    if expensive is None or _total_cost(expensive) <= budget:
        return expensive and (expensive, expensive)
    affordable = _find_max_weight_squad(pool, fixed, lambda player: -player.now_cost)
    if _total_cost(affordable) > budget:
        return None
    while True:
        points_delta, cost_delta = _total_points(expensive) - _total_points(
            affordable
        ), _total_cost(expensive) - _total_cost(affordable)
        intermediate = _find_max_weight_squad(
            pool,
            fixed,
            lambda player: player.total_points * cost_delta
            - player.now_cost * points_delta,
        )
        if (_total_points(intermediate) - _total_points(affordable)) * cost_delta <= (
            _total_cost(intermediate) - _total_cost(affordable)
        ) * points_delta:
            return affordable, expensive
        affordable, expensive = (
            (intermediate, expensive)
            if _total_cost(intermediate) <= budget
            else (affordable, intermediate)
        )


def _find_max_weight_squad(
    pool: list[Candidate], fixed: Squad, weight_fn: Callable[[Candidate], int]
) -> Squad | None:
    """Return the maximum-weight valid squad that includes ``fixed``, ignoring the budget.

    Each player is an edge from their position to their team, reversed once the player is selected. As in
    min-cost flow, each iteration follows the maximum-weight augmenting path from a position with an open
    slot to a team below its player limit.
    """
    edges = {
        player: (
            ("type", player.element_type),
            ("team", player.team),
            weight_fn(player),
        )
        for player in pool
    }
    squad = set(fixed)
    while len(squad) < SQUAD_SIZE:
        position_counts, team_counts = Counter(
            player.element_type for player in squad
        ), Counter(player.team for player in squad)
        path_weights = {
            ("type", position): 0
            for position, quota in SQUAD_POSITION_QUOTAS.items()
            if position_counts[position] < quota
        }
        predecessors, improved = {}, True
        while improved:
            improved = False
            for player, (source, target, edge_weight) in edges.items():
                if source in path_weights and (
                    target not in path_weights
                    or path_weights[source] + edge_weight > path_weights[target]
                ):
                    path_weights[target], predecessors[target], improved = (
                        path_weights[source] + edge_weight,
                        player,
                        True,
                    )
        node = max(
            (
                target
                for target in path_weights
                if target[0] == "team" and team_counts[target[1]] < MAX_PLAYERS_PER_TEAM
            ),
            key=path_weights.get,
            default=None,
        )
        if node is None:
            return None
        while node in predecessors:
            player = predecessors[node]
            node, target, edge_weight = edges[player]
            edges[player] = (target, node, -edge_weight)
            squad ^= {player}
    return frozenset(squad)
