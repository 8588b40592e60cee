"""Estimate each team's final position probabilities by Monte Carlo simulation of the remaining season.

Spark computes the current standings, shards each snapshot's trials across tasks, and aggregates the
final position counts. Expected points are computed exactly, without simulation.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import alias_columns, coalesce_zero
from touchline.operators.matches import (
    TEAM_KEY,
    by_side,
    get_match_results,
    filter_unfinished_fixtures,
    aggregate_results,
    explode_fixture_sides,
)
from touchline.operators.selection import get_listed_teams
from touchline.operators.skew import explode_shards, repartition_by_keys
from touchline.rules import DRAW_POINTS, WIN_POINTS

# A team's mean goals by fixture difficulty. Any other rating falls back to the neutral difficulty.
MEAN_GOALS = {difficulty: 2.4 - 0.35 * difficulty for difficulty in range(1, 6)}
NEUTRAL_DIFFICULTY = 3

# With this many trials, an error of 0.03 in a probability would be over six standard deviations.
NUM_TRIALS = 12_000
_TRIALS_PER_SHARD = 4000

# The probability of more goals than this is negligible at double precision.
_MAX_GOALS = 40

# Lookup tables by home goal margin. Each entry packs a team's gain as (points << _POINTS_SHIFT) + goal difference.
_POINTS_SHIFT = 32
_MAX_MARGIN = 2 * _MAX_GOALS
_MARGINS = np.arange(-_MAX_MARGIN, _MAX_MARGIN + 1)
_HOME_INCREMENTS = (
    (WIN_POINTS * (_MARGINS > 0) + DRAW_POINTS * (_MARGINS == 0)) << _POINTS_SHIFT
) + _MARGINS
_AWAY_INCREMENTS = _HOME_INCREMENTS[::-1].copy()

_POSITION_COUNTS_SCHEMA = (
    "snapshot_id bigint, team_id bigint, position bigint, times bigint"
)


def simulate_final_positions(
    fixtures: DataFrame, teams: DataFrame, trials: int = NUM_TRIALS, seed: int = 0
) -> DataFrame:
    """Return one row per listed team and ``position``, with its ``probability`` and the team's ``expected_points``.

    Finished matches keep their results. In all others, each team's goals are sampled from a Poisson
    distribution with the ``MEAN_GOALS`` for its difficulty. Teams are ranked by points, goal difference and
    team list order. Sampling depends only on ``seed`` and the snapshot's own rows, so results are reproducible.
    """
    difficulty_columns = ("team_h_difficulty", "team_a_difficulty")
    remaining_fixtures = filter_unfinished_fixtures(fixtures).withColumns(
        {
            name: F.when(F.col(name).isin(*MEAN_GOALS), F.col(name)).otherwise(
                NEUTRAL_DIFFICULTY
            )
            for name in difficulty_columns
        }
    )
    points_lookup = F.lit(
        [
            [
                _expected_match_points(team_mean, opponent_mean)
                for opponent_mean in MEAN_GOALS.values()
            ]
            for team_mean in MEAN_GOALS.values()
        ]
    )
    remaining_points = F.sum(
        points_lookup[F.col("difficulty") - 1][
            by_side(*difficulty_columns[::-1]) - 1
        ].cast("decimal(20,18)")
    )
    remaining_points_df = (
        explode_fixture_sides(remaining_fixtures)
        .groupBy(*TEAM_KEY)
        .agg(remaining_points.cast("double").alias("to_come"))
    )
    standings = get_listed_teams(teams).join(
        aggregate_results(get_match_results(fixtures), *TEAM_KEY), TEAM_KEY, "left"
    )
    standings = standings.fillna(0, ["pts", "gd"])

    def collect_by_snapshot(df: DataFrame, name: str, *fields: str) -> DataFrame:
        return df.groupBy("snapshot_id").agg(
            F.sort_array(F.collect_list(F.struct(*fields))).alias(name)
        )

    num_shards = math.ceil(trials / _TRIALS_PER_SHARD)
    shard_inputs = (
        collect_by_snapshot(standings, "teams", "team_ord", "team_id", "pts", "gd")
        .join(
            collect_by_snapshot(
                remaining_fixtures, "matches", "team_h", "team_a", *difficulty_columns
            ),
            "snapshot_id",
            "left",
        )
        .withColumn("shard", explode_shards(F.lit(num_shards)))
        .select(
            "snapshot_id",
            F.xxhash64(F.lit(seed), "snapshot_id", "shard").alias("seed"),
            "teams",
            "matches",
        )
    )
    shard_results = repartition_by_keys(shard_inputs, "seed").mapInArrow(
        _simulate_shards, _POSITION_COUNTS_SCHEMA
    )
    position_counts = shard_results.groupBy(*TEAM_KEY, "position").agg(
        F.sum("times").alias("times")
    )
    forecast_columns = alias_columns(
        probability=F.col("times") / (num_shards * _TRIALS_PER_SHARD),
        expected_points=F.col("pts") + coalesce_zero("to_come"),
    )
    return position_counts.join(
        standings.join(remaining_points_df, TEAM_KEY, "left"), TEAM_KEY
    ).select(*TEAM_KEY, "position", *forecast_columns)


def _expected_match_points(team_mean: float, opponent_mean: float) -> float:
    """Return a team's expected points from one match, given both teams' mean goals."""
    team_pmf, opponent_pmf = (
        np.exp(-mean) * np.cumprod([1, *mean / np.arange(1, _MAX_GOALS)])
        for mean in (team_mean, opponent_mean)
    )
    return float(
        WIN_POINTS * team_pmf[1:] @ opponent_pmf.cumsum()[:-1]
        + DRAW_POINTS * team_pmf @ opponent_pmf
    )


def _simulate_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in (row for batch in batches for row in batch.to_pylist()):
        team_ids = [team["team_id"] for team in shard["teams"]]
        counts = _count_final_positions(
            shard["teams"], shard["matches"] or [], shard["seed"]
        )
        team_idx, position_idx = np.divmod(np.arange(len(counts)), len(team_ids))
        keys = {
            "snapshot_id": np.full(len(counts), shard["snapshot_id"]),
            "team_id": np.take(team_ids, team_idx),
        }
        yield pa.record_batch({**keys, "position": position_idx + 1, "times": counts})


def _count_final_positions(
    teams: list[dict], matches: list[dict], seed: int
) -> np.ndarray:
    """Simulate one shard's trials and return the finish counts as a flattened (team, position) array."""
    rng = np.random.default_rng(seed % 2**64)
    index_by_team = {team["team_id"]: idx for idx, team in enumerate(teams)}
    # With no matches remaining the outcome is deterministic, so run one trial and scale its counts.
    trials = _TRIALS_PER_SHARD if matches else 1
    packed_totals = np.zeros((len(teams), trials), np.int64)
    for match in matches:
        margin, away_goals = (
            rng.poisson(MEAN_GOALS[match[f"team_{side}_difficulty"]], trials)
            for side in "ha"
        )
        margin -= away_goals
        margin += _MAX_MARGIN
        for team_id, increments in (
            (match["team_h"], _HOME_INCREMENTS),
            (match["team_a"], _AWAY_INCREMENTS),
        ):
            if team_id in index_by_team:
                packed_totals[index_by_team[team_id]] += increments.take(
                    margin, mode="clip"
                )
    simulated_points = (packed_totals + (1 << _POINTS_SHIFT - 1)) >> _POINTS_SHIFT
    points, goal_diffs = (
        np.array([[team[name]] for team in teams]) for name in ("pts", "gd")
    )
    rankings = _rank_teams_by_trial(
        points + simulated_points,
        goal_diffs + (packed_totals - (simulated_points << _POINTS_SHIFT)),
    )
    counts = np.bincount(
        (rankings * len(teams) + np.arange(len(teams))).ravel(),
        minlength=len(teams) ** 2,
    )
    return counts * (_TRIALS_PER_SHARD // trials)


def _rank_teams_by_trial(points: np.ndarray, goal_diffs: np.ndarray) -> np.ndarray:
    """Return each trial's team indices from first to last place, given arrays of shape (teams, trials)."""
    team_bits = len(points).bit_length()
    goal_diff_bits = (int(goal_diffs.max()) - int(goal_diffs.min())).bit_length()
    if int(points.max()).bit_length() + goal_diff_bits + team_bits > 62:
        return np.lexsort((-goal_diffs.T, -points.T))
    # Packing all three criteria into one integer sort key is several times faster than lexsort.
    sort_keys = (
        (-points << goal_diff_bits) + (goal_diffs.max() - goal_diffs) << team_bits
    ) + np.arange(len(points))[:, None]
    return np.sort(np.ascontiguousarray(sort_keys.T)) & (1 << team_bits) - 1
