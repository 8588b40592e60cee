"""Team ratings. Each snapshot is a small, independent problem, so Spark solves them in parallel.

The solvers receive matches pre-aggregated by team pair, so their input is bounded by the league size.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import batched, count, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import alias_columns, coalesce_zero
from touchline.operators.matches import (
    TEAM_KEY,
    get_match_results,
    filter_unfinished_fixtures,
    filter_scored_fixtures,
    aggregate_results,
)
from touchline.operators.selection import get_listed_teams
from touchline.operators.skew import repartition_by_keys, repartition_and_group

ELO_INITIAL_RATING = 1500.0
ELO_HOME_ADVANTAGE = 60
ELO_SCALE = 400
ELO_K_FACTOR = 20

_ELO_COLUMNS = [*TEAM_KEY, "matches", "rating", "peak"]
_ROWS_PER_BATCH = 10_000
_NEWTON_TOLERANCE = 1e-10
# The fit converges within about 50 iterations for any goal count, so reaching this limit means it has stalled.
_STALLED_AFTER_STEPS = 1000


def _filter_ratable_fixtures(fixtures: DataFrame, teams: DataFrame) -> DataFrame:
    """Return the fixtures that have a score and are between two different listed teams."""
    valid_fixtures = filter_scored_fixtures(fixtures).filter("team_h <> team_a")
    for team_column in ("team_h", "team_a"):
        valid_fixtures = valid_fixtures.join(
            teams.select("snapshot_id", F.col("id").alias(team_column)),
            ["snapshot_id", team_column],
            "left_semi",
        )
    return valid_fixtures


def compute_elo_ratings(fixtures: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute each team's final and peak Elo rating, processing the season's matches in kickoff order.

    Elo updates are sequential, so Spark sorts the matches and each task streams through them, keeping
    only one league's ratings in memory.
    """
    ratings = (
        repartition_by_keys(_filter_ratable_fixtures(fixtures, teams), "snapshot_id")
        .sortWithinPartitions("snapshot_id", F.asc_nulls_last("kickoff_time"), "ord")
        .selectExpr(
            "snapshot_id",
            "team_h",
            "team_a",
            "(sign(team_h_score - team_a_score) + 1) / 2 AS result",
        )
        .mapInArrow(
            _compute_elo_batches,
            "snapshot_id bigint, team_id bigint, matches bigint, rating double, peak double",
        )
    )
    all_team_ratings = (
        get_listed_teams(teams).join(ratings, TEAM_KEY, "left").select(*_ELO_COLUMNS)
    )
    return all_team_ratings.fillna(
        {"matches": 0, "rating": ELO_INITIAL_RATING, "peak": ELO_INITIAL_RATING}
    )


def _compute_elo_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    matches = (match for batch in batches for match in zip(*batch.to_pydict().values()))
    seasons = groupby(matches, key=lambda match: match[0])
    ratings = (
        (snapshot_id, *team_rating)
        for snapshot_id, season in seasons
        for team_rating in _compute_season_elo(season)
    )
    for rows in batched(ratings, _ROWS_PER_BATCH):
        yield pa.record_batch(dict(zip(_ELO_COLUMNS, zip(*rows))))


def _compute_season_elo(
    matches: Iterator[tuple],
) -> list[tuple[int, int, float, float]]:
    match_counts = defaultdict(int)
    ratings = defaultdict(lambda: ELO_INITIAL_RATING)
    peaks = defaultdict(lambda: ELO_INITIAL_RATING)
    for _, home, away, result in matches:
        expected = 1 / (
            1 + 10 ** ((ratings[away] - ratings[home] - ELO_HOME_ADVANTAGE) / ELO_SCALE)
        )
        home_delta = ELO_K_FACTOR * (result - expected)
        for team, delta in ((home, home_delta), (away, -home_delta)):
            match_counts[team] += 1
            ratings[team] += delta
            peaks[team] = max(peaks[team], ratings[team])
    return [
        (team, match_counts[team], ratings[team], peaks[team]) for team in match_counts
    ]


def compute_colley_ratings(fixtures: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute Colley ratings: each team's win rate, adjusted for strength of schedule."""
    head_to_head = aggregate_results(
        get_match_results(_filter_ratable_fixtures(fixtures, teams)),
        *TEAM_KEY,
        "opponent_id",
    )
    by_snapshot = repartition_and_group(
        head_to_head.select(*TEAM_KEY, "opponent_id", "gp", "w", "l"), "snapshot_id"
    )
    ratings = by_snapshot.applyInArrow(
        _solve_colley,
        "snapshot_id bigint, team_id bigint, matches bigint, rating double, schedule_strength double",
    )
    return (
        get_listed_teams(teams)
        .select(*TEAM_KEY)
        .join(ratings, TEAM_KEY, "left")
        .fillna({"matches": 0, "rating": 0.5})
    )


def _solve_colley(meetings: pa.Table) -> pa.Table:
    snapshot_ids, teams, opponents, played, wins, losses = (
        column.to_numpy() for column in meetings.columns
    )
    team_ids, team_idx = np.unique(teams, return_inverse=True)
    match_matrix = np.zeros((len(team_ids), len(team_ids)), dtype=np.int64)
    match_matrix[team_idx, np.searchsorted(team_ids, opponents)] = played
    match_counts = match_matrix.sum(axis=1)
    ratings = np.linalg.solve(
        np.diag(2 + match_counts) - match_matrix,
        1 + np.bincount(team_idx, weights=wins - losses) / 2,
    )
    rating_columns = {
        "matches": match_counts,
        "rating": ratings,
        "schedule_strength": match_matrix @ ratings / match_counts,
    }
    return pa.table(
        {
            "snapshot_id": np.full(len(team_ids), snapshot_ids[0]),
            "team_id": team_ids,
            **rating_columns,
        }
    )


def fit_goal_strengths(fixtures: DataFrame) -> DataFrame:
    """Fit a Poisson goal model per snapshot: log rate = base + home + attack[team] - defence[opponent].

    An L2 penalty is added to the negative log-likelihood, which makes the solution unique.
    """
    match_results = get_match_results(
        filter_scored_fixtures(fixtures).filter(
            "least(team_h_score, team_a_score) >= 0"
        )
    )
    head_to_head = aggregate_results(
        match_results, *TEAM_KEY, "opponent_id", "was_home"
    )
    by_snapshot = repartition_and_group(
        head_to_head.select(*TEAM_KEY, "opponent_id", "was_home", "gp", "gf"),
        "snapshot_id",
    )
    team_map_type = "map<bigint, double>"
    return by_snapshot.applyInArrow(
        _fit_poisson_model,
        f"snapshot_id bigint, base double, home double, attack {team_map_type}, defence {team_map_type}",
    )


def _fit_poisson_model(meetings: pa.Table) -> pa.Table:
    """Fit one snapshot's model with Newton's method, damped so that no log rate changes by more than 1 per step.

    Raises ``ArithmeticError`` rather than returning an unconverged fit.
    """
    snapshot_ids, teams, opponents, is_home, match_counts, goals = (
        column.to_numpy() for column in meetings.columns
    )
    team_ids, team_idx = np.unique(teams, return_inverse=True)
    # Each log rate is a signed sum of four parameters: base, home, one attack and one defence.
    param_idx = np.column_stack(
        np.broadcast_arrays(
            0, 1, 2 + team_idx, 2 + len(team_ids) + np.searchsorted(team_ids, opponents)
        )
    )
    signs = np.column_stack(np.broadcast_arrays(1.0, is_home, 1.0, -1.0))
    weights = np.zeros(2 + 2 * len(team_ids))
    for iteration in count(1):
        expected = match_counts * np.exp((signs * weights[param_idx]).sum(axis=1))
        gradient = 2 * weights
        hessian = 2 * np.eye(len(weights))
        np.add.at(gradient, param_idx, signs * (expected - goals)[:, None])
        np.add.at(
            hessian,
            (param_idx[:, :, None], param_idx[:, None, :]),
            np.einsum("r,ri,rj->rij", expected, signs, signs),
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs((signs * step[param_idx]).sum(axis=1)).max())
        if np.abs(step).max() < _NEWTON_TOLERANCE:
            break
        if iteration == _STALLED_AFTER_STEPS or not np.isfinite(step).all():
            raise ArithmeticError(
                f"the goal model of snapshot {snapshot_ids[0]} does not converge"
            )
    attack, defence = (
        pa.MapArray.from_arrays([0, len(team_ids)], team_ids, strengths)
        for strengths in np.split(weights[2:], 2)
    )
    snapshot_columns = {
        "snapshot_id": snapshot_ids[:1],
        "base": weights[:1],
        "home": weights[1:2],
    }
    return pa.table({**snapshot_columns, "attack": attack, "defence": defence})


def forecast_goals(fixtures: DataFrame) -> DataFrame:
    """Predict expected goals and clean sheet probability for both teams in every unfinished fixture."""

    def expected_goals(
        team_column: str, opponent_column: str, home_advantage: Column
    ) -> Column:
        attack = F.try_element_at("attack", team_column)
        defence = F.try_element_at("defence", opponent_column)
        return F.exp(
            coalesce_zero("base")
            + home_advantage
            + coalesce_zero(attack)
            - coalesce_zero(defence)
        )

    home_goals = expected_goals("team_h", "team_a", coalesce_zero("home"))
    away_goals = expected_goals("team_a", "team_h", F.lit(0))
    forecast_columns = alias_columns(
        home_goals=home_goals,
        away_goals=away_goals,
        home_clean_sheet=F.exp(-away_goals),
        away_clean_sheet=F.exp(-home_goals),
    )
    fixtures_with_strengths = filter_unfinished_fixtures(fixtures).join(
        fit_goal_strengths(fixtures), "snapshot_id", "left"
    )
    return fixtures_with_strengths.select(
        "snapshot_id", "ord", "team_h", "team_a", *forecast_columns
    )
