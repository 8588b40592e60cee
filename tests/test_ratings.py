"""Tests comparing team ratings with naive reference implementations of their equations."""

from random import Random

import numpy as np
import pytest
from pyspark.errors import PythonException

from tests.support import at, rows, table
from touchline.models import ratings

SNAPSHOTS = (1, 2, 3)
LISTED_TEAM_IDS = range(1, 8)


@pytest.fixture(scope="module")
def matches():
    """Generate random matches with edge cases.

    Team 7 never plays, team 9 is unlisted, snapshot 3 has no finished matches, and some fields are null.
    """
    rng = Random(8)
    return [
        {
            "snapshot_id": snapshot_id,
            "ord": position,
            "kickoff_time": rng.choice([None, *map(at, range(12))]),
            "team_h": rng.choice([1, 2, 3, 4, 5, 6, 9]),
            "team_a": rng.randint(1, 6),
            "team_h_score": rng.choice([None, 0, 1, 1, 2, 3, 12]),
            "team_a_score": rng.choice([-1, 0, 0, 1, 1, 2, 2]),
            "finished": snapshot_id < 3
            and rng.choice([True, True, True, True, False, None]),
        }
        for snapshot_id in SNAPSHOTS
        for position in range(70)
    ]


@pytest.fixture
def teams():
    return table(
        "teams",
        [
            {"snapshot_id": snapshot_id, "id": id}
            for snapshot_id in SNAPSHOTS
            for id in LISTED_TEAM_IDS
        ],
    )


def get_scored_matches(matches, snapshot_id):
    """Return (home, away, home goals, away goals) for finished matches with both scores, in kickoff order."""
    ordered = sorted(
        matches, key=lambda match: (match["kickoff_time"] or at(999), match["ord"])
    )
    finished = [
        match
        for match in ordered
        if match["snapshot_id"] == snapshot_id and match["finished"]
    ]
    results = [
        (match["team_h"], match["team_a"], match["team_h_score"], match["team_a_score"])
        for match in finished
    ]
    return [result for result in results if None not in result]


def get_rated_matches(matches, snapshot_id):
    return [
        result
        for result in get_scored_matches(matches, snapshot_id)
        if result[0] != result[1] and result[0] in LISTED_TEAM_IDS
    ]


def assert_rows_close(df, expected):
    assert rows(df) == [pytest.approx(row, abs=1e-7) for row in expected]


def test_elo_processes_matches_in_order_across_arrow_batches(matches, teams, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    expected = []
    for snapshot_id in SNAPSHOTS:
        history = {team: [1500.0] for team in LISTED_TEAM_IDS}
        for home, away, home_goals, away_goals in get_rated_matches(
            matches, snapshot_id
        ):
            expected_score = 1 / (
                1 + 10 ** ((history[away][-1] - history[home][-1] - 60) / 400)
            )
            delta = 20 * (
                (home_goals > away_goals)
                + (home_goals == away_goals) / 2
                - expected_score
            )
            history[home].append(history[home][-1] + delta)
            history[away].append(history[away][-1] - delta)
        expected += [
            (snapshot_id, team, len(elos) - 1, elos[-1], max(elos))
            for team, elos in history.items()
        ]
    assert_rows_close(
        ratings.compute_elo_ratings(table("fixtures", matches[::-1]), teams), expected
    )


def test_colley_ratings_match_fixed_point_iteration(matches, teams):
    expected = []
    for snapshot_id in SNAPSHOTS:
        opponents, net_wins = {team: [] for team in LISTED_TEAM_IDS}, dict.fromkeys(
            LISTED_TEAM_IDS, 0
        )
        for home, away, home_goals, away_goals in get_rated_matches(
            matches, snapshot_id
        ):
            for team, opponent, sign in ((home, away, 1), (away, home, -1)):
                opponents[team].append(opponent)
                net_wins[team] += sign * np.sign(home_goals - away_goals)
        rating = dict.fromkeys(LISTED_TEAM_IDS, 0.5)
        for _ in range(500):
            rating = {
                id: (1 + net_wins[id] / 2 + sum(map(rating.get, opponents[id])))
                / (2 + len(opponents[id]))
                for id in LISTED_TEAM_IDS
            }
        schedule_strength = {
            id: np.mean([rating[opponent] for opponent in opponents[id]])
            for id in LISTED_TEAM_IDS
            if opponents[id]
        }
        expected += [
            (snapshot_id, id, len(opponents[id]), rating[id], schedule_strength.get(id))
            for id in LISTED_TEAM_IDS
        ]
    assert_rows_close(
        ratings.compute_colley_ratings(table("fixtures", matches), teams), expected
    )


def test_goal_forecasts_match_plain_gradient_descent(matches):
    def encode_features(team, opponent, is_home):
        row = np.zeros(22)
        row[[20, 21, team, 10 + opponent]] = 1, is_home, 1, -1
        return row

    unseen_team_match = {
        "snapshot_id": 1,
        "ord": 70,
        "team_h": 7,
        "team_a": 1,
        "finished": False,
        "kickoff_time": None,
    }
    matches = [*matches, unseen_team_match]
    expected = []
    for snapshot_id in SNAPSHOTS:
        results = [
            result
            for result in get_scored_matches(matches, snapshot_id)
            if min(result) >= 0
        ]
        design = np.reshape(
            [
                (encode_features(home, away, 1), encode_features(away, home, 0))
                for home, away, _, _ in results
            ],
            (-1, 22),
        )
        goals = np.ravel([result[2:] for result in results])
        weights = np.zeros(22)
        for _ in range(20_000):
            weights -= 0.001 * (
                design.T @ (np.exp(design @ weights) - goals) + 2 * weights
            )
        for match in matches:
            if match["snapshot_id"] == snapshot_id and not match["finished"]:
                home, away = match["team_h"], match["team_a"]
                rates = np.exp(
                    [
                        encode_features(home, away, 1) @ weights,
                        encode_features(away, home, 0) @ weights,
                    ]
                )
                expected.append(
                    (
                        snapshot_id,
                        match["ord"],
                        home,
                        away,
                        *rates,
                        *np.exp(-rates[::-1]),
                    )
                )
    assert_rows_close(ratings.forecast_goals(table("fixtures", matches)), expected)


def test_goal_model_converges_on_extreme_scores_and_raises_at_iteration_limit(
    monkeypatch,
):
    outlier_match = {
        "team_h": 1,
        "team_a": 2,
        "team_h_score": 10**6,
        "team_a_score": 0,
        "finished": True,
    }
    fixtures_df = table("fixtures", [outlier_match, {"team_h": 1, "team_a": 2}])
    assert ratings.forecast_goals(fixtures_df).first().home_goals == pytest.approx(
        10**6, rel=1e-4
    )
    monkeypatch.setattr(ratings, "_STALLED_AFTER_STEPS", 3)
    with pytest.raises(PythonException, match="does not converge"):
        ratings.forecast_goals(fixtures_df).first()
