"""Tests comparing simulated final positions with exact probabilities summed over all scorelines."""

import math
from collections import Counter
from itertools import product

import pytest

from tests.support import make_records, rows, table
from touchline.models.season_outlook import simulate_final_positions

TEAMS = make_records("id ord", (3, 0), (1, 1), (2, 1), (4, 2))
FIXTURES = make_records(
    "team_h team_a team_h_score team_a_score finished team_h_difficulty team_a_difficulty",
    (1, 2, 1, 1, True, 1, 1),
    (3, 4, 1, None, True, 1, 1),
    (1, 3, 9, 0, None, 1, 7),
    (2, 99, None, None, False, None, 5),
)


def margin_probabilities(mean_for, mean_against):
    probabilities = Counter()
    for goals_for, goals_against in product(range(25), repeat=2):
        weight = (
            mean_for**goals_for
            * mean_against**goals_against
            / math.factorial(goals_for)
            / math.factorial(goals_against)
        )
        probabilities[goals_for - goals_against] += (
            math.exp(-mean_for - mean_against) * weight
        )
    return probabilities.items()


def test_probabilities_are_within_tolerance_and_expected_points_are_exact():
    def match_points(margin):
        return 3 * (margin > 0) + (margin == 0)

    exact_probs, exact_points = Counter(), Counter()
    for (margin_a, prob_a), (margin_b, prob_b) in product(
        margin_probabilities(2.05, 1.35), margin_probabilities(1.35, 0.65)
    ):
        standings = {
            3: (match_points(-margin_a), 1 - margin_a),
            1: (1 + match_points(margin_a), margin_a),
            2: (1 + match_points(margin_b), margin_b),
        }
        standings[4] = (0, -1)
        for position, team in enumerate(
            sorted(standings, key=standings.get, reverse=True), start=1
        ):
            exact_probs[team, position] += prob_a * prob_b
            exact_points[team] += prob_a * prob_b * standings[team][0]

    fixtures_df = table("fixtures", FIXTURES)
    teams_df = table("teams", TEAMS)
    actual = rows(simulate_final_positions(fixtures_df, teams_df).drop("snapshot_id"))
    assert [row[:2] for row in actual] == list(product(range(1, 5), repeat=2))
    for team, position, probability, expected_points in actual:
        assert probability == pytest.approx(
            exact_probs[team, position], abs=0.02 if exact_probs[team, position] else 0
        )
        assert expected_points == pytest.approx(exact_points[team], abs=1e-12)
    for column, value in product((0, 1), range(1, 5)):
        assert sum(row[2] for row in actual if row[column] == value) == pytest.approx(1)
    reordered_df = simulate_final_positions(
        table("fixtures", FIXTURES[::-1]), teams_df.repartition(3)
    )
    assert rows(reordered_df.drop("snapshot_id")) == actual


def test_completed_season_positions_have_probability_one():
    nonzero_df = simulate_final_positions(
        table("fixtures", FIXTURES[:2]), table("teams", TEAMS)
    ).filter("probability > 0")
    assert rows(nonzero_df.drop("snapshot_id")) == [
        (1, 1, 1, 1),
        (2, 2, 1, 1),
        (3, 3, 1, 0),
        (4, 4, 1, 0),
    ]
