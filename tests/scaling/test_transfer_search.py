from unittest import mock

import numpy as np
import pytest

from touchline.models import transfer_search as search


def make_transfer_market(seed, players=150, num_managers=12):
    """Generate low-budget managers and a player pool in which expensive players score more and ties are common."""
    rng = np.random.default_rng(seed)
    types = np.resize(search.SLOT_TYPES, players)
    prices = rng.integers(40, 120, players)
    forecast = (
        (prices // 6 + rng.integers(-8, 2, players))[:, None]
        / 3
        * rng.integers(0, 3, (players, 4))
    )
    pool = search.PlayerPool(types, rng.integers(1, 11, players), prices, forecast)
    squads = np.arange(15) + 15 * rng.integers(0, players // 15, (num_managers, 15))
    return (
        pool,
        squads,
        prices[squads].sum(axis=1) + rng.integers(0, 20, num_managers),
        rng.integers(0, 5, num_managers),
    )


def test_number_of_fully_scored_squads_is_bounded():
    with mock.patch.object(
        search, "lineup_points", wraps=search.lineup_points
    ) as scoring_spy:
        plans = search.find_best_plans(*make_transfer_market(0))
    assert (
        sum(call.args[0][0].size for call in scoring_spy.call_args_list)
        < 500 * plans.points.size
    )


@pytest.mark.parametrize("seed", range(3))
def test_pruning_candidates_does_not_change_best_plans(seed):
    with mock.patch.object(
        search,
        "_could_be_best",
        lambda candidates, *_: np.ones(len(candidates.squad), bool),
    ):
        expected = search.find_best_plans(*make_transfer_market(seed))
    np.testing.assert_equal(
        tuple(search.find_best_plans(*make_transfer_market(seed))), tuple(expected)
    )
