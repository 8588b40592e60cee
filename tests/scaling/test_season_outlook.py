import numpy as np
import pytest

from touchline.models import season_outlook


@pytest.mark.parametrize("widest", [3, 2**61])
def test_ranks_teams_by_points_then_goal_difference_then_input_order(widest):
    rng = np.random.default_rng(0)
    points = rng.integers(0, 4, (20, 50))
    goal_differences = rng.integers(-widest, widest, (20, 50))
    np.testing.assert_equal(
        season_outlook._rank_teams_by_trial(points, goal_differences),
        np.lexsort((-goal_differences.T, -points.T)),
    )
