from collections import Counter
from itertools import chain, combinations
from random import Random

import pytest

from tests.support import get_physical_plan, rows, squad, table
from touchline.operators import ownership
from touchline.operators.skew import ROWS_PER_SALT, ROWS_PER_SALT_SETTING


@pytest.mark.parametrize("picks_per_part", [ROWS_PER_SALT, 100])
def test_counts_pairs_without_explode_regardless_of_salting(setting, picks_per_part):
    setting(ROWS_PER_SALT_SETTING, picks_per_part)
    rng, picks, expected = Random(1), [], []
    for gw, num_managers in enumerate([1, 9, 80]):
        squads = [
            sorted(rng.sample(range(25), rng.randint(1, 10)))
            for _ in range(num_managers)
        ]
        picks += [
            pick
            for manager_id, player_ids in enumerate(squads)
            for pick in squad(manager_id, player_ids, gw)
        ]
        owner_counts, pair_counts = Counter(chain(*squads)), Counter(
            pair for player_ids in squads for pair in combinations(player_ids, 2)
        )
        top_pairs = sorted(
            (pair for pair in pair_counts if pair_counts[pair] > 1),
            key=lambda pair: (-pair_counts[pair], pair),
        )[:20]
        for rank, (a, b) in enumerate(top_pairs, start=1):
            expected.append(
                (
                    1,
                    gw,
                    rank,
                    a,
                    b,
                    pair_counts[a, b],
                    pair_counts[a, b]
                    * num_managers
                    / (owner_counts[a] * owner_counts[b]),
                )
            )
    result = ownership.find_co_owned_pairs(table("picks", picks))
    assert rows(result) == expected
    assert "Generate" not in get_physical_plan(result)
