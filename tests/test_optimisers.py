"""Tests that compare squad selection and transfer planning with exhaustive search and validate plans against the rules."""

from collections import Counter, defaultdict
from itertools import chain, combinations, groupby, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.support import get_data_dir, make_records, rows, table
from touchline.models import transfer_search
from touchline.models.best_squad import select_best_squad
from touchline.models.transfer_plan import transfer_plan
from touchline.rules import BUDGET, SQUAD_POSITION_QUOTAS
from touchline.sources.tables import read_tables

SLOT_POSITION_TYPES = [
    position for position, quota in SQUAD_POSITION_QUOTAS.items() for _ in range(quota)
]
FORMATIONS = [
    formation
    for formation in product([1], range(3, 6), range(2, 6), range(1, 4))
    if sum(formation) == 11
]


def enumerate_legal_squads(pool, budget=BUDGET):
    """Yield every legal squad from a small pool of player records."""
    combinations_by_position = [
        combinations([p for p in pool if p["element_type"] == position], n)
        for position, n in SQUAD_POSITION_QUOTAS.items()
    ]
    for groups in product(*combinations_by_position):
        squad = list(chain(*groups))
        if (
            sum(p["now_cost"] for p in squad) <= budget
            and max(Counter(p["team"] for p in squad).values()) <= 3
        ):
            yield squad


def best_lineup(points, types):
    """Return the best starting eleven's score, including the captain bonus, by trying every formation."""
    ranked_points = [
        sorted(
            (
                score
                for score, player_position in zip(points, types)
                if player_position == position
            ),
            reverse=True,
        )
        for position in SQUAD_POSITION_QUOTAS
    ]
    return max(
        sum(sum(scores[:count]) for scores, count in zip(ranked_points, formation))
        for formation in FORMATIONS
    ) + max(points)


@pytest.mark.parametrize("tolerance", [0, 0.02])
def test_best_squad_matches_exhaustive_search(tolerance):
    rng, pools = Random(10), {}
    for snapshot_id in range(40):
        prices = [rng.randint(30, 120) for _ in range(21)]
        pools[snapshot_id] = [
            {
                "snapshot_id": snapshot_id,
                "id": id,
                "player_id": id,
                "element_type": position,
                "team": rng.randint(1, 7),
                "now_cost": price,
                "total_points": price + rng.randint(-30, 30) - 80 * (snapshot_id % 3),
            }
            for id, (position, price) in enumerate(
                zip([*SLOT_POSITION_TYPES, 1, 2, 2, 3, 3, 4], prices)
            )
        ]
    all_players = list(chain(*pools.values()))
    best_squads = select_best_squad(
        table("players", all_players),
        table("appearances", all_players),
        tolerance=tolerance,
    )
    best_squads = {snapshot_id: summary for snapshot_id, *summary in rows(best_squads)}

    def summarise_squad(squad):
        ids = ",".join(map(str, sorted(player["id"] for player in squad)))
        return [
            ids,
            *(
                sum(player[metric] for player in squad)
                for metric in ("now_cost", "total_points")
            ),
        ]

    assert 10 < len(best_squads) < len(pools)
    for snapshot_id, pool in pools.items():
        candidates = list(map(summarise_squad, enumerate_legal_squads(pool)))
        assert (snapshot_id in best_squads) == bool(candidates)
        if candidates:
            max_points = max(points for _, _, points in candidates)
            assert best_squads[snapshot_id] in candidates
            assert best_squads[snapshot_id][2] >= max_points - tolerance * abs(
                max_points
            )


def test_lineup_points_match_exhaustive_search():
    squad_points = np.random.default_rng(11).uniform(-2, 10, size=(200, 15))
    assert transfer_search.lineup_points(squad_points.T) == pytest.approx(
        [best_lineup(row, SLOT_POSITION_TYPES) for row in squad_points]
    )


def test_transfer_plans_are_near_optimal():
    rng = Random(12)
    num_gameweeks = 4
    planned_gain = 0
    optimal_gain = 0
    for _ in range(25):
        pool = [
            {
                "player_id": id,
                "element_type": position,
                "team": id % 6,
                "team_id": id % 6,
                "now_cost": rng.randint(50, 80),
                "forecast": [
                    rng.uniform(0, max_forecast) for _ in range(num_gameweeks)
                ],
            }
            for id, (position, max_forecast) in enumerate(
                zip([*SLOT_POSITION_TYPES, 2, 3, 3, 4], rng.choices(range(2, 12), k=19))
            )
        ]
        budget = max(BUDGET, sum(player["now_cost"] for player in pool[:15]))
        states = list(enumerate_legal_squads(pool, budget))
        membership = np.array(
            [[player in state for player in pool] for state in states], dtype=int
        )
        transfer_counts = 15 - membership @ membership.T
        forecasts = np.array(
            [[player["forecast"] for player in state] for state in states]
        )
        scores = np.apply_along_axis(best_lineup, 1, forecasts, SLOT_POSITION_TYPES).T
        future_value = {1: 0, 2: 0}
        for score in scores[::-1]:
            future_value = {
                free_transfers: (
                    score
                    - 4 * np.maximum(transfer_counts - free_transfers, 0)
                    + np.where(
                        transfer_counts < free_transfers,
                        future_value[2],
                        future_value[1],
                    )
                ).max(axis=1)
                for free_transfers in (1, 2)
            }
        search_pool = transfer_search.PlayerPool.of(pa.Table.from_pylist(pool))
        plan = transfer_search.find_best_plans(
            search_pool, np.arange(15)[None], np.array([budget]), np.array([1])
        )
        net_points = (plan.points - plan.costs).sum()
        hold_points = scores[:, 0].sum()
        optimal_points = future_value[1][0]
        assert (
            max(hold_points, 0.95 * optimal_points) - 1e-9
            <= net_points
            <= optimal_points + 1e-9
        )
        planned_gain = planned_gain + net_points - hold_points
        optimal_gain = optimal_gain + optimal_points - hold_points
    assert planned_gain >= 0.85 * optimal_gain


def make_player_pool(*extra_players):
    """Build a legal squad of players priced at 50, plus ``extra_players`` as (position, price), all on different teams."""
    player_specs = [
        *((position, 50) for position in SLOT_POSITION_TYPES),
        *extra_players,
    ]
    return [
        {"id": id, "element_type": position, "team": id, "now_cost": price}
        for id, (position, price) in enumerate(player_specs)
    ]


def make_holdings(manager_id, player_ids=range(15), price=50):
    return [
        {"manager_id": manager_id, "player_id": id, "purchase_price": price}
        for id in player_ids
    ]


def plan_single_gameweek(players, points, wallets, holdings):
    """Plan transfers for a final gameweek in which every player has a match and a forecast from ``points`` (default 2)."""
    return transfer_plan(
        table(
            "wallets",
            [
                {"next_gw": 2, "bank": 0, "free_transfers": 1, **wallet}
                for wallet in wallets
            ]
            * 2,
        ),
        table("holdings", holdings * 2),
        table("players", players),
        table(
            "appearances",
            [
                {"player_id": id, "gw": 1, "total_points": points.get(id, 2)}
                for id in range(20)
            ],
        ),
        table(
            "fixtures",
            [
                {"id": id, "event": 2, "team_h": id, "team_a": id + 10}
                for id in range(10)
            ],
        ),
        table("gameweeks", [{"id": 1}, {"id": 2}]),
    )


def collect_transfers(result, columns):
    """Return each manager's ID, the players transferred in or out of the initial squad (IDs 0-14), and ``columns``."""
    return [
        (
            manager_id,
            sorted(set(map(int, ids.split(","))) ^ set(range(15))),
            *other_values,
        )
        for manager_id, ids, *other_values in rows(
            result.plans, f"manager_id player_ids {columns}"
        )
    ]


def test_plan_downgrades_one_position_to_fund_upgrade_in_another():
    wallets = make_records(
        "manager_id bank free_transfers", (1, 0, 2), (2, 0, 1), (3, 20, 1)
    )
    holdings = [
        holding for manager_id in (1, 2, 3) for holding in make_holdings(manager_id)
    ]
    result = plan_single_gameweek(
        make_player_pool((2, 30), (4, 70)), {15: 1, 16: 10}, wallets, holdings
    )
    assert collect_transfers(
        result, "captain_id transfers transfers_cost bank forecast_points hold_points"
    ) == [
        (1, [2, 12, 15, 16], 16, 2, 0, 0, 40.0, 24.0),
        (2, [2, 12, 15, 16], 16, 2, 4, 0, 40.0, 24.0),
        (3, [12, 16], 16, 1, 0, 0, 40.0, 24.0),
    ]


def test_selling_price_includes_half_of_price_rise_and_full_price_drop():
    purchase_prices = {1: 50, 2: 58, 3: 45, 4: 43}
    holdings = [
        holding
        for manager_id, price in purchase_prices.items()
        for holding in make_holdings(manager_id, price=price)
    ]
    result = plan_single_gameweek(
        make_player_pool((4, 60)),
        {15: 10},
        [{"manager_id": id, "bank": 13} for id in purchase_prices],
        holdings,
    )
    assert collect_transfers(result, "bank") == [
        (1, [12, 15], 3),
        (2, [12, 15], 3),
        (3, [12, 15], 0),
        (4, [], 13),
    ]


def test_transfers_skip_players_with_null_team_or_price_and_respect_team_limit():
    players = make_player_pool((4, 50), (3, None), (3, 50), (3, 50))
    players[12]["team"] = players[13]["now_cost"] = players[17]["team"] = None
    for id in (0, 1, 2, 7, 18):
        players[id]["team"] = 0
    result = plan_single_gameweek(
        players,
        {13: 0, 15: 9, 16: 20, 17: 20, 18: 20},
        [{"manager_id": 1}],
        make_holdings(1),
    )
    assert collect_transfers(result, "captain_id") == [(1, [14, 15], 15)]


def test_skipped_wallets_are_reported_with_reason():
    squads = {
        1: range(15),
        3: [99, *range(1, 15)],
        4: range(14),
        5: [*range(14), 15],
        6: range(15),
    }
    holdings = [
        holding
        for manager_id, ids in squads.items()
        for holding in make_holdings(manager_id, ids)
    ]
    wallets = [
        *({"manager_id": id} for id in range(1, 6)),
        {"manager_id": 6, "next_gw": 3},
    ]
    result = plan_single_gameweek(
        make_player_pool((2, 50)), {}, wallets, holdings + make_holdings(7)
    )
    assert collect_transfers(result, "gw") == [(1, [], 2)]
    reasons = [
        "no_holdings",
        "unknown_player",
        "wrong_shape",
        "wrong_shape",
        "no_gameweeks",
    ]
    assert rows(result.left_out, "manager_id reason") == list(
        enumerate(reasons, start=2)
    )


def test_all_plans_are_feasible_when_replayed_against_raw_tables(spark):
    table_names = (
        "wallets",
        "holdings",
        "players",
        "appearances",
        "fixtures",
        "gameweeks",
    )
    tables = read_tables(spark, get_data_dir("sf0.01"), *table_names)
    plans = rows(transfer_plan(*tables).plans)
    assert rows(transfer_plan(*tables, managers_per_shard=7).plans) == [
        pytest.approx(row) for row in plans
    ]

    wallets, holdings, players, appearances, fixtures, gameweeks = (
        df.toPandas().drop_duplicates() for df in tables
    )
    latest_players = players.sort_values("ord").drop_duplicates(
        ["snapshot_id", "id"], keep="last"
    )
    latest_players = {
        (player.snapshot_id, player.id): player
        for player in latest_players.itertuples()
    }
    mean_points = (
        appearances.groupby(["snapshot_id", "player_id"])
        .total_points.mean()
        .dropna()
        .to_dict()
    )
    match_counts = Counter(
        (f.snapshot_id, team, f.event)
        for f in fixtures.itertuples()
        for team in (f.team_h, f.team_a)
    )
    purchases = defaultdict(dict)
    for snapshot_id, manager_id, player_id, price in holdings.itertuples(index=False):
        purchases[snapshot_id, manager_id][player_id] = price
    plans_by_manager = {
        manager_key: list(plan_rows)
        for manager_key, plan_rows in groupby(plans, key=lambda row: row[:2])
    }
    assert len(plans_by_manager) > len(wallets) / 2

    for snapshot_id, manager_id, next_gw, bank, free_transfers in wallets.itertuples(
        index=False
    ):
        purchase_prices, plan_rows = purchases[
            snapshot_id, manager_id
        ], plans_by_manager.pop((snapshot_id, manager_id), [])

        def get_field(name, ids):
            return [
                getattr(latest_players.get((snapshot_id, id)), name, None) for id in ids
            ]

        def get_forecasts(ids, gw):
            counts = [
                match_counts[snapshot_id, team, gw] for team in get_field("team", ids)
            ]
            return [
                mean_points.get((snapshot_id, id), 0) * count
                for id, count in zip(ids, counts)
            ]

        initial_squad, season_gameweeks = list(purchase_prices), set(
            gameweeks.id[gameweeks.snapshot_id == snapshot_id]
        )
        is_legal = (
            Counter(get_field("element_type", initial_squad)) == SQUAD_POSITION_QUOTAS
        )
        assert [row[2] for row in plan_rows] == [
            gw
            for gw in range(next_gw, next_gw + 5)
            if is_legal and gw in season_gameweeks
        ]
        assert (
            sum(
                points - cost - hold_points
                for *_, cost, _, points, hold_points in plan_rows
            )
            >= -1e-9
        )
        for (
            _,
            _,
            gw,
            player_ids_csv,
            captain_id,
            transfers,
            cost,
            remaining_bank,
            points,
            hold_points,
        ) in plan_rows:
            squad = list(map(int, player_ids_csv.split(",")))
            assert (
                squad == sorted(set(squad))
                and Counter(get_field("element_type", squad)) == SQUAD_POSITION_QUOTAS
            )
            sold, bought = list(purchase_prices.keys() - squad), list(
                squad - purchase_prices.keys()
            )
            assert np.isfinite(get_field("team", sold + bought)).all()
            assert all(
                get_field("team", squad).count(team) <= 3
                for team in get_field("team", bought)
            )
            bank += sum(
                min(price, (price + purchase_prices.pop(id)) // 2)
                for id, price in zip(sold, get_field("now_cost", sold))
            )
            purchase_prices |= dict(zip(bought, get_field("now_cost", bought)))
            bank -= sum(get_field("now_cost", bought))
            assert (transfers, cost) == (
                len(bought),
                4 * max(len(bought) - free_transfers, 0),
            ) and remaining_bank == bank >= 0
            free_transfers = min(2, max(free_transfers - transfers, 0) + 1)
            assert captain_id in squad and get_forecasts(
                [captain_id], gw
            ) == pytest.approx([max(get_forecasts(squad, gw))])
            expected_scores = [
                best_lineup(get_forecasts(ids, gw), get_field("element_type", ids))
                for ids in (squad, initial_squad)
            ]
            assert [points, hold_points] == pytest.approx(expected_scores)
    assert not plans_by_manager
