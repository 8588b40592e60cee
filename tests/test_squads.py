import pytest

from tests.support import at, make_records, rows, squad, table
from touchline.operators import ownership, squads

# Players 1 to 15 line up as 3-4-3 with a goalkeeper, a midfielder and two defenders on the bench.
POSITION_TYPES = dict(
    enumerate([1, 2, 2, 2, 3, 3, 3, 3, 4, 4, 4, 1, 3, 2, 2, 2, 3], start=1)
)
SQUAD_PLAYER_IDS = list(range(1, 16))


@pytest.fixture
def players():
    team_by_player = {id: id % 5 for id in POSITION_TYPES} | {17: 9}
    return table(
        "players",
        [
            {"id": id, "element_type": position, "team": team_by_player[id]}
            for id, position in POSITION_TYPES.items()
        ],
    )


def test_scores_deduplicate_slots_and_use_latest_fetch():
    picks = squad(1, [1, 2, 1]) * 2 + [
        {**squad(1, SQUAD_PLAYER_IDS)[11], "player_id": 3, "multiplier": None}
    ]
    picks += squad(2, [4], is_captain=None)
    history = make_records(
        "player_id gw total_points",
        (1, 1, 2),
        (1, 1, 3),
        (2, 1, -1),
        (3, 1, 9),
        (4, 2, 7),
    )
    reported_points = make_records(
        "manager_id gw points fetched_at", (1, 1, 20, at(9)), (1, 1, 10, at(1))
    )
    tables = (
        table("picks", picks),
        table("appearances", history),
        table("manager_gameweeks", reported_points),
    )
    assert rows(squads.scores(*tables)) == [
        (1, 1, 1, 14, 9, 5, 4, 20),
        (1, 2, 1, 0, 0, None, None, None),
    ]


def test_ownership_counts_player_in_two_slots_once():
    picks = (
        squad(1, [7, 7])
        + squad(2, [8]) * 2
        + squad(3, [7], slot=12, multiplier=0, is_captain=None)
        + squad(4, [8])
    )
    assert rows(
        ownership.compute_ownership(table("picks", picks)).drop("snapshot_id", "gw")
    ) == [
        (7, 4, 2, 1, 1, 0.5, 0.75),
        (8, 4, 2, 2, 2, 0.5, 1.0),
    ]


def test_transfers_require_complete_squads_in_consecutive_gameweeks():
    updated_squad = [16, *SQUAD_PLAYER_IDS[:14]]
    picks = (
        squad(1, SQUAD_PLAYER_IDS, gw=1)
        + squad(1, updated_squad, gw=2)
        + squad(1, SQUAD_PLAYER_IDS, gw=4)
        + squad(1, updated_squad[:14], gw=5)
    )
    history = [
        {"player_id": 16, "gw": gw, "total_points": 10**gw} for gw in range(1, 6)
    ]
    assert rows(
        squads.transfers(table("picks", picks), table("appearances", history))
    ) == [
        (1, 1, 2, 15, "out", 0),
        (1, 1, 2, 16, "in", 11100),
    ]


def test_squad_validation_reports_each_rule_violation(players):
    picks = [
        *squad(1, SQUAD_PLAYER_IDS) * 2,
        *squad(2, SQUAD_PLAYER_IDS[:14]),
        *squad(3, [*SQUAD_PLAYER_IDS[:14], 14]),
        *squad(4, [*SQUAD_PLAYER_IDS[:14], 99]),
        *squad(5, SQUAD_PLAYER_IDS, is_vice_captain=None),
        *squad(6, [*SQUAD_PLAYER_IDS[:14], 16]),
        *squad(7, [*SQUAD_PLAYER_IDS[:14], 17]),
    ]
    assert rows(
        squads.checked_squads(table("picks", picks), players), "manager_id broken_rules"
    ) == [
        (1, []),
        (2, ["size"]),
        (3, ["repeated_player"]),
        (4, ["unknown_player"]),
        (5, ["captain"]),
        (6, ["team_limit"]),
        (7, ["positions"]),
    ]


def test_substitutions_keep_a_valid_formation(players):
    absent_by_gw = {1: {1}, 2: {2}, 3: {2, 9, 10}, 4: {1, 12}, 5: {9, 10, 11}, 6: set()}
    history = [
        {
            "player_id": id,
            "gw": gw,
            "minutes_played": 0 if id in absent_by_gw[gw] else 90,
        }
        for gw in absent_by_gw
        for id in POSITION_TYPES
    ]
    picks = [
        pick
        for gw in absent_by_gw
        for pick in squad(1, SQUAD_PLAYER_IDS, gw=gw)
        + squad(2, [*SQUAD_PLAYER_IDS[:14], 99], gw=gw)
    ]
    substitutions_df = squads.compute_substitutions(
        table("picks", picks), players, table("appearances", history)
    )
    assert rows(substitutions_df, "manager_id gw slot_in slot_out") == [
        (1, 1, 12, 1),
        (1, 2, 14, 2),
        (1, 3, 13, 9),
        (1, 3, 14, 2),
        (1, 3, 15, 10),
        (1, 5, 13, 9),
        (1, 5, 14, 10),
    ]
