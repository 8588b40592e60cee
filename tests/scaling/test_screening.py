from unittest import mock

from tests.support import rows, squad, table
from touchline.jobs.screening import validate_squads
from touchline.sinks.table import Table

POSITION_TYPES = [1, 1, 2, 2, 2, 2, 2, 3, 3, 3, 3, 3, 4, 4, 4, 4]


def test_validates_squads_of_any_size_without_caching(spark, output):
    players = table(
        "players",
        [
            {"id": player_id, "team": player_id % 5, "element_type": position}
            for player_id, position in enumerate(POSITION_TYPES)
        ],
    )
    valid_picks = squad(1, range(15))
    invalid_picks = squad(2, range(17)) + squad(3, [0, 99])
    with mock.patch.object(
        type(players), "persist", side_effect=AssertionError("cached")
    ):
        violations = validate_squads(
            table("picks", (valid_picks + invalid_picks) * 2), players, output
        )
    assert rows(violations, "manager_id rule") == [
        *((2, rule) for rule in ("size", "team_limit", "unknown_player")),
        *((3, rule) for rule in ("size", "unknown_player")),
    ]
    for name, picks in (
        ("clean_picks", valid_picks),
        ("quarantined_picks", invalid_picks),
    ):
        assert rows(
            Table(spark, f"{output}/{name}").read().drop("broken_rules")
        ) == rows(table("picks", picks))
