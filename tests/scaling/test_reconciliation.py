from tests.scaling.support import get_shuffle_task_counts
from tests.support import rows, table
from touchline.operators import partitions, quality


def test_aggregates_appearances_with_bounded_partition_size(monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 10)
    match = {
        "team_h": 1,
        "team_a": 2,
        "team_h_score": 2,
        "team_a_score": 0,
        "finished": True,
    }
    records = [
        {
            "player_id": player_id,
            "ord": 0,
            "fixture_id": player_id // 2,
            "was_home": True,
        }
        for player_id in range(100)
    ]
    appearances = table(
        "appearances", [{**record, "goals_scored": 1} for record in records] * 2
    )
    result = quality.history_reconciliation(
        table("fixtures", [{"id": fixture_id, **match} for fixture_id in range(50)]),
        appearances,
    )
    assert (
        min(get_shuffle_task_counts(result, "snapshot_id", "fixture_id", "was_home"))
        >= 20
    )
    assert rows(result, "fixture_id was_home problem") == [
        (fixture_id, False, "no_lines") for fixture_id in range(50)
    ]
