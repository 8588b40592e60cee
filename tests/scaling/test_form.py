from tests.scaling.support import get_shuffle_task_counts
from tests.support import rows, table
from touchline.operators import partitions, players


def test_form_uses_single_shuffle_with_bounded_partition_size(monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 10)
    history = [
        {"player_id": player_id, "ord": gw, "gw": gw, "total_points": 2}
        for player_id in range(50)
        for gw in (1, 2)
    ]
    result = players.compute_form(table("appearances", history * 2))
    assert not get_shuffle_task_counts(result, "snapshot_id", "player_id", "ord")
    assert [
        num_tasks >= 20
        for num_tasks in get_shuffle_task_counts(result, "snapshot_id", "player_id")
    ] == [True]
    assert rows(result, "player_id season_points") == [
        (player_id, points) for player_id in range(50) for points in (2, 4)
    ]
