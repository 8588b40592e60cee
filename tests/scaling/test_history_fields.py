"""Scaling tests for history field extraction. All API responses are synthetic."""

from tests.scaling.support import get_shuffle_task_counts
from tests.support import payloads, recorded_plans, make_response, rows
from touchline.operators import histories, partitions
from touchline.sources import season


def test_summary_selection_bounds_bytes_per_task(spark, monkeypatch):
    monkeypatch.setattr(partitions, "BYTES_PER_TASK", 48)
    summaries = [
        make_response(f"element-summary/{player_id}/", {"history": [{"gw": n}]}, n)
        for player_id in range(1, 21)
        for n in (2, 1)
    ]
    payloads_df = payloads(
        make_response(
            "bootstrap-static/",
            {"elements": [{"id": player_id} for player_id in range(1, 20)]},
        ),
        *summaries,
    )
    with recorded_plans(spark) as plans:
        result = histories.extract_history_with_all_fields(
            histories.select_history_documents(payloads_df),
            season.extract_player_ids(payloads_df),
        )
    assert (
        max(get_shuffle_task_counts("\n".join(plans[None]), "snapshot_id", "endpoint"))
        >= 20
    )
    assert rows(result, "player_id gw") == [
        (player_id, 1) for player_id in range(1, 20)
    ]
