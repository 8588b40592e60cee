from tests.scaling.support import get_shuffle_task_counts
from tests.support import recorded_plans, rows, squad, table
from touchline.operators import partitions, similarity


def test_signature_aggregation_and_join_use_bounded_partitions(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 10)
    start_ids = [100 * (manager // 2) + manager % 2 for manager in range(40)]
    picks = [
        pick
        for manager, start in enumerate(start_ids)
        for pick in squad(manager, range(start, start + 15))
    ]
    with recorded_plans(spark) as plans:
        pairs_df = similarity.find_similar_squads(table("picks", picks))
    assert rows(pairs_df, "manager_a manager_b shared") == [
        (manager, manager + 1, 14) for manager in range(0, 40, 2)
    ]
    for keys in (["signature"], ["signature", "part_a", "part_b"]):
        assert (
            min(get_shuffle_task_counts("\n".join(plans[None]), *keys)) >= 40 * 6 / 10
        )
