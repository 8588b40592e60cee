"""Test that a lookup table is broadcast only if its measured size is small, with the same join result either way."""

import pytest

from tests.support import get_physical_plan, rows
from touchline.operators import skew

# SQL expressions that produce values slightly larger than ``size`` bytes.
VALUE_EXPRESSIONS = {
    "text": "repeat('x', size)",
    "array": "array_repeat(1L, int(size / 8))",
    "map": "map('key', repeat('x', size))",
    "nested": "named_struct('absent', string(NULL), 'names', array(NULL, repeat('x', size)))",
}
JOINS = {
    "hinted": lambda fact_df, lookup_df: fact_df.join(
        skew.broadcast_if_small(lookup_df), "snapshot_id"
    ),
    "salted": lambda fact_df, lookup_df: skew.adaptive_lookup_join(
        fact_df, lookup_df, ["snapshot_id"], "inner"
    ),
}


@pytest.mark.parametrize("join", JOINS)
@pytest.mark.parametrize("value", VALUE_EXPRESSIONS)
def test_lookup_with_few_wide_rows_is_not_broadcast(
    spark, setting, monkeypatch, join, value
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(skew, "MOST_BROADCAST_BYTES", 1000)
    fact_df = spark.range(3).selectExpr("id AS snapshot_id", "id + 10 AS manager_id")
    for size, expect_broadcast in ((800, True), (1000, False)):
        sizes_df = spark.range(2).selectExpr("id AS snapshot_id", f"{size} AS size")
        joined_df = JOINS[join](
            fact_df,
            sizes_df.selectExpr(
                "snapshot_id",
                f"if(snapshot_id = 0, {VALUE_EXPRESSIONS[value]}, NULL) AS v",
            ),
        )
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == expect_broadcast
        assert rows(joined_df, "manager_id") == [(10,), (11,)]
