"""Every named query end to end: on the sample data, a damaged copy of it, arbitrary values and empty tables."""

import re
from itertools import pairwise
from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.arbitrary import write_random_tables
from tests.support import (
    assert_matches_sql,
    get_data_dir,
    get_physical_plan,
    recorded_plans,
    rows,
    run_concurrently,
)
from touchline.operators import components, skew
from touchline.operators.skew import ROWS_PER_SALT_SETTING
from touchline.plans import get_query_catalogue, sql
from touchline.session import changed_setting
from touchline.sources.schemas import OPTIONAL_TABLES, TABLES

QUERIES = get_query_catalogue()

# Columns that identify a row or are always filled, and the tables in which whole rows may repeat.
NON_NULL_COLUMNS = """
    snapshot_id season_id competition_id start_year captured_at endpoint attempt fetched_at stored_at
    id ord short_name team_h team_a fixture_id gw player_id manager_id slot next_gw bank free_transfers purchase_price
""".split()
NON_UNIQUE_KEYS = {
    "payloads": ["endpoint", "attempt"],
    "appearances": ["player_id", "ord"],
    "managers": ["manager_id"],
    "manager_gameweeks": ["manager_id", "gw", "fetched_at"],
    "picks": ["manager_id", "gw", "slot"],
    "wallets": ["manager_id"],
    "holdings": ["manager_id", "player_id"],
}


@pytest.fixture(scope="module")
def damaged(tmp_path_factory) -> str:
    """The smallest sample with values blanked, rows repeated and everything shuffled, for the test."""
    folder = tmp_path_factory.mktemp("damaged")
    random = np.random.default_rng(7)
    for name in TABLES | OPTIONAL_TABLES:
        rows = pq.read_table(f"{get_data_dir('sf0.001')}/{name}.parquet")
        if name in NON_UNIQUE_KEYS:
            rows = rows.filter(
                ~rows.select(["snapshot_id", *NON_UNIQUE_KEYS[name]])
                .to_pandas()
                .duplicated()
                .to_numpy()
            )
        for index, field in enumerate(rows.schema):
            if field.name not in NON_NULL_COLUMNS:
                kept = pc.if_else(
                    random.random(len(rows)) < 0.03, None, pa.array(range(len(rows)))
                )
                rows = rows.set_column(index, field, rows[index].take(kept))
        repeats = random.integers(
            len(rows), size=len(rows) // 5 if name in NON_UNIQUE_KEYS else 0
        )
        pq.write_table(
            rows.take(random.permutation([*range(len(rows)), *repeats])),
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.fixture(scope="module")
def empty(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLES | OPTIONAL_TABLES:
        schema = pq.read_schema(f"{get_data_dir('sf0.001')}/{name}.parquet")
        pq.write_table(schema.empty_table(), folder / f"{name}.parquet")
    return str(folder)


def run_queries(spark, folder, names):
    """Each query's result and its rows, which are compared with its statement if it has one."""

    def run(name):
        result = QUERIES[name](spark, folder)
        found = result.toArrow()
        if name in sql.list_sql_queries():
            assert_matches_sql(found, folder, sql.load_statement(name))
        return result, found

    return run_concurrently(spark, names, run)


@pytest.fixture(scope="module")
def on_sample(spark):
    return run_queries(
        spark,
        get_data_dir("sf0.01"),
        [*sql.list_sql_queries(), "player_history_all_fields"],
    )


@pytest.fixture(scope="module")
def inner_plans():
    """For each query, the plans behind its checkpoints and writes on the damaged tables."""
    return {}


@pytest.fixture(scope="module")
def on_damaged(spark, damaged, inner_plans):
    """With salting forced on for these small snapshots, and in a time zone far from UTC."""
    with (
        changed_setting(spark, ROWS_PER_SALT_SETTING, 10),
        mock.patch.multiple(skew, MOST_SALTS=7, MOST_BROADCAST_ROWS=0),
        mock.patch.object(components, "FEW_EDGES", 0),
        changed_setting(spark, "spark.sql.session.timeZone", "Pacific/Chatham"),
        recorded_plans(spark) as plans,
    ):
        results = run_queries(spark, damaged, QUERIES)
    inner_plans.update(plans)
    return results


@pytest.fixture(scope="module")
def on_arbitrary(spark, tmp_path_factory):
    return run_queries(
        spark,
        write_random_tables(tmp_path_factory.mktemp("arbitrary"), seed=1),
        sql.list_sql_queries(),
    )


@pytest.fixture(scope="module")
def on_empty(spark, empty):
    return run_queries(spark, empty, QUERIES)


@pytest.mark.parametrize("name", sql.list_sql_queries())
def test_matches_its_statement(on_sample, name):
    _, found = on_sample[name].result()
    assert len(found)


@pytest.mark.parametrize("name", sql.list_sql_queries())
def test_matches_its_statement_on_damaged_data(on_damaged, name):
    on_damaged[name].result()


@pytest.mark.parametrize("name", sql.list_sql_queries())
def test_matches_its_statement_on_arbitrary_values(on_arbitrary, name):
    on_arbitrary[name].result()


@pytest.mark.parametrize(
    "name",
    sorted(QUERIES.keys() - {*sql.list_sql_queries(), "player_history_all_fields"}),
)
def test_models_and_estimates_cope_with_damaged_data(on_damaged, name):
    _, found = on_damaged[name].result()
    assert len(found)
    for column in set(found.column_names) - {"actual", "country"}:
        assert not pc.any(found[column].is_null(nan_is_null=True)).as_py(), column


@pytest.mark.parametrize("name", QUERIES)
def test_no_plan_has_a_cross_join_a_row_udf_or_a_single_partition(
    on_damaged, inner_plans, name
):
    last = get_physical_plan(on_damaged[name].result()[0])
    assert "Exchange SinglePartition" not in last
    for plan in [last, *inner_plans.get(name, [])]:
        assert not re.findall(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
        )
        # A figure about a whole table may be gathered, from one row per task.
        assert all(
            "keys=[]" in below or "key=[]" in below
            for below in re.findall(r"SinglePartition.*\n.*", plan)
        )


@pytest.mark.parametrize(
    ("name", "source"),
    [("snapshot_publish", "body"), ("transfer_recommendations", "player_id")],
)
def test_the_plans_checked_include_those_that_scan_and_shuffle(
    on_damaged, inner_plans, name, source
):
    assert any(
        re.search(f"FileScan parquet .*{source}", plan) and "Exchange" in plan
        for plan in inner_plans[name]
    )


@pytest.mark.parametrize(
    "name", ["squad_validation", "automatic_substitutions", "squad_scores"]
)
def test_picks_are_never_shuffled_one_by_one(on_damaged, inner_plans, name):
    plans = "\n".join(
        [get_physical_plan(on_damaged[name].result()[0]), *inner_plans.get(name, [])]
    )
    in_place = r"- (\*\(\d+\) )?(Project|Filter|ColumnarToRow)"
    steps = [line for line in plans.splitlines() if not re.search(in_place, line)]
    above_picks = [
        above
        for above, step in pairwise(steps)
        if re.search(r"FileScan parquet \[[^]]*slot#", step)
    ]
    assert above_picks and all("partial_collect_set" in above for above in above_picks)


def test_discovering_history_fields_finds_the_declared_ones(on_sample):
    discovered, declared = (
        on_sample[name].result()[0]
        for name in ("player_history_all_fields", "player_history")
    )
    assert sorted(discovered.columns) == sorted(declared.columns)
    assert rows(discovered.select(*declared.columns)) == rows(declared)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_give_no_rows(on_empty, name):
    _, found = on_empty[name].result()
    assert len(found) == 0
