import math
from collections import defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    at,
    get_data_dir,
    make_records,
    rows,
    fetch_sql_rows,
    squad,
    table,
)
from touchline.operators import communities, managers, ownership
from touchline.operators.skew import ROWS_PER_SALT_SETTING, SaltingPlan
from touchline.plans.managers import approx_rank_cutoffs
from touchline.plans.players import approx_distinct_owners


def make_manager_gameweeks(columns, *values):
    return table(
        "manager_gameweeks",
        [{"fetched_at": at(0), **record} for record in make_records(columns, *values)],
    )


def test_ties_share_a_rank_and_movement_skips_missing_gameweeks():
    manager_gameweeks_df = make_manager_gameweeks(
        "manager_id gw points transfers_cost",
        *[(1, 1, 50, 0), (2, 1, 54, 4), (3, 1, None, None)],
        *[(1, 2, 10, 0), (2, 2, 20, None)],
        *[(1, 3, 0, 0), (3, 3, 99, 0)],
    )
    assert rows(
        managers.rank_managers(manager_gameweeks_df),
        "gw manager_id total_points gw_rank overall_rank movement",
    ) == [
        (1, 1, 50, 1, 1, None),
        (1, 2, 50, 1, 1, None),
        (1, 3, 0, 3, 3, None),
        (2, 1, 60, 2, 2, -1),
        (2, 2, 70, 1, 1, 0),
        (3, 1, 60, 2, 2, 0),
        (3, 3, 99, 1, 1, 2),
    ]


def test_tied_managers_are_all_elite():
    picks_df = table("picks", squad(1, [7], gw=2) + squad(2, [7, 8], gw=2))
    result_df = ownership.compute_elite_differentials(
        picks_df, make_manager_gameweeks("manager_id gw points", (1, 2, 80))
    )
    assert rows(result_df) == [(1, 7, 2, 2, 0, 1.0, None), (1, 8, 2, 1, 0, 0.5, None)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, setting, how):
    setting(ROWS_PER_SALT_SETTING, 50)
    fact_df = spark.range(900).selectExpr(
        "if(id % 3 = 0, 0, id % 40) AS snapshot_id", "id % 7 AS gw", "id AS manager_id"
    )
    lookup_df = spark.range(100).selectExpr(
        "id % 20 AS snapshot_id", "id % 3 AS gw", "id AS value"
    )
    join_keys = ["snapshot_id", "gw"]
    assert rows(SaltingPlan(fact_df).join(fact_df, lookup_df, join_keys, how)) == rows(
        fact_df.join(lookup_df, join_keys, how)
    )


def test_salting_spreads_skewed_snapshot_across_partitions(spark, setting):
    setting(ROWS_PER_SALT_SETTING, 100)
    setting("spark.sql.adaptive.enabled", "false")
    fact_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS snapshot_id", "id AS manager_id"
    )
    lookup_df = fact_df.groupBy("snapshot_id").count().hint("merge")

    def get_max_partition_share(joined_df):
        return (
            max(
                count
                for _, count in rows(joined_df.groupBy(F.spark_partition_id()).count())
            )
            / 30_000
        )

    assert get_max_partition_share(fact_df.join(lookup_df, "snapshot_id")) > 1 / 3
    assert (
        get_max_partition_share(
            SaltingPlan(fact_df).join(fact_df, lookup_df, ["snapshot_id"])
        )
        < 1 / 6
    )


@pytest.mark.parametrize("managers_per_shard", [10_000, 25])
def test_communities_are_connected_components_of_any_diameter(managers_per_shard):
    rng = Random(5)
    ids = rng.sample(range(10**17, 10**17 + 10_000), 330)
    chain_ids = ids[:200]
    clique_ids = ids[200:320]
    isolated_ids = ids[320:]
    leagues = defaultdict(list)
    for league_index, members in enumerate([*pairwise(chain_ids), clique_ids]):
        for manager_id in members:
            leagues[manager_id].append(
                {"id": 10**17 + league_index, "league_type": "private"}
            )
    ignored_leagues = [
        None,
        {"id": None, "league_type": "private"},
        {"id": 1, "league_type": "public"},
    ]
    profiles = [
        {"manager_id": manager_id, "leagues": leagues[manager_id] + ignored_leagues}
        for manager_id in ids[:-1]
    ]
    profiles += [
        {"manager_id": ids[-1]},
        profiles[0],
        {**profiles[1], "snapshot_id": 2},
    ]

    components = [
        chain_ids,
        clique_ids,
        *[[isolated_id] for isolated_id in isolated_ids],
    ]
    expected = sorted(
        (1, manager_id, min(component), len(component))
        for component in components
        for manager_id in component
    )
    result_df = communities.find_league_communities(
        table("managers", profiles), managers_per_shard
    )
    assert rows(result_df) == [*expected, (2, ids[1], ids[1], 1)]


def test_stratified_sample_is_exact_unbiased_and_deterministic():
    stratum_sizes = {"Big": 20_001, "Small": 10, "": 11, None: 1}
    population = [
        (country, position)
        for country, size in stratum_sizes.items()
        for position in range(size)
    ]
    profiles = [
        {"manager_id": id, "country": country}
        for id, (country, _) in enumerate(population)
    ]
    sampled_rows = rows(managers.sample(table("managers", profiles)))

    for country, size in stratum_sizes.items():
        quota = math.ceil(size / 10)
        assert [row[3:] for row in sampled_rows if row[2] == country] == [
            (size, size / quota)
        ] * quota
    relative_positions = [
        (population[id][1] + 0.5) / size for _, id, _, size, _ in sampled_rows
    ]
    assert abs(np.mean(relative_positions) - 0.5) <= 1.2 / math.sqrt(len(sampled_rows))
    assert (
        rows(
            managers.sample(
                table("managers", profiles[::-1] + profiles[:500]).repartition(5)
            )
        )
        == sampled_rows
    )


def assert_cutoffs_within_tolerance(cutoffs, points):
    assert [percentile for percentile, _, _ in cutoffs] == [50, 75, 90, 99]
    assert [cutoff for _, _, cutoff in cutoffs] == sorted(
        cutoff for _, _, cutoff in cutoffs
    )
    for percentile, count, cutoff in cutoffs:
        assert count == len(points)
        assert cutoff in points
        assert (points <= cutoff).sum() >= (percentile / 100 - 0.005) * count - 1
        assert (points < cutoff).sum() <= (percentile / 100 + 0.005) * count + 1


def test_cutoff_rank_error_is_within_half_a_percent_on_large_input():
    points = np.random.default_rng(6).integers(100_000, size=60_000)
    manager_gameweeks_df = make_manager_gameweeks(
        "manager_id gw points",
        (-1, 1, None),
        *[(id, 1, score) for id, score in enumerate(points.tolist())],
    )
    assert_cutoffs_within_tolerance(
        rows(
            managers.estimate_rank_cutoffs(manager_gameweeks_df),
            "percentile managers cutoff",
        ),
        points,
    )


def test_cutoffs_on_sample_data(spark):
    data_dir = get_data_dir("sf0.01")
    cutoffs_by_gameweek = defaultdict(list)
    for snapshot_id, gw, *cutoff in rows(approx_rank_cutoffs(spark, data_dir)):
        cutoffs_by_gameweek[snapshot_id, gw].append(cutoff)
    points_sql = """
        SELECT snapshot_id, gw, list(points) FROM (
            SELECT snapshot_id, gw, manager_id, last(points ORDER BY fetched_at) AS points
            FROM manager_gameweeks GROUP BY ALL
        ) WHERE points IS NOT NULL GROUP BY ALL
    """
    for snapshot_id, gw, points in fetch_sql_rows(data_dir, points_sql):
        assert_cutoffs_within_tolerance(
            cutoffs_by_gameweek.pop((snapshot_id, gw)), np.array(points)
        )
    assert not cutoffs_by_gameweek


def assert_estimates_within_tolerance(estimates, exact):
    estimates = np.array(estimates)
    exact = np.array(exact)
    assert (estimates[:, [0, 1, 4, 5]] == exact[:, [0, 1, 4, 5]]).all()
    counts = exact[:, 2:4]
    errors = np.abs(estimates - exact)[:, 2:4]
    assert ((errors <= np.maximum(0.05 * counts, 2)).mean(axis=0) >= 0.99).all()
    assert (errors <= np.maximum(0.15 * counts, 3)).all()
    assert (errors[counts == 0] == 0).all()


def test_owner_estimates_for_widely_owned_players(spark):
    picks_df = (
        spark.range(60_000)
        .selectExpr(
            "1L AS snapshot_id",
            "id AS manager_id",
            "explode(sequence(1L, 20L)) AS player_id",
        )
        .filter("manager_id % player_id = 0")
        .selectExpr("*", "player_id = 2 AS is_captain", "explode(array(3L, 5L)) AS gw")
    )
    exact = [
        (1, player_id, math.ceil(60_000 / player_id), 30_000 * (player_id == 2), 3, 5)
        for player_id in range(1, 21)
    ]
    assert_estimates_within_tolerance(
        rows(ownership.estimate_season_owners(picks_df)), exact
    )


def test_owner_estimates_on_sample_data(spark):
    data_dir = get_data_dir("sf0.01")
    exact_counts_sql = """
        SELECT snapshot_id, player_id, count(DISTINCT manager_id), count(DISTINCT manager_id) FILTER (is_captain),
               min(gw), max(gw)
        FROM picks GROUP BY ALL ORDER BY ALL
    """
    assert_estimates_within_tolerance(
        rows(approx_distinct_owners(spark, data_dir)),
        fetch_sql_rows(data_dir, exact_counts_sql),
    )
