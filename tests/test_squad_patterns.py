"""Tests comparing the pruned pair and itemset searches with brute-force enumeration."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import rows, squad, table
from touchline.operators import ownership, player_groups, similarity


def make_picks(squads):
    return table(
        "picks",
        [
            pick
            for manager, players in enumerate(squads)
            for pick in squad(manager, players)
        ],
    )


def make_squad_variants(rng, sizes, each):
    """Generate `each` variants of a random template squad per size by dropping and adding a few players."""
    squads = []
    for size in sizes:
        template = rng.sample(range(80), size)
        for _ in range(each):
            retained_players = rng.sample(
                template, max(1, size - rng.randint(0, 1 + size // 4))
            )
            squads.append(
                {*retained_players, *rng.sample(range(80), rng.randint(0, 2))}
            )
    return squads


@pytest.mark.parametrize(
    ("threshold", "depth"),
    [
        (Fraction(3, 4), None),
        (Fraction(3, 4), 6),
        (Fraction(1, 2), 3),
        (Fraction(1), 1),
    ],
)
def test_similar_squads_match_brute_force_across_squad_sizes(threshold, depth):
    squads = make_squad_variants(
        Random(2), sizes=[1, 2, 3, 4, 8, 11, 15, 15, 20, 24, 26, 50], each=25
    )
    expected = [
        (a, b, len(squad_a & squad_b), len(squad_a & squad_b) / len(squad_a | squad_b))
        for (a, squad_a), (b, squad_b) in combinations(enumerate(squads), 2)
        if Fraction(len(squad_a & squad_b), len(squad_a | squad_b)) >= threshold
    ]
    assert len(expected) > 50
    assert (
        rows(
            similarity.find_similar_squads(make_picks(squads), threshold, depth).drop(
                "snapshot_id", "gw"
            )
        )
        == expected
    )


def test_large_group_of_duplicate_squads_yields_each_pair_once():
    num_copies = 600
    picks_df = make_picks([range(15)] * num_copies + [range(1, 16), range(30, 45)])
    grouped_pairs = (
        similarity.find_similar_squads(picks_df)
        .filter("manager_a < manager_b")
        .groupBy("manager_a", "manager_b", "shared")
    )
    pair_counts_df = grouped_pairs.count().groupBy("shared", "count").count()
    assert rows(pair_counts_df) == [
        (14, 1, num_copies),
        (15, 1, num_copies * (num_copies - 1) // 2),
    ]
    assert (
        rows(similarity.find_duplicate_squads(picks_df), "group_id group_size")
        == [(0, num_copies)] * num_copies
    )


def test_skewed_squad_comparisons_are_spread_across_partitions(monkeypatch):
    rng = Random(5)
    squads = [{*range(13), *rng.sample(range(13, 120), 2)} for _ in range(400)]
    squads += [set(rng.sample(range(120), 15)) for _ in range(800)]
    generate_candidates = similarity._meetings
    partition_sizes = []

    def record_partition_sizes(signatures_df):
        candidates_df = generate_candidates(signatures_df)
        partition_sizes.extend(
            count
            for _, count in rows(candidates_df.groupBy(F.spark_partition_id()).count())
        )
        return candidates_df

    monkeypatch.setattr(similarity, "LINEUPS_PER_PART", 32)
    monkeypatch.setattr(similarity, "_meetings", record_partition_sizes)
    actual = rows(
        similarity.find_similar_squads(make_picks(squads), depth=10),
        "manager_a manager_b",
    )
    pairs = combinations(enumerate(squads), 2)
    assert actual == [
        (a, b)
        for (a, squad_a), (b, squad_b) in pairs
        if 4 * len(squad_a & squad_b) >= 3 * len(squad_a | squad_b)
    ]
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


def test_top_pairs_include_less_popular_players_that_always_co_occur():
    rng = Random(3)
    squads = [
        {*rng.sample(range(20), 6), *((50, 51) if manager % 6 == 0 else ())}
        for manager in range(300)
    ]
    pair_counts = Counter(
        pair for players in squads for pair in combinations(sorted(players), 2)
    )
    top_pairs = sorted(pair_counts, key=lambda pair: (-pair_counts[pair], pair))[:20]
    assert (50, 51) in top_pairs
    expected = [
        (rank, *pair, pair_counts[pair]) for rank, pair in enumerate(top_pairs, start=1)
    ]
    assert (
        rows(
            ownership.find_co_owned_pairs(make_picks(squads)),
            "pair_rank player_a player_b together",
        )
        == expected
    )


@pytest.mark.parametrize("squads_per_shard", [1000, 40])
def test_frequent_itemsets_are_independent_of_shard_size(squads_per_shard):
    squads = make_squad_variants(Random(4), sizes=[3, 5, 6, 7, 8], each=40)
    support_counts = Counter(
        itemset
        for players in squads
        for size in range(2, 11)
        for itemset in combinations(sorted(players), size)
    )
    expected = sorted(
        (",".join(map(str, itemset)), len(itemset), count)
        for itemset, count in support_counts.items()
        if count >= 10
    )
    assert max(size for _, size, _ in expected) >= 7
    picks_df = make_picks(squads).union(table("picks", squad(999, range(15), gw=0)))
    itemsets_df = player_groups.mine_frequent_player_sets(
        picks_df, squads_per_shard=squads_per_shard
    )
    assert rows(itemsets_df, "player_ids set_size squads") == expected
