"""Manager-level aggregations: ranks, league standings, chip usage, retention and sampling.

Snapshots and leagues can be arbitrarily large, so these operators never sort one in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import array_sum, alias_columns, total
from touchline.operators.selection import current_results
from touchline.operators.skew import SaltingPlan, compute_score_ranks
from touchline.operators.squads import GAMEWEEK_KEY, MANAGER_KEY, SQUAD_KEY
from touchline.storage import checkpoint

# The relative rank error of percentile_approx is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000

# Each stratum is split into 2^16 hash ranges, which are sorted independently.
TICKET_RANGE_BITS = 16


def has_activity() -> Column:
    """Return a predicate that is true if the manager made a transfer or played a chip in the gameweek."""
    return F.expr("coalesce(transfers, 0) > 0 OR chip IS NOT NULL")


def rank_managers(manager_gameweeks: DataFrame) -> DataFrame:
    """Compute each manager's exact weekly rank, overall rank and places gained for every gameweek."""
    season_window = Window.partitionBy(*MANAGER_KEY).orderBy("gw")
    running_total = F.sum("net_points").over(season_window).alias("total_points")
    scores = checkpoint(
        current_results(manager_gameweeks).select(
            *SQUAD_KEY, "net_points", running_total
        )
    )
    salting_plan, ranked = SaltingPlan(scores), scores
    for score_col, rank_col in {
        "net_points": "gw_rank",
        "total_points": "overall_rank",
    }.items():
        score_ranks = compute_score_ranks(scores, GAMEWEEK_KEY, score_col).select(
            *GAMEWEEK_KEY, score_col, F.col("rank").alias(rank_col)
        )
        ranked = salting_plan.join(ranked, score_ranks, [*GAMEWEEK_KEY, score_col])
    movement = F.lag("overall_rank").over(season_window) - F.col("overall_rank")
    return ranked.select(
        *scores.columns, "gw_rank", "overall_rank", movement.alias("movement")
    )


def estimate_rank_cutoffs(
    manager_gameweeks: DataFrame, percentiles: Sequence[int] = (50, 75, 90, 99)
) -> DataFrame:
    """Compute approximate ``percentiles`` of points for each gameweek, before transfer costs."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        current_results(manager_gameweeks)
        .filter("points IS NOT NULL")
        .groupBy(*GAMEWEEK_KEY)
        .agg(
            *alias_columns(
                managers=F.count("*"),
                cutoffs=F.percentile_approx("points", fractions, PERCENTILE_ACCURACY),
            )
        )
        .select(
            "*",
            F.explode(F.map_from_arrays(F.lit(list(percentiles)), "cutoffs")).alias(
                "percentile", "cutoff"
            ),
        )
        .select(*GAMEWEEK_KEY, "percentile", "managers", "cutoff")
    )


def compute_league_standings(
    managers: DataFrame, manager_gameweeks: DataFrame
) -> DataFrame:
    """Compute the standings of each manager league, including the points ``behind`` the leader."""
    league_key = ["snapshot_id", "league_id"]
    totals = (
        current_results(manager_gameweeks)
        .groupBy(*MANAGER_KEY)
        .agg(F.sum("net_points").alias("total_points"))
    )
    members = checkpoint(
        managers.selectExpr(
            *MANAGER_KEY,
            "squad_name",
            "array_distinct(array_compact(leagues.id)) AS league_ids",
        )
        .distinct()
        .join(totals, MANAGER_KEY, "left")
        .fillna(0, ["total_points"])
        .select(
            *MANAGER_KEY,
            "squad_name",
            "total_points",
            F.explode("league_ids").alias("league_id"),
        )
    )
    return (
        SaltingPlan(members, league_key)
        .join(
            members,
            compute_score_ranks(members, league_key, "total_points"),
            [*league_key, "total_points"],
        )
        .selectExpr(
            *league_key,
            "manager_id",
            "squad_name",
            "total_points",
            "members",
            "rank AS league_rank",
            "best - total_points AS behind",
        )
    )


def season_totals(results: DataFrame) -> DataFrame:
    """Aggregate each manager's season to date. Expects one row per manager and gameweek with a ``corrected`` flag."""
    aggregates = alias_columns(
        gameweeks=F.count("*"),
        total_points=F.sum("net_points"),
        last_gw=F.max("gw"),
        last_points=F.max_by("points", "gw"),
        corrected=F.count_if("corrected"),
    )
    return results.groupBy(*MANAGER_KEY).agg(*aggregates)


def chip_returns(manager_gameweeks: DataFrame) -> DataFrame:
    """Compute each chip's peak usage gameweek and its users' mean points against that week's no-chip baseline."""
    weekly_stats = (
        current_results(manager_gameweeks)
        .groupBy(*GAMEWEEK_KEY, "chip")
        .agg(
            *alias_columns(
                uses=F.count("*"), scored=F.count("points"), points=F.sum("points")
            )
        )
    )
    no_chip_mean = F.when(F.col("chip").isNull(), F.try_divide("points", "scored"))

    def sum_if_has_baseline(value: Column) -> Column:
        return total(F.when(F.col("baseline").isNotNull(), value))

    compared_count = sum_if_has_baseline(F.col("scored"))
    aggregates = alias_columns(
        uses=F.sum("uses"),
        peak_gw=F.min_by("gw", F.struct(-F.col("uses"), "gw")),
        compared=compared_count,
        mean_points=F.try_divide(sum_if_has_baseline(F.col("points")), compared_count),
        mean_baseline=F.try_divide(
            sum_if_has_baseline(F.col("baseline") * F.col("scored")), compared_count
        ),
    )
    return (
        weekly_stats.withColumn(
            "baseline", F.max(no_chip_mean).over(Window.partitionBy(*GAMEWEEK_KEY))
        )
        .filter("chip IS NOT NULL")
        .groupBy("snapshot_id", "chip")
        .agg(*aggregates)
    )


def compute_retention(manager_gameweeks: DataFrame) -> DataFrame:
    """Compute retention per starting-gameweek cohort: the share last active in or after each gameweek."""
    last_active_gw = F.coalesce(F.max(F.when(has_activity(), F.col("gw"))), F.min("gw"))
    cohorts = (
        current_results(manager_gameweeks)
        .groupBy(*MANAGER_KEY)
        .agg(F.min("gw").alias("cohort_gw"), last_active_gw.alias("last_action"))
        .groupBy("snapshot_id", "cohort_gw", "last_action")
        .count()
        .groupBy("snapshot_id", "cohort_gw")
        .agg(
            F.sum("count").alias("cohort_size"),
            F.collect_list(F.struct("last_action", "count")).alias("endings"),
        )
    )
    active_count = array_sum(
        "endings", lambda x: F.when(x["last_action"] >= F.col("gw"), x["count"])
    )
    return (
        cohorts.join(manager_gameweeks.select(*GAMEWEEK_KEY).distinct(), "snapshot_id")
        .filter("gw >= cohort_gw")
        .select(
            "snapshot_id",
            "cohort_gw",
            "gw",
            "cohort_size",
            active_count.alias("active"),
        )
        .withColumn("retention", F.col("active") / F.col("cohort_size"))
    )


def sample(managers: DataFrame, one_in_n: int = 10, seed: int = 0) -> DataFrame:
    """Draw a stratified sample of exactly 1 / ``one_in_n`` of managers (rounded up), with sampling weights.

    Strata are defined by snapshot and country. The managers with the lowest seeded hashes are selected,
    so the sample is deterministic. Row counts per hash range identify the ranges that contain sampled
    rows, and only those are sorted.
    """
    stratum_key = ["snapshot_id", "nation"]
    hash_range_key = [*stratum_key, "ticket_range"]
    hashed_managers = (
        managers.select(*MANAGER_KEY, "country")
        .distinct()
        .withColumn("ticket", F.xxhash64(F.lit(seed), *MANAGER_KEY))
        # Wrap country in a struct to make the join null-safe.
        .withColumns(
            {
                "nation": F.struct("country"),
                "ticket_range": F.shiftright("ticket", 64 - TICKET_RANGE_BITS),
            }
        )
    )
    stratum_window = Window.partitionBy(*stratum_key)
    preceding_count = F.sum("count").over(
        stratum_window.orderBy("ticket_range")
    ) - F.col("count")
    sampled_ranges = (
        hashed_managers.groupBy(*hash_range_key)
        .count()
        .withColumn("stratum_size", F.sum("count").over(stratum_window))
        .withColumn("drawn", F.ceil(F.col("stratum_size") / one_in_n))
        .withColumn("places_left", F.col("drawn") - preceding_count)
        .filter("places_left > 0")
    )
    return (
        hashed_managers.join(sampled_ranges, hash_range_key)
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy(*hash_range_key).orderBy("ticket", "manager_id")
            ),
        )
        .filter("place <= places_left")
        .selectExpr(
            *MANAGER_KEY, "country", "stratum_size", "stratum_size / drawn AS weight"
        )
    )
