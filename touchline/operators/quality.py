"""Data quality checks for issues that distort results without failing any job."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import total
from touchline.operators.matches import (
    TEAM_KEY,
    get_match_results,
    explode_fixture_sides,
)
from touchline.operators.partitions import repartition_by_rows
from touchline.operators.selection import (
    deduplicate_appearances,
    get_latest_records,
    get_listed_teams,
)

VALIDATION_CHECKS = [
    "shared_names",
    "repeated_players",
    "repeated_fixtures",
    "teamless_players",
    "unknown_team_fixtures",
    "scoreless_results",
    "idle_teams",
]


def validate_snapshots(
    teams: DataFrame, players: DataFrame, gameweeks: DataFrame, fixtures: DataFrame
) -> DataFrame:
    """Count violations of each check in ``VALIDATION_CHECKS`` per snapshot.

    ``passed`` is true if there are no violations and at most one gameweek is flagged ``is_next``.
    """
    listed_teams = get_listed_teams(teams)
    fixture_sides = explode_fixture_sides(fixtures)

    def find_duplicates(df: DataFrame, column: str) -> DataFrame:
        return df.groupBy("snapshot_id", column).count().filter(F.col("count") > 1)

    check_results = [
        ("shared_names", find_duplicates(teams, "short_name")),
        ("repeated_players", find_duplicates(players, "id")),
        ("repeated_fixtures", find_duplicates(fixtures, "id")),
        (
            "teamless_players",
            players.withColumnRenamed("team", "team_id").join(
                listed_teams, TEAM_KEY, "left_anti"
            ),
        ),
        (
            "unknown_team_fixtures",
            fixture_sides.join(listed_teams, TEAM_KEY, "left_anti")
            .select("snapshot_id", "ord")
            .distinct(),
        ),
        (
            "scoreless_results",
            fixtures.filter(
                "finished AND (team_h_score IS NULL OR team_a_score IS NULL)"
            ),
        ),
        (
            "idle_teams",
            listed_teams.join(
                fixture_sides.select(*TEAM_KEY).distinct(), TEAM_KEY, "left_anti"
            ),
        ),
        ("next_flags", gameweeks.filter("is_next")),
        *[("seen", table) for table in (teams, players, gameweeks, fixtures)],
    ]
    labelled_results = [
        df.select("snapshot_id", F.lit(name).alias("finding"))
        for name, df in check_results
    ]
    return (
        functools.reduce(DataFrame.union, labelled_results)
        .groupBy("snapshot_id")
        .agg(
            *[
                F.count_if(F.col("finding") == name).alias(name)
                for name in (*VALIDATION_CHECKS, "next_flags")
            ]
        )
        .withColumn(
            "passed", (F.greatest(*VALIDATION_CHECKS) == 0) & (F.col("next_flags") <= 1)
        )
    )


def history_reconciliation(fixtures: DataFrame, appearances: DataFrame) -> DataFrame:
    """Reconcile each team's score in finished matches with its players' goals and return the mismatches.

    Snapshots without any appearance records are skipped.
    """
    join_keys = ["snapshot_id", "fixture_id", "was_home"]
    appearance_totals = (
        repartition_by_rows(
            deduplicate_appearances(appearances), *join_keys, size=appearances.count()
        )
        .groupBy(*join_keys)
        .agg(F.count("*").alias("lines"), total("goals_scored").alias("player_goals"))
    )
    fixtures_to_check = fixtures.join(
        appearances.select("snapshot_id").distinct(), "snapshot_id", "left_semi"
    )
    mismatch_reason_sql = """
        CASE WHEN score IS NULL THEN 'no_score'
             WHEN lines = 0 THEN 'no_lines'
             WHEN player_goals < score THEN 'too_few'
             WHEN player_goals > score THEN 'too_many' END
    """
    return (
        get_match_results(
            get_latest_records(fixtures_to_check, ["snapshot_id", "id"], "ord")
        )
        .selectExpr("snapshot_id", "id AS fixture_id", "was_home", "gf AS score")
        .join(appearance_totals, join_keys, "left")
        .fillna(0, ["lines", "player_goals"])
        .withColumn("problem", F.expr(mismatch_reason_sql))
        .filter("problem IS NOT NULL")
    )
