"""Per-team fixture rows and the result aggregation shared by all standings tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import is_true, alias_columns, total
from touchline.rules import DRAW_POINTS, WIN_POINTS

TEAM_KEY = ["snapshot_id", "team_id"]

# Played, won, drawn, lost, goals for and against, goal difference and points.
STANDINGS_COLUMNS = ["gp", "w", "d", "l", "gf", "ga", "gd", "pts"]


def by_side(home_col: str, away_col: str) -> Column:
    """Select ``home_col`` for the home team's row and ``away_col`` for the away team's row."""
    return F.expr(f"if(was_home, {home_col}, {away_col})")


def explode_fixture_sides(fixtures: DataFrame) -> DataFrame:
    """Explode each fixture into a home and an away row with that team's ``gf``, ``ga`` and ``difficulty``."""
    return fixtures.withColumn("was_home", F.explode(F.lit([True, False]))).withColumns(
        {
            "team_id": by_side("team_h", "team_a"),
            "opponent_id": by_side("team_a", "team_h"),
            "gf": by_side("team_h_score", "team_a_score"),
            "ga": by_side("team_a_score", "team_h_score"),
            "difficulty": by_side("team_h_difficulty", "team_a_difficulty"),
        }
    )


def get_match_results(fixtures: DataFrame) -> DataFrame:
    """Return one row per team and finished match, with ``win``, ``draw`` and ``loss`` flags.

    Any result other than a win or a draw is a loss, so a null score counts as a loss for both teams.
    """
    is_win = is_true(F.col("gf") > F.col("ga"))
    is_draw = is_true(F.col("gf") == F.col("ga"))
    return explode_fixture_sides(fixtures.filter("finished")).withColumns(
        {"win": is_win, "draw": is_draw, "loss": ~(is_win | is_draw)}
    )


def filter_scored_fixtures(fixtures: DataFrame) -> DataFrame:
    """Return finished fixtures where both scores are non-null."""
    return fixtures.filter(
        "finished AND team_h_score IS NOT NULL AND team_a_score IS NOT NULL"
    )


def filter_unfinished_fixtures(fixtures: DataFrame) -> DataFrame:
    """Return fixtures where ``finished`` is false or null."""
    return fixtures.filter("finished IS NOT TRUE")


def aggregate_results(
    results: DataFrame, *keys: str, **extra_aggregates: Column
) -> DataFrame:
    """Aggregate ``get_match_results`` output by ``keys`` into ``STANDINGS_COLUMNS`` and any ``extra_aggregates``."""
    aggregates = alias_columns(
        gp=F.count("*"),
        w=F.count_if("win"),
        d=F.count_if("draw"),
        l=F.count_if("loss"),
        gf=total("gf"),
        ga=total("ga"),
        **extra_aggregates,
    )
    derived_columns = {
        "gd": F.col("gf") - F.col("ga"),
        "pts": WIN_POINTS * F.col("w") + DRAW_POINTS * F.col("d"),
    }
    return results.groupBy(*keys).agg(*aggregates).withColumns(derived_columns)
