"""League tables (current, by gameweek, by venue and all-time) and recent team form."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import alias_columns
from touchline.functions.names import venue
from touchline.operators.matches import (
    STANDINGS_COLUMNS,
    TEAM_KEY,
    get_match_results,
    aggregate_results,
    explode_fixture_sides,
)
from touchline.operators.selection import filter_to_latest_capture, get_listed_teams
from touchline.rules import DRAW_POINTS, WIN_POINTS


def _unique_position(*partition_keys: str) -> Column:
    """Number teams 1..n by points, goal difference, then team list order. Goals scored is not a tiebreaker."""
    window = Window.partitionBy(*partition_keys).orderBy(
        F.desc("pts"), F.desc("gd"), "team_ord", "team_id"
    )
    return F.row_number().over(window).cast("bigint")


def _position_with_ties(*partition_keys: str) -> Column:
    """Rank by points, then goal difference; ties share a rank and leave gaps."""
    return (
        F.rank()
        .over(Window.partitionBy(*partition_keys).orderBy(F.desc("pts"), F.desc("gd")))
        .cast("bigint")
    )


def _with_match_totals(
    teams: DataFrame, results: DataFrame, keys: list[str]
) -> DataFrame:
    """Join aggregated results to each team, filling in zeros for teams with no matches."""
    return teams.join(aggregate_results(results, *keys), keys, "left").fillna(
        0, STANDINGS_COLUMNS
    )


def league_table(fixtures: DataFrame, teams: DataFrame) -> DataFrame:
    """Build each snapshot's league table, with one row per listed team.

    Every finished fixture counts, including duplicates and fixtures against unlisted teams.
    """
    standings = _with_match_totals(
        get_listed_teams(teams), get_match_results(fixtures), TEAM_KEY
    )
    return standings.select(
        "snapshot_id",
        *alias_columns(position=_unique_position("snapshot_id"), id=F.col("team_id")),
        *STANDINGS_COLUMNS,
        "team",
    )


def home_away_tables(fixtures: DataFrame, teams: DataFrame) -> DataFrame:
    """Build each snapshot's standings for home matches (``venue`` 'H') and away matches ('A')."""
    team_venues = get_listed_teams(teams).withColumn(
        "venue", F.explode(F.lit(["H", "A"]))
    )
    results = get_match_results(fixtures).withColumn("venue", venue())
    standings = _with_match_totals(
        team_venues, results, ["snapshot_id", "venue", "team_id"]
    )
    return standings.withColumn(
        "position", _unique_position("snapshot_id", "venue")
    ).drop("team_ord", "gd")


def build_standings_by_gameweek(fixtures: DataFrame, teams: DataFrame) -> DataFrame:
    """Build the standings after each gameweek with a finished match; ``movement`` is the positions gained."""
    finished_fixtures = fixtures.filter(
        "finished AND event IS NOT NULL"
    ).withColumnRenamed("event", "gw")
    team_gameweeks = get_listed_teams(teams).join(
        finished_fixtures.select("snapshot_id", "gw").distinct(), "snapshot_id"
    )
    gameweek_totals = _with_match_totals(
        team_gameweeks,
        get_match_results(finished_fixtures),
        ["snapshot_id", "gw", "team_id"],
    )
    team_window = Window.partitionBy(*TEAM_KEY).orderBy("gw")
    return (
        gameweek_totals.withColumns(
            {name: F.sum(name).over(team_window) for name in ("gp", "pts", "gd")}
        )
        .withColumn("position", _unique_position("snapshot_id", "gw"))
        .withColumn("movement", F.lag("position").over(team_window) - F.col("position"))
        .select(
            "snapshot_id", "gw", "team_id", "gp", "pts", "gd", "position", "movement"
        )
    )


def season_table(fixtures: DataFrame) -> DataFrame:
    """Build standings per ``season_id`` from fixtures alone. With no team list, ties share a position."""
    keys = ["season_id", "team_id"]
    standings = _with_match_totals(
        explode_fixture_sides(fixtures).select(*keys).distinct(),
        get_match_results(fixtures),
        keys,
    )
    return standings.withColumn("position", _position_with_ties("season_id")).drop(
        "gf", "ga"
    )


def build_all_time_table(
    fixtures: DataFrame, teams: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Aggregate all seasons of each competition per club, identifying clubs by short name."""
    latest_fixtures = filter_to_latest_capture(fixtures, snapshots)
    latest_snapshots = latest_fixtures.select(
        "snapshot_id", "competition_id"
    ).distinct()
    season_totals = _with_match_totals(
        get_listed_teams(teams).join(latest_snapshots, "snapshot_id"),
        get_match_results(latest_fixtures),
        TEAM_KEY,
    )
    return (
        season_totals.withColumn("position", _unique_position("snapshot_id"))
        .groupBy("competition_id", "team")
        .agg(
            F.count_distinct("snapshot_id").alias("seasons"),
            *[F.sum(name).alias(name) for name in ("gp", "pts", "gd")],
            F.min("position").alias("best_position"),
        )
        .withColumn("all_time_rank", _position_with_ties("competition_id"))
    )


def compute_head_to_head(
    fixtures: DataFrame, teams: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Compute each club's record against each opponent it has played, across all seasons of a competition."""
    clubs = get_listed_teams(teams).drop("team_ord")
    opponents = clubs.withColumnsRenamed({"team_id": "opponent_id", "team": "opponent"})
    results = (
        get_match_results(filter_to_latest_capture(fixtures, snapshots))
        .join(clubs, TEAM_KEY)
        .join(opponents, ["snapshot_id", "opponent_id"])
        .filter("team <> opponent")
    )
    return aggregate_results(
        results, "competition_id", "team", "opponent", last_met=F.max("kickoff_time")
    ).drop("gd", "pts")


def team_form(fixtures: DataFrame, teams: DataFrame, num_matches: int = 5) -> DataFrame:
    """Return each team's last ``num_matches`` results as W/D/L, oldest first, with its current and longest streaks."""
    ordered_results_sql = """
        listagg(CASE WHEN win THEN 'W' WHEN draw THEN 'D' ELSE 'L' END)
        WITHIN GROUP (ORDER BY event NULLS LAST, kickoff_time NULLS LAST, ord, was_home DESC)
    """
    season_results = (
        get_match_results(fixtures)
        .groupBy(*TEAM_KEY)
        .agg(F.expr(ordered_results_sql).alias("letters"))
    )
    outcomes = F.coalesce("letters", F.lit(""))
    form = F.right(outcomes, F.lit(num_matches))

    def count_outcome(outcome: str) -> Column:
        return F.regexp_count(form, F.lit(outcome))

    def longest_streak(break_pattern: str) -> Column:
        return F.array_max(F.transform(F.split(outcomes, break_pattern), F.length))

    metrics = {
        "form_points": WIN_POINTS * count_outcome("W")
        + DRAW_POINTS * count_outcome("D"),
        "current_run": F.length(outcomes)
        - F.length(F.rtrim(outcomes, F.right(outcomes, F.lit(1)))),
        "longest_wins": longest_streak("[DL]"),
        "longest_unbeaten": longest_streak("L"),
    }
    return (
        get_listed_teams(teams)
        .join(season_results, TEAM_KEY, "left")
        .select(
            *TEAM_KEY,
            form.alias("form"),
            *[value.cast("bigint").alias(name) for name, value in metrics.items()],
        )
    )
