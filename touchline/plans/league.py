"""Queries for league standings, schedules and team ratings."""

from pyspark.sql import DataFrame, SparkSession

from touchline.jobs.intake import get_validated_lists
from touchline.models import ratings
from touchline.operators import calendar, changes, matches, schedule, standings
from touchline.sinks.reports import report_findings
from touchline.sources import season
from touchline.sources.tables import read_table, read_tables
from touchline.storage import checkpoint, resolve_output_folder


def _load_fixtures_and_teams(
    spark: SparkSession, data_dir: str, output: str | None
) -> list[DataFrame]:
    """Load fixtures and teams directly from stored responses, and report rejected snapshots."""
    return get_validated_lists(
        read_table(spark, data_dir, "payloads"),
        resolve_output_folder(spark, output),
        "fixtures",
        "teams",
    )


def league_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build each snapshot's league table from its stored fixture and team lists."""
    return standings.league_table(*_load_fixtures_and_teams(spark, data_dir, output))


def difficulty_grid(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return one row per team with the difficulty of each match in order, from stored responses."""
    return schedule.difficulty_grid(*_load_fixtures_and_teams(spark, data_dir, output))


def opponent_grid(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return one row per team with the opponent and venue of each match, from stored responses."""
    return schedule.opponent_grid(*_load_fixtures_and_teams(spark, data_dir, output))


def next_gameweek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's next gameweek from stored responses."""
    gameweeks = season.decode(read_table(spark, data_dir, "payloads"), "gameweeks")
    return calendar.get_next_gameweek(gameweeks).withColumnRenamed("next_gw", "gw")


def next_deadline(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the UTC deadline of each snapshot's next gameweek; unparseable deadlines are null and reported."""
    deadlines = checkpoint(
        calendar.next_deadline(
            season.decode(read_table(spark, data_dir, "payloads"), "gameweeks")
        )
    )
    report_findings(
        deadlines.filter("deadline IS NULL"),
        resolve_output_folder(spark, output),
        "unreadable_deadlines",
    )
    return deadlines.drop("deadline_time")


def match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per team per finished match, with goals and result."""
    return matches.get_match_results(read_table(spark, data_dir, "fixtures")).select(
        "snapshot_id",
        "ord",
        "was_home",
        "event",
        "team_id",
        "opponent_id",
        "gf",
        "ga",
        "win",
        "draw",
        "loss",
    )


def team_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per team per match, played or not, with goals and difficulty."""
    return matches.explode_fixture_sides(
        read_table(spark, data_dir, "fixtures")
    ).select(
        "snapshot_id",
        "ord",
        "was_home",
        "event",
        "team_id",
        "opponent_id",
        "finished",
        "gf",
        "ga",
        "difficulty",
    )


def team_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each team's matches in playing order, with opponent, venue and difficulty."""
    return schedule.build_team_schedule(
        *read_tables(spark, data_dir, "fixtures", "teams")
    )


def standings_by_gameweek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the standings after each gameweek, with each team's change in position."""
    return standings.build_standings_by_gameweek(
        *read_tables(spark, data_dir, "fixtures", "teams")
    )


def home_away_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build separate home and away standings for each snapshot."""
    return standings.home_away_tables(
        *read_tables(spark, data_dir, "fixtures", "teams")
    )


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's last five results, with its current and longest streaks."""
    return standings.team_form(*read_tables(spark, data_dir, "fixtures", "teams"))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each club's record against each opponent across all seasons of a competition."""
    return standings.compute_head_to_head(
        *read_tables(spark, data_dir, "fixtures", "teams", "snapshots")
    )


def all_time_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all-time standings for each competition, counting each season once."""
    return standings.build_all_time_table(
        *read_tables(spark, data_dir, "fixtures", "teams", "snapshots")
    )


def fixture_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect postponements, new dates, results and corrections between consecutive snapshots of a season."""
    return changes.detect_fixture_changes(
        *read_tables(spark, data_dir, "fixtures", "snapshots")
    )


def upcoming_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams by fixture difficulty over the next five gameweeks, easiest first."""
    return schedule.upcoming_difficulty(
        *read_tables(spark, data_dir, "fixtures", "teams", "gameweeks")
    )


def blank_double_gameweeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gameweeks in which a team has no match or multiple matches."""
    return schedule.find_blank_double_gameweeks(
        *read_tables(spark, data_dir, "fixtures", "teams", "gameweeks")
    )


def rotation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each team, find the rotation partner whose remaining fixtures best offset its difficult ones."""
    return schedule.find_rotation_pairs(
        *read_tables(spark, data_dir, "fixtures", "teams", "gameweeks")
    )


def difficulty_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well difficulty ratings and venue predict results, with subtotals."""
    return schedule.difficulty_calibration(
        *read_tables(spark, data_dir, "fixtures", "snapshots")
    )


def team_elo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's Elo rating by replaying its season's results."""
    return ratings.compute_elo_ratings(
        *read_tables(spark, data_dir, "fixtures", "teams")
    )


def adjusted_team_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's Colley rating, which adjusts its results for opponent strength."""
    return ratings.compute_colley_ratings(
        *read_tables(spark, data_dir, "fixtures", "teams")
    )
