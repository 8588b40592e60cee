"""Data quality and crawl completeness checks."""

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.endpoints import SUMMARY
from touchline.jobs import screening
from touchline.operators import calendar, crawl, histories, quality
from touchline.sinks.reports import write_table
from touchline.sources import responses, season
from touchline.sources.tables import read_table, read_tables
from touchline.storage import resolve_output_folder


def missing_histories(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the list of players whose history must be fetched again."""
    payloads = read_table(spark, data_dir, "payloads")
    missing = histories.find_missing_histories(
        payloads, season.decode(payloads, "player_names")
    )
    return write_table(
        missing, resolve_output_folder(spark, output), "histories_to_fetch"
    )


def missing_picks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the list of squads that are referenced in manager histories but have no picks document."""
    missing = crawl.missing_picks(read_table(spark, data_dir, "payloads"))
    return write_table(missing, resolve_output_folder(spark, output), "picks_to_fetch")


def retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each crawl's retries and the number of documents it failed to fetch."""
    return crawl.retry_report(read_table(spark, data_dir, "payloads"))


def history_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields in each snapshot's history records to detect schema drift."""
    return histories.profile_history_fields(
        responses.documents(read_table(spark, data_dir, "payloads"), SUMMARY)
    )


def snapshot_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality issues in each loaded snapshot that would affect tables, grids, names and deadlines."""
    return quality.validate_snapshots(
        *read_tables(spark, data_dir, "teams", "players", "gameweeks", "fixtures")
    )


def history_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find finished matches whose score differs from the goals in player histories."""
    return quality.history_reconciliation(
        *read_tables(spark, data_dir, "fixtures", "appearances")
    )


def kickoff_deadline_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each match's gameweek from the preceding deadline and flag mismatches with its assigned gameweek."""
    return calendar.check_kickoff_deadlines(
        *read_tables(spark, data_dir, "fixtures", "gameweeks")
    )


def squad_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine squads that break the game's rules and list their violations."""
    return screening.validate_squads(
        *read_tables(spark, data_dir, "picks", "players"),
        resolve_output_folder(spark, output)
    )
