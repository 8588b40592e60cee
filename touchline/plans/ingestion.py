"""Ingestion queries that load stored responses into typed tables."""

import functools
import itertools
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.documents import get_extra_field
from touchline.functions.endpoints import HISTORY, PICKS, PROFILE, SUMMARY
from touchline.jobs import catalog, intake, loads, merges, nested, publish
from touchline.operators import review
from touchline.sinks.published import RESPONSES_PER_RUN
from touchline.sinks.reports import write_table
from touchline.sources import responses, schemas, season, sections
from touchline.sources.tables import read_table, read_tables
from touchline.storage import resolve_output_folder


def _union_sections(
    tables: Mapping[str, DataFrame], keys: list[str], fields: list[str]
) -> DataFrame:
    """Union the tables, recording each row's source table in ``section``.

    A field missing from a table's schema is read from its extra fields.
    """
    types = {name: data_type for df in tables.values() for name, data_type in df.dtypes}

    def align_schema(section: str, df: DataFrame) -> DataFrame:
        missing_columns = {
            name: get_extra_field(name, types[name])
            for name in fields
            if name not in df.columns
        }
        return df.withColumns({"section": F.lit(section), **missing_columns}).select(
            *keys, "section", "ord", *fields
        )

    return functools.reduce(
        DataFrame.union, itertools.starmap(align_schema, tables.items())
    )


def response_intake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the first valid response per snapshot and path, and return each with a SHA-256 hash of its body."""
    ingested = intake.ingest_responses(
        read_table(spark, data_dir, "payloads"), resolve_output_folder(spark, output)
    )
    return ingested.selectExpr(
        "snapshot_id",
        "endpoint",
        "kind",
        "attempt",
        "fetched_at",
        "sha2(body, 256) AS body_sha256",
    )


def rejected_responses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid responses with a rejection reason, so that one bad document never fails a load."""
    payloads = read_table(spark, data_dir, "payloads")
    quarantined = intake.quarantine_responses(
        payloads, resolve_output_folder(spark, output)
    )
    return quarantined.drop("body")


def bootstrap_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each snapshot's bootstrap document into tables of players, teams, gameweeks and player types."""
    payloads = read_table(spark, data_dir, "payloads")
    tables = loads.load_lists(
        payloads,
        resolve_output_folder(spark, output),
        "players",
        "teams",
        "gameweeks",
        "element_types",
    )
    player_fields = [
        "team",
        "web_name",
        "first_name",
        "second_name",
        "element_type",
        "now_cost",
    ]
    fields = [
        "id",
        *player_fields,
        "short_name",
        "is_next",
        "deadline_time",
        "singular_name",
    ]
    return _union_sections(
        {season.SEASON_LIST_SPECS[name].key: df for name, df in tables.items()},
        ["snapshot_id"],
        fields,
    )


def fixtures_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each snapshot's fixture list into a table, preserving the source order."""
    payloads = read_table(spark, data_dir, "payloads")
    return loads.load_lists(payloads, resolve_output_folder(spark, output), "fixtures")[
        "fixtures"
    ].drop("extra")


def player_summary_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load every player's summary: match history, upcoming fixtures and past seasons."""
    tables = loads.load_sections(
        read_table(spark, data_dir, "payloads"),
        resolve_output_folder(spark, output),
        SUMMARY,
    )
    return _union_sections(
        tables, SUMMARY.keys, [*schemas.UPCOMING_MATCH, *schemas.PLAYER_SEASON]
    )


def manager_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load every stored manager profile."""
    profiles = loads.load_profiles(
        read_table(spark, data_dir, "payloads"), resolve_output_folder(spark, output)
    )
    return profiles.select(*PROFILE.keys, *schemas.MANAGER, "league_count")


def manager_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load every manager's gameweek results, past seasons and chips."""
    tables = loads.load_sections(
        read_table(spark, data_dir, "payloads"),
        resolve_output_folder(spark, output),
        HISTORY,
    )
    return _union_sections(
        tables,
        HISTORY.keys,
        ["gw", "season_name", "points", "transfers", "transfers_cost", "chip"],
    )


def manager_gameweeks_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load managers' gameweek results with their chips, in the schema that the manager analyses expect."""
    histories = responses.documents(read_table(spark, data_dir, "payloads"), HISTORY)
    return write_table(
        sections.parse_gameweek_results(histories),
        resolve_output_folder(spark, output),
        "manager_gameweeks",
    )


def manager_picks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load every manager's squad for every gameweek, with its chip and result."""
    picks = loads.load_picks(
        read_table(spark, data_dir, "payloads"), resolve_output_folder(spark, output)
    )
    return picks.select(
        *PICKS.keys, "ord", *schemas.PICK, "active_chip", "points", "transfers_cost"
    )


def total_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of managers in the game at each snapshot."""
    return season.total_players(read_table(spark, data_dir, "payloads"))


def game_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's game settings, such as budget and squad size, with one row per setting."""
    return season.game_settings(read_table(spark, data_dir, "payloads"))


def document_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store every fetched document in full for lookups, and list all fields outside arrays, including unknown ones."""
    return catalog.update_catalog(
        read_table(spark, data_dir, "payloads"), resolve_output_folder(spark, output)
    )


def nested_document_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each kind of document into a table with an inferred nested schema, and profile its columns."""
    return nested.load_nested_tables(
        read_table(spark, data_dir, "payloads"), resolve_output_folder(spark, output)
    )


def gameweek_review(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    responses_per_run: int = RESPONSES_PER_RUN,
) -> DataFrame:
    """Load the typed tables from stored responses, and summarise each gameweek's matches, players and managers."""
    output_dir = resolve_output_folder(spark, output)
    publish.load_typed_tables(
        read_table(spark, data_dir, "payloads"), output_dir, responses_per_run
    )
    table_names = (
        "gameweeks",
        "fixtures",
        "players",
        "appearances",
        "picks",
        "managers",
        "manager_gameweeks",
    )
    return review.build_gameweek_review(*read_tables(spark, output_dir, *table_names))


def snapshot_publish(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    responses_per_run: int = RESPONSES_PER_RUN,
) -> DataFrame:
    """Publish every snapshot's typed and derived tables and return the manifest. The job is restartable."""
    return publish.publish(
        read_table(spark, data_dir, "payloads"),
        resolve_output_folder(spark, output),
        responses_per_run,
    )


def fixture_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert newly fetched fixtures into each match's current state, ignoring stale snapshots."""
    fixtures, payloads, snapshots = read_tables(
        spark, data_dir, "fixtures", "payloads", "snapshots"
    )
    output_dir = resolve_output_folder(spark, output)
    merges.MATCH_STATES.start_from(fixtures, snapshots, output_dir)
    return merges.MATCH_STATES.merge(
        season.decode(payloads, "fixtures"), snapshots, output_dir
    ).drop("captured_at")


def manager_profile_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert newly fetched profiles into a table with one current profile per manager."""
    managers, payloads, snapshots = read_tables(
        spark, data_dir, "managers", "payloads", "snapshots"
    )
    output_dir = resolve_output_folder(spark, output)
    merges.MANAGER_DIRECTORY.start_from(managers, snapshots, output_dir)
    # A document without an id is an API status message and must not overwrite an existing profile with nulls.
    updates = sections.parse_profiles(responses.documents(payloads, PROFILE)).filter(
        "id IS NOT NULL"
    )
    return merges.MANAGER_DIRECTORY.merge(updates, snapshots, output_dir).drop(
        "captured_at"
    )
