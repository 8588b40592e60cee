"""Load stored responses into typed tables. The variant column ``extra`` preserves undeclared fields and their types."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame

from touchline.functions.columns import array_sum, alias_columns
from touchline.functions.documents import array_length, get_element_fields
from touchline.functions.endpoints import PICKS, PROFILE, SUMMARY, Endpoint
from touchline.operators import histories
from touchline.session import run_concurrently
from touchline.sinks.reports import report_findings, write_table
from touchline.sinks.table import Table
from touchline.sources import responses, season, sections
from touchline.storage import cached

Decoder = Callable[[DataFrame], DataFrame]


def load_lists(
    payloads: DataFrame, output: str, *list_names: str
) -> dict[str, DataFrame]:
    """Load each named season list into ``output/<name>``.

    Reloading a snapshot replaces its rows, even if the new list is empty, and leaves other snapshots unchanged.
    """
    spark = payloads.sparkSession
    tables = {
        name: Table(spark, f"{output}/{name}", ["snapshot_id"]) for name in list_names
    }
    with cached(season.extract_season_lists(payloads, *list_names)) as season_lists:
        run_concurrently(
            spark,
            [
                partial(
                    tables[name].upsert,
                    season.entries(season_lists, name),
                    season_lists,
                )
                for name in list_names
            ],
        )
    return {name: table.read() for name, table in tables.items()}


def load_documents(
    payloads: DataFrame,
    output: str,
    endpoint: Endpoint,
    decoders: Mapping[str, Decoder],
    **metrics: Column,
) -> dict[str, DataFrame]:
    """Incrementally load one endpoint's documents into one table per decoder.

    The ``progress`` table records the attempt loaded for each document, along with any ``metrics``.
    It is written last, so an interrupted run can safely be rerun. A document is reloaded only when
    a usable response with a lower attempt number arrives, which replaces all its existing rows.
    """
    spark = payloads.sparkSession
    tables = {
        name: Table(spark, f"{output}/{name}", endpoint.keys)
        for name in (*decoders, "progress")
    }
    if tables["progress"].exists():
        payloads = responses.drop_superseded_responses(
            payloads, tables["progress"].read()
        )
    with cached(responses.documents(payloads, endpoint)) as new_documents:
        run_concurrently(
            spark,
            [
                partial(tables[name].upsert, decode(new_documents), new_documents)
                for name, decode in decoders.items()
            ],
        )
        tables["progress"].upsert(
            new_documents.select(
                *endpoint.keys, "endpoint", "attempt", *alias_columns(**metrics)
            )
        )
    return {name: table.read() for name, table in tables.items()}


def load_sections(
    payloads: DataFrame, output: str, endpoint: Endpoint
) -> dict[str, DataFrame]:
    """Load each array in the player summaries or manager histories into its own table."""
    decoders = {
        name: partial(sections.section, endpoint=endpoint, name=name)
        for name in sections.SECTION_SCHEMAS[endpoint]
    }
    tables = load_documents(payloads, output, endpoint, decoders)
    return {name: tables[name] for name in decoders}


def load_picks(payloads: DataFrame, output: str) -> DataFrame:
    """Load squad picks into ``output/picks``, sorted to enable data skipping by snapshot and gameweek."""

    def decode(documents: DataFrame) -> DataFrame:
        return sections.parse_picks(
            documents.sortWithinPartitions("snapshot_id", "gw", "manager_id")
        )

    return load_documents(payloads, output, PICKS, {"picks": decode})["picks"]


def load_profiles(payloads: DataFrame, output: str) -> DataFrame:
    """Incrementally load manager profiles into ``output/profiles``."""
    profiles_table = Table(payloads.sparkSession, f"{output}/profiles", PROFILE.keys)
    if profiles_table.exists():
        payloads = responses.drop_superseded_responses(payloads, profiles_table.read())
    profiles_table.upsert(
        sections.parse_profiles(responses.documents(payloads, PROFILE))
    )
    return profiles_table.read()


def collect_histories(payloads: DataFrame, output: str) -> DataFrame:
    """Load the histories of listed and unlisted players into ``output/history``, and return the progress table."""
    total_points = array_sum(
        get_element_fields("doc", "history", "total_points", "int")
    )
    row_count = array_length("doc", "history").cast("bigint")
    decoders = {"history": partial(sections.section, endpoint=SUMMARY, name="history")}
    return load_documents(
        payloads, output, SUMMARY, decoders, history_rows=row_count, points=total_points
    )["progress"]


def combine_histories(payloads: DataFrame, output: str) -> DataFrame:
    """Write all listed players' histories to ``output/player_history``, and report players without one."""
    with cached(season.extract_player_ids(payloads)) as listed_players, cached(
        histories.select_history_documents(payloads)
    ) as summaries:
        # Materialize the caches first: until then Spark doesn't know their partitioning and would reshuffle the summaries.
        run_concurrently(payloads.sparkSession, [listed_players.count, summaries.count])
        players_without_history = histories.find_players_without_history(
            summaries, listed_players
        )
        write_tasks = [
            partial(
                write_table,
                histories.player_history(summaries, listed_players),
                output,
                "player_history",
            ),
            partial(
                report_findings,
                players_without_history,
                output,
                "players_without_history",
            ),
        ]
        history, _ = run_concurrently(payloads.sparkSession, write_tasks)
    return history
