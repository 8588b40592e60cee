"""Parse the two documents that describe a season: bootstrap and fixtures."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.documents import (
    get_element_fields,
    get_field,
    decode_array_variant,
    partial_record_type,
    get_record,
    explode_records,
    get_typed_field,
    get_typed_fields,
    get_array_variant,
)
from touchline.functions.endpoints import BOOTSTRAP, FIXTURES, Endpoint
from touchline.sources import responses, schemas


class SeasonListSpec(NamedTuple):
    """The location and schema of a list of records, and whether to retain undeclared fields."""

    endpoint: Endpoint
    key: str | None
    fields: Mapping[str, str]
    keeps_extra: bool = True


SEASON_LIST_SPECS = {
    "teams": SeasonListSpec(BOOTSTRAP, "teams", schemas.TEAM),
    "players": SeasonListSpec(BOOTSTRAP, "elements", schemas.PLAYER),
    "player_names": SeasonListSpec(
        BOOTSTRAP, "elements", schemas.PLAYER_NAME, keeps_extra=False
    ),
    "gameweeks": SeasonListSpec(BOOTSTRAP, "events", schemas.GAMEWEEK),
    "element_types": SeasonListSpec(BOOTSTRAP, "element_types", schemas.ELEMENT_TYPE),
    "fixtures": SeasonListSpec(FIXTURES, None, schemas.FIXTURE),
}


def extract_season_lists(payloads: DataFrame, *list_names: str) -> DataFrame:
    """Return one row per snapshot with a usable document, with a ``get_array_variant`` column per named list."""
    return collect_season_lists(
        responses.checked(payloads.filter(responses.is_http_ok())), *list_names
    )


def collect_season_lists(validated_responses: DataFrame, *list_names: str) -> DataFrame:
    """Extract the same lists as ``extract_season_lists`` from responses that are already validated."""
    endpoint_paths = sorted(
        {SEASON_LIST_SPECS[name].endpoint.template for name in list_names}
    )

    def get_first_attempt_list(spec: SeasonListSpec) -> Column:
        return F.min_by(
            get_array_variant("doc", spec.key),
            F.when(spec.endpoint.matches(), F.col("attempt")),
        )

    return (
        validated_responses.filter(
            F.col("endpoint").isin(endpoint_paths) & responses.is_usable()
        )
        .groupBy("snapshot_id")
        .agg(
            *[
                get_first_attempt_list(SEASON_LIST_SPECS[name]).alias(name)
                for name in list_names
            ]
        )
    )


def entries(season_lists: DataFrame, name: str, extra: bool = True) -> DataFrame:
    """Explode a list into one typed row per entry. ``extra`` retains undeclared fields if the spec allows it."""
    spec = SEASON_LIST_SPECS[name]
    if extra and spec.keeps_extra:
        return explode_records(
            season_lists, decode_array_variant(name), spec.fields, ["snapshot_id"]
        )
    records = decode_array_variant(name, partial_record_type(spec.fields))
    exploded = season_lists.select(
        "snapshot_id", F.posexplode(records).alias("ord", "entry")
    )
    return exploded.select(
        "snapshot_id", "ord", *get_typed_fields(F.col("entry"), spec.fields)
    )


def decode(payloads: DataFrame, name: str) -> DataFrame:
    """Parse one of the lists in ``SEASON_LIST_SPECS`` into typed rows for every snapshot."""
    return entries(extract_season_lists(payloads, name), name)


def extract_list_ids(name: str) -> Column:
    """Return an array of the parseable ids in a list, including duplicates."""
    records = decode_array_variant(name, partial_record_type(["id"]))
    return F.array_compact(
        F.transform(records, lambda record: get_typed_field(record, "id", "bigint"))
    )


def list_length(name: str) -> Column:
    """Return the length of a list without decoding its entries, or null if the list is missing."""
    return F.array_size(decode_array_variant(name, partial_record_type([])))


def get_rejection_reason(*list_names: str) -> Column:
    """Return the reason a snapshot's lists are unsafe for joins on teams, or null if they are valid.

    ``list_names`` are the required lists and must include 'teams'. A duplicate team id would make
    every lookup of that team ambiguous.
    """
    team_ids = extract_list_ids("teams")
    return F.coalesce(
        *[F.when(F.col(name).isNull(), f"missing_{name}") for name in list_names],
        F.when(
            F.array_size(F.array_distinct(team_ids)) < F.array_size(team_ids),
            "repeated_team_id",
        ),
    )


def validate_season_lists(payloads: DataFrame, *list_names: str) -> DataFrame:
    """Return the named lists for every snapshot in ``payloads``, with any rejection reason in ``refusal``."""
    snapshot_ids = payloads.select("snapshot_id").distinct()
    season_lists = snapshot_ids.join(
        extract_season_lists(payloads, *list_names).hint("merge"), "snapshot_id", "left"
    )
    return season_lists.withColumn("refusal", get_rejection_reason(*list_names))


def extract_player_ids(payloads: DataFrame) -> DataFrame:
    """Return the distinct ``id`` values in each snapshot's player list."""
    ids = F.array_distinct(
        F.array_compact(get_element_fields("doc", "elements", "id", "bigint"))
    )
    return responses.documents(payloads, BOOTSTRAP, ids=ids).select(
        "snapshot_id", F.explode("ids").alias("id")
    )


def total_players(payloads: DataFrame) -> DataFrame:
    """Return the number of entrants per snapshot. This is the value reported by the API, not a row count."""
    entrant_count = get_field("doc", "total_players", "bigint")
    return responses.documents(payloads, BOOTSTRAP, total_players=entrant_count).select(
        "snapshot_id", "total_players"
    )


def game_settings(payloads: DataFrame) -> DataFrame:
    """Return one row per ``setting`` in each snapshot's bootstrap document, with its ``value`` as a string."""
    settings = F.transform_values(
        get_record("doc", "game_settings"), lambda _, value: value.cast("string")
    )
    documents = responses.documents(payloads, BOOTSTRAP, settings=settings)
    return documents.select(
        "snapshot_id", F.explode("settings").alias("setting", "value")
    )
