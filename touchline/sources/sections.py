"""Parse the per-player and per-manager documents.

Each function takes the output of ``responses.documents`` for its endpoint. Ids always come from the
request path, because the ids in the records are sometimes wrong.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.documents import (
    RECORD_TYPE,
    array_length,
    get_array_elements,
    get_field,
    get_undeclared_fields,
    partial_record_type,
    get_record,
    explode_records,
    get_typed_fields,
)
from touchline.functions.endpoints import HISTORY, PICKS, SUMMARY, Endpoint
from touchline.operators.selection import get_latest_records
from touchline.sources import schemas

# Element schemas for the top-level arrays in each endpoint's documents.
SECTION_SCHEMAS = {
    SUMMARY: {
        "history": schemas.PLAYED_MATCH,
        "fixtures": schemas.UPCOMING_MATCH,
        "history_past": schemas.PLAYER_SEASON,
    },
    HISTORY: {
        "current": schemas.GAMEWEEK_RESULT,
        "past": schemas.MANAGER_SEASON,
        "chips": schemas.CHIP,
    },
    PICKS: {"picks": schemas.PICK},
}


def section(
    documents: DataFrame,
    endpoint: Endpoint,
    name: str,
    fields: Mapping[str, str] | None = None,
    extra: bool = True,
) -> DataFrame:
    """Explode the top-level array ``name`` into typed rows, using ``fields`` if given or else its declared schema.

    If ``extra`` is false, the remaining fields are never decoded.
    """
    selected_fields = SECTION_SCHEMAS[endpoint][name] if fields is None else fields
    return explode_records(
        documents,
        get_array_elements(
            "doc", name, RECORD_TYPE if extra else partial_record_type(selected_fields)
        ),
        selected_fields,
        endpoint.keys,
    )


def parse_profiles(documents: DataFrame) -> DataFrame:
    """Parse each manager profile into a typed row. A message-only response yields nulls, including for ``id``."""
    fields = {"id": "string", **schemas.MANAGER}
    profile = F.col("_profile")
    leagues = F.transform(
        get_array_elements("doc", "leagues"),
        lambda league: F.struct(*get_typed_fields(league, schemas.LEAGUE)),
    )
    return documents.withColumn("_profile", get_record("doc")).select(
        *[name for name in documents.columns if name != "doc"],
        *get_typed_fields(profile, fields),
        leagues.alias("leagues"),
        array_length("doc", "leagues").cast("bigint").alias("league_count"),
        get_undeclared_fields(profile, [*fields, "leagues"]).alias("extra"),
    )


def parse_gameweek_results(documents: DataFrame) -> DataFrame:
    """Parse manager histories into ``manager_gameweeks`` rows, with each gameweek's result and chip."""
    chips = F.transform(
        get_array_elements("doc", "chips"),
        lambda chip: F.struct(*get_typed_fields(chip, schemas.CHIP)),
    )
    histories = documents.withColumn("chips", chips)
    passthrough_cols = ["chips", "fetched_at"]
    results = explode_records(
        histories,
        get_array_elements("doc", "current"),
        schemas.GAMEWEEK_RESULT,
        HISTORY.keys,
        passthrough_cols,
    )
    active_chip = F.get(F.filter("chips", lambda chip: chip["gw"] == F.col("gw")), 0)[
        "chip"
    ]
    latest_results = get_latest_records(
        results.filter("gw IS NOT NULL").withColumn("chip", active_chip),
        [*HISTORY.keys, "gw"],
        "ord",
    )
    return latest_results.select("snapshot_id", *schemas.TABLES["manager_gameweeks"])


def parse_picks(documents: DataFrame, extra: bool = True) -> DataFrame:
    """Parse picks into one row per squad slot, with that gameweek's active chip and result."""
    gameweek_cols = {
        "active_chip": get_field("doc", "active_chip", "string"),
        "points": get_field("doc", "entry_history.points", "int"),
        "transfers": get_field("doc", "entry_history.transfers", "int"),
        "transfers_cost": get_field("doc", "entry_history.transfers_cost", "int"),
    }
    squads = documents.withColumns(gameweek_cols)
    picks = get_array_elements(
        "doc", "picks", RECORD_TYPE if extra else partial_record_type(schemas.PICK)
    )
    return explode_records(
        squads, picks, schemas.PICK, PICKS.keys, carried=list(gameweek_cols)
    )
