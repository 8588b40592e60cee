"""Extract players' match histories from their stored summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from touchline.functions.columns import alias_columns
from touchline.functions.documents import (
    get_array_elements,
    is_object,
    json_type,
    prune_to_key,
)
from touchline.functions.endpoints import SUMMARY
from touchline.operators import shapes
from touchline.operators.players import PLAYER_KEY
from touchline.operators.selection import deduplicate_players
from touchline.sources import responses
from touchline.sources.responses import DOCUMENT_KEY
from touchline.sources.sections import section
from touchline.storage import checkpoint


def select_history_documents(payloads: DataFrame) -> DataFrame:
    """Select each player's canonical summary, pruned to its ``history`` key at parse time."""
    summaries = responses.repartition_by_document(
        payloads.filter(SUMMARY.matches() & responses.is_http_ok())
    )
    return responses.documents(summaries, SUMMARY, doc=prune_to_key("doc", "history"))


def player_history(summaries: DataFrame, players: DataFrame) -> DataFrame:
    """Return all history records of listed players, tagged with the player id.

    ``summaries`` holds the summary documents. Declared fields become typed columns that are
    null where a record lacks them; all other fields go into ``extra``.
    """
    return section(
        filter_to_listed_players(summaries, players, DOCUMENT_KEY), SUMMARY, "history"
    )


def extract_history_with_all_fields(
    summaries: DataFrame, players: DataFrame
) -> DataFrame:
    """Like ``player_history``, but with a column for every field found in any listed player's records.

    Column types come from ``infer_history_schema`` and names from ``shapes.column_names``. The player's id
    overrides a record's own ``player_id``, and a non-object element produces a row of nulls.
    """
    summaries, keys = checkpoint(
        filter_to_listed_players(summaries, players, DOCUMENT_KEY)
    ), [*PLAYER_KEY, "ord"]
    record_schema = StructType(
        [
            field
            for field in infer_history_schema(summaries)
            if field.name != "player_id"
        ]
    )
    return shapes.expand_variant(_explode_history(summaries), keys, record_schema)


def _explode_history(summaries: DataFrame) -> DataFrame:
    return summaries.select(
        *PLAYER_KEY,
        F.posexplode(get_array_elements("doc", "history", "variant")).alias(
            "ord", "value"
        )
    )


def filter_to_listed_players(
    df: DataFrame, players: DataFrame, join_keys: Sequence[str] = PLAYER_KEY
) -> DataFrame:
    """Keep the rows whose ``player_id`` is in their snapshot's player list.

    Summaries can be joined on ``DOCUMENT_KEY`` instead, which reuses their partitioning and avoids reshuffling them.
    """
    return _merge_join(df, _get_listed_player_keys(players), join_keys, "left_semi")


def find_players_without_history(summaries: DataFrame, players: DataFrame) -> DataFrame:
    """Return the player key of each row in ``players`` with no match in ``summaries``."""
    return _merge_join(
        _get_listed_player_keys(players), summaries, DOCUMENT_KEY, "left_anti"
    ).select(*PLAYER_KEY)


def _get_listed_player_keys(players: DataFrame) -> DataFrame:
    return players.selectExpr("snapshot_id", "id AS player_id").withColumn(
        "endpoint", SUMMARY.path()
    )


def _merge_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    # Force a sort-merge join: ids compress so well that Spark would broadcast millions of them as a small table.
    return left.join(right.select(*join_keys).hint("merge"), list(join_keys), how)


def find_missing_histories(payloads: DataFrame, players: DataFrame) -> DataFrame:
    """Return listed players without a usable summary, with the number of fetch ``attempts`` for each.

    An empty history counts as usable.
    """
    fetch_status = (
        responses.checked(payloads.filter(SUMMARY.matches()))
        .groupBy("snapshot_id", *alias_columns(**SUMMARY.id_columns()))
        .agg(
            F.count_distinct("attempt").alias("attempts"),
            F.bool_or(responses.is_usable()).alias("fetched"),
        )
    )
    return (
        deduplicate_players(players)
        .join(fetch_status, PLAYER_KEY, "left")
        .filter("fetched IS NOT TRUE")
        .selectExpr(
            *PLAYER_KEY, "web_name AS name", "coalesce(attempts, 0) AS attempts"
        )
    )


def _explode_record_fields(summaries: DataFrame) -> DataFrame:
    """Explode each history record into ``field`` and ``value`` rows; an empty record produces a null field."""
    return (
        summaries.select(
            "snapshot_id",
            F.explode(get_array_elements("doc", "history")).alias("fields"),
        )
        .filter("fields IS NOT NULL")
        .select(
            "snapshot_id", F.posexplode_outer("fields").alias("place", "field", "value")
        )
    )


def profile_history_fields(summaries: DataFrame) -> DataFrame:
    """Count the history records containing each field and list its JSON types, per snapshot."""
    by_type = (
        _explode_record_fields(summaries)
        .groupBy("snapshot_id", "field", json_type("value").alias("json_type"))
        .agg(
            F.count("*").alias("records"),
            F.expr("count_if(coalesce(place, 0) = 0)").alias("records_begun"),
        )
    )
    by_field = by_type.groupBy("snapshot_id", "field").agg(
        F.sum("records").alias("present"),
        F.expr("sum(if(json_type IS NULL, records, 0))").alias("null_values"),
        F.sum("records_begun").alias("records_begun"),
        F.array_join(F.sort_array(F.collect_set("json_type")), ",").alias("json_types"),
    )
    absent_count = F.sum("records_begun").over(
        Window.partitionBy("snapshot_id")
    ) - F.col("present")
    field_stats = by_field.select(
        "snapshot_id",
        "field",
        "present",
        "null_values",
        absent_count.alias("absent"),
        "json_types",
    )
    return field_stats.filter("field IS NOT NULL")


def infer_history_schema(summaries: DataFrame) -> StructType:
    """Infer a schema covering every field in any history record, with types wide enough for all values.

    Objects become structs and arrays stay arrays, merged across all records. Fields with incompatible
    types fall back to string. Only the schema is collected to the driver, never the values.
    """
    objects = _explode_history(summaries).filter(is_object(F.col("value")))
    profile = shapes.profile(objects.select(F.lit("history").alias("kind"), "value"))
    return shapes.infer_merged_types(profile, whole=StringType()).get(
        "history", StructType()
    )
