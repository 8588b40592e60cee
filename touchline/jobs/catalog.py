"""Catalog of all fetched documents, stored both whole for lookups and flattened to one row per field."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.columns import alias_columns
from touchline.functions.documents import parse_document, as_variant
from touchline.functions.endpoints import PICKS, PROFILE, SUMMARY, extract_path_ids
from touchline.operators.unfolding import flatten_json
from touchline.sinks.table import Table
from touchline.sources import responses
from touchline.sources.responses import DOCUMENT_KEY
from touchline.storage import CheckpointFn, scratch_tables


def update_catalog(payloads: DataFrame, output: str) -> DataFrame:
    """Upsert new documents into ``output/documents`` and their fields into ``output/fields``; return all fields.

    A document is the first valid response for a request path, whether or not the endpoint is known.
    A stored document is replaced only by one with a lower attempt number. Documents are written last,
    so an interrupted run can safely be rerun.
    """
    spark = payloads.sparkSession
    documents_table = _get_documents_table(spark, output)
    fields_table = Table(spark, f"{output}/fields", DOCUMENT_KEY)
    if documents_table.exists():
        payloads = responses.drop_superseded_responses(payloads, documents_table.read())
    with scratch_tables(spark) as checkpoint:
        new_documents = checkpoint(responses.get_accepted_responses(payloads))
        fields_table.upsert(flatten_document_fields(new_documents, checkpoint))
        documents_table.upsert(new_documents.withColumns(extract_path_ids()))
    return fields_table.read()


def find_documents(
    spark: SparkSession,
    catalog: str,
    snapshot_id: int,
    player_id: int | None = None,
    manager_id: int | None = None,
    gw: int | None = None,
) -> DataFrame:
    """Return a snapshot's full documents for one player, one manager, or one manager's gameweek.

    The predicate is pushed down to the file scan, so other documents are not loaded. An unknown id
    returns no rows.
    """
    if (player_id is None) == (manager_id is None) or (
        gw is not None and manager_id is None
    ):
        raise ValueError("name a player, a manager, or a manager and a gameweek")
    if player_id is not None:
        predicate = SUMMARY.only(player_id=player_id)
    elif gw is not None:
        predicate = PICKS.only(manager_id=manager_id, gw=gw)
    else:
        has_profile_prefix = F.col("endpoint").startswith(
            PROFILE.template.format(manager_id=manager_id)
        )
        predicate = has_profile_prefix & (F.col("manager_id") == manager_id)
    return _get_documents_table(spark, catalog).rows_under(snapshot_id, predicate)


def flatten_document_fields(
    documents: DataFrame, checkpoint: CheckpointFn
) -> DataFrame:
    """Flatten each document ``body`` into one row for the root and one per nested field, at any depth.

    Arrays are not traversed. ``path`` is the value's JSON Pointer. Strings and booleans have a
    ``text_value``, numbers a ``number_value``, and arrays and objects a count of their ``entries``.
    """
    value = F.col("value")
    json_type = F.col("json_type")
    scalar_columns = alias_columns(
        text_value=F.when(json_type.isin("string", "boolean"), value.cast("string")),
        number_value=F.when(json_type == "number", value.cast("double")),
    )
    roots = documents.select(
        *DOCUMENT_KEY, as_variant(parse_document(F.col("body"))).alias("value")
    )
    fields = flatten_json(roots, checkpoint, enter_arrays=False)
    return fields.select(
        *DOCUMENT_KEY,
        "path",
        *alias_columns(**extract_path_ids()),
        json_type,
        *scalar_columns,
        "entries",
    )


def _get_documents_table(spark: SparkSession, catalog: str) -> Table:
    return Table(spark, f"{catalog}/documents", DOCUMENT_KEY, clustered=True)
