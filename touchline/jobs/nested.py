"""Load each kind of document into a table whose nested schema is inferred from the data."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.functions.documents import array_length, is_object_document, as_variant
from touchline.functions.endpoints import ENDPOINTS, FIXTURES, Endpoint, endpoint_kind
from touchline.operators import shapes
from touchline.session import run_concurrently
from touchline.sinks.reports import write_table
from touchline.sinks.table import RESERVED_COLUMNS
from touchline.sources import responses
from touchline.sources.responses import DOCUMENT_KEY, is_usable
from touchline.storage import scratch_tables


def load_nested_tables(payloads: DataFrame, output: str) -> DataFrame:
    """Write ``output/<kind>`` with one row per document, and return the profile of all their JSON paths.

    Each row has the snapshot id, the ids from the request path and one column per top-level field; the
    fixture list becomes the single array column ``fixtures``. Unknown endpoints are ignored. Rejected
    responses are written to ``output/quarantine``, and the profile to ``output/column_profile``.

    A new document can change any column's type, so every run fully overwrites all these tables.
    """
    known_payloads = payloads.withColumn("kind", endpoint_kind()).filter(
        "kind != 'other'"
    )
    with scratch_tables(payloads.sparkSession) as checkpoint:
        validated = checkpoint(
            _flag_selected_responses(
                _validate_response_shape(
                    responses.repartition_by_document(known_payloads)
                )
            )
        )
        documents = validated.filter("counts").withColumn("value", F.parse_json("body"))
        profile = shapes.profile_json_text(documents.selectExpr("kind", "body AS text"))
        types_by_kind = shapes.infer_merged_types(profile)

        def build_endpoint_table(endpoint: Endpoint) -> DataFrame:
            endpoint_documents = documents.filter(
                F.col("kind") == endpoint.kind
            ).withColumns(endpoint.id_columns())
            data_type = types_by_kind.get(endpoint.kind, StructType())
            return shapes.expand_variant(
                endpoint_documents,
                endpoint.keys,
                data_type,
                endpoint.kind,
                RESERVED_COLUMNS,
            )

        tables = {
            endpoint.kind: build_endpoint_table(endpoint) for endpoint in ENDPOINTS
        }
        tables["quarantine"] = responses.get_rejected_responses(validated)
        run_concurrently(
            payloads.sparkSession,
            [partial(write_table, df, output, name) for name, df in tables.items()],
        )
    return write_table(profile, output, "column_profile")


def _validate_response_shape(payloads: DataFrame) -> DataFrame:
    """Apply ``responses.checked``, also rejecting unexpected top-level JSON types as 'wrong_type'.

    A fixture list must be an array, and any other document an object.
    """
    has_expected_type = F.when(
        FIXTURES.matches(), F.isnotnull(array_length("doc"))
    ).otherwise(is_object_document("doc"))
    validated = responses.checked(payloads).withColumn(
        "reason", F.coalesce("reason", F.when(~has_expected_type, "wrong_type"))
    )
    return validated.drop("doc")


def _flag_selected_responses(validated: DataFrame) -> DataFrame:
    """Flag each document's first usable response in the boolean column ``counts``.

    Rows come out sorted by kind, so a scan for one kind can skip the rest.
    """
    usable_first_window = Window.partitionBy("kind", *DOCUMENT_KEY).orderBy(
        ~is_usable(), F.asc_nulls_last("attempt")
    )
    return validated.withColumn(
        "counts", is_usable() & (F.row_number().over(usable_first_window) == 1)
    )
