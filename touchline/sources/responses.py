"""Validate stored API responses and deduplicate them to one per document.

A crawl stores every attempt of every request, sometimes with duplicates. The usable response with
the lowest attempt number is selected, regardless of arrival order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import is_true, alias_columns
from touchline.functions.documents import array_length, parse_document
from touchline.functions.endpoints import SUMMARY, Endpoint, endpoint_kind
from touchline.operators.partitions import repartition_by_bytes
from touchline.operators.selection import get_earliest_records
from touchline.session import allow_duplicate_json_keys

HTTP_OK = 200

DOCUMENT_KEY = ["snapshot_id", "endpoint"]
ATTEMPT_KEY = [*DOCUMENT_KEY, "attempt"]


def is_http_ok() -> Column:
    """Return a null-safe check for status 200. Dropped connections have a null status."""
    return F.col("status").eqNullSafe(HTTP_OK)


def checked(payloads: DataFrame) -> DataFrame:
    """Validate responses, adding the parsed ``doc`` and a rejection ``reason`` (null if usable).

    The reason is the first that applies of 'http_status', 'bad_json' and 'missing_key' (a player
    summary without a history array). Also supports streaming DataFrames.
    """
    allow_duplicate_json_keys(payloads.sparkSession)
    # The explode blocks predicate pushdown, so each body is parsed once rather than once per filter.
    parsed = payloads.withColumn(
        "doc", F.explode(F.array(F.when(is_http_ok(), parse_document(F.col("body")))))
    )
    reason = (
        F.when(~is_http_ok(), "http_status")
        .when(F.col("doc").isNull(), "bad_json")
        .when(
            SUMMARY.matches() & array_length("doc", "history").isNull(), "missing_key"
        )
    )
    return parsed.withColumn("reason", reason)


def is_usable() -> Column:
    """Return a predicate for responses that passed every validation in ``checked``."""
    return F.col("reason").isNull()


def documents(
    payloads: DataFrame, endpoint: Endpoint, **projections: Column
) -> DataFrame:
    """Return the first usable attempt of each document matching ``endpoint``, with the ids from its path.

    Each row holds the full ``doc`` or, if given, only ``projections``: expressions over ``doc`` that are
    evaluated before the shuffle to reduce its size.
    """
    return select_first_usable(
        checked(payloads.filter(is_http_ok())), endpoint, **projections
    )


def repartition_by_document(payloads: DataFrame) -> DataFrame:
    """Repartition responses by document key into partitions of bounded byte size.

    Deduplication sorts whole documents, so a task would otherwise hold an entire decompressed file split.
    """
    return repartition_by_bytes(payloads, "body", *DOCUMENT_KEY)


def select_first_usable(
    responses: DataFrame, endpoint: Endpoint, **projections: Column
) -> DataFrame:
    """Select the same rows as ``documents`` from responses already validated by ``checked``."""
    candidates = responses.filter(endpoint.matches() & is_usable())
    projected = candidates.select(
        *ATTEMPT_KEY, "fetched_at", *(alias_columns(**projections) or ["doc"])
    )
    return get_earliest_records(projected, DOCUMENT_KEY, "attempt").withColumns(
        endpoint.id_columns()
    )


def get_accepted_responses(payloads: DataFrame) -> DataFrame:
    """Return each document's first attempt with status 200 and valid JSON, including its raw body."""
    valid = checked(payloads.filter(is_http_ok())).filter(F.col("doc").isNotNull())
    accepted = get_earliest_records(
        valid.select(*ATTEMPT_KEY, "fetched_at", "body"), DOCUMENT_KEY, "attempt"
    )
    return accepted.withColumn("kind", endpoint_kind())


def select_validation_results(responses: DataFrame) -> DataFrame:
    """Project ``checked`` responses to the columns ``get_rejected_responses`` needs. Only failures keep their body."""
    return responses.select(
        *ATTEMPT_KEY,
        "status",
        "reason",
        F.when(~is_usable(), F.col("body")).alias("body")
    )


def get_rejected_responses(responses: DataFrame) -> DataFrame:
    """Return the unusable ``checked`` responses, flagged as ``recovered`` if another attempt succeeded."""
    failures = (
        select_validation_results(responses)
        .filter(~is_usable())
        .dropDuplicates(ATTEMPT_KEY)
    )
    successes = (
        responses.filter(is_usable())
        .select(*DOCUMENT_KEY)
        .distinct()
        .withColumn("recovered", F.lit(True))
    )
    return failures.join(successes, DOCUMENT_KEY, "left").withColumn(
        "recovered", is_true("recovered")
    )


def drop_superseded_responses(payloads: DataFrame, accepted: DataFrame) -> DataFrame:
    """Drop responses whose document already has the same or an earlier attempt in ``accepted``."""
    new = payloads.alias("new")
    old = accepted.select(*ATTEMPT_KEY).alias("old")
    is_superseded = "new.snapshot_id = old.snapshot_id AND new.endpoint = old.endpoint AND new.attempt >= old.attempt"
    return new.join(old, F.expr(is_superseded), "left_anti")
