"""Crawl monitoring: retries, missing documents, collection progress and source outages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import alias_columns, coalesce_zero, total
from touchline.functions.documents import array_length, get_element_fields
from touchline.functions.endpoints import BOOTSTRAP, HISTORY, PICKS, SUMMARY
from touchline.functions.times import seconds_between
from touchline.operators.selection import get_earliest_records
from touchline.operators.skew import SaltingPlan
from touchline.sources import responses
from touchline.sources.responses import ATTEMPT_KEY, DOCUMENT_KEY, is_usable

# An outage is at least MIN_OUTAGE_FAILURES failures, each within OUTAGE_GAP_SECONDS of the previous one.
MIN_OUTAGE_FAILURES = 5
OUTAGE_GAP_SECONDS = 10
OUTAGE_COLUMNS = ["snapshot_id", "started_at", "ended_at", "failures", "endpoints"]


def retry_report(payloads: DataFrame) -> DataFrame:
    """Count documents per snapshot fetched on the first attempt, after retries or never, with the mean retry wait."""
    attempts = (
        responses.checked(payloads)
        .select(*ATTEMPT_KEY, "fetched_at", is_usable().alias("usable"))
        .distinct()
    )
    successful_attempt = F.when(F.col("usable"), F.col("attempt"))
    documents = attempts.groupBy(*DOCUMENT_KEY).agg(
        F.count("*").alias("attempts"),
        (F.min(successful_attempt) > F.min("attempt")).alias("retried"),
        seconds_between(
            F.min_by("fetched_at", "attempt"),
            F.min_by("fetched_at", successful_attempt),
        ).alias("wait"),
    )
    retried = F.col("retried")
    metrics = alias_columns(
        endpoints=F.count("*"),
        attempts=F.sum("attempts"),
        first_try=F.count_if(~retried),
        recovered=F.count_if(retried),
        never=F.count_if(retried.isNull()),
        most_attempts=F.max("attempts"),
        mean_wait_seconds=F.avg(F.when(retried, F.col("wait"))),
    )
    return documents.groupBy("snapshot_id").agg(*metrics)


def missing_picks(payloads: DataFrame) -> DataFrame:
    """Return the next request to make for each gameweek in a manager's history that has no picks document."""
    gameweeks = get_element_fields("doc", "current", "gw", "bigint")
    expected = (
        responses.documents(payloads, HISTORY, gameweeks=F.array_distinct(gameweeks))
        .select("snapshot_id", "manager_id", F.explode("gameweeks").alias("gw"))
        .filter("gw > 0")
        .withColumn("endpoint", PICKS.path())
    )
    fetch_status = (
        responses.checked(payloads.filter(PICKS.matches()))
        .groupBy(*DOCUMENT_KEY)
        .agg(
            *alias_columns(
                last_attempt=F.max("attempt"),
                fetched=F.bool_or(array_length("doc", "picks").isNotNull()),
            )
        )
    )
    return (
        expected.join(fetch_status, DOCUMENT_KEY, "left")
        .filter("fetched IS NOT TRUE")
        .select(
            *PICKS.keys,
            "endpoint",
            (coalesce_zero("last_attempt") + 1).alias("next_attempt")
        )
    )


def collection_facts(payloads: DataFrame) -> DataFrame:
    """Extract the fields ``collection_progress`` needs from each player list and summary. Also supports streaming."""
    relevant_payloads = payloads.filter(
        responses.is_http_ok() & (BOOTSTRAP.matches() | SUMMARY.matches())
    )
    player_ids = get_element_fields("doc", "elements", "id", "bigint")
    fact_columns = alias_columns(
        listed_ids=F.when(
            BOOTSTRAP.matches(), F.array_distinct(F.array_compact(player_ids))
        ),
        history_rows=array_length("doc", "history"),
    )
    projected = (
        responses.checked(relevant_payloads)
        .filter(is_usable())
        .select(*ATTEMPT_KEY, "fetched_at", *fact_columns)
    )
    return get_earliest_records(projected, DOCUMENT_KEY, "attempt")


def collection_progress(facts: DataFrame) -> DataFrame:
    """Report the number of histories fetched and the completion time for each snapshot with a player list."""
    listed_players = facts.filter("listed_ids IS NOT NULL").select(
        "snapshot_id",
        F.col("fetched_at").alias("listed_at"),
        F.explode_outer("listed_ids").alias("player_id"),
    )
    summaries = facts.filter(SUMMARY.matches()).withColumns(SUMMARY.id_columns())
    missing_count = F.count("player_id") - F.count("attempt")
    metrics = alias_columns(
        listed=F.count("player_id"),
        fetched=F.count("attempt"),
        missing=missing_count,
        history_rows=total("history_rows"),
        completed_at=F.when(
            missing_count == 0, F.max(F.greatest("listed_at", "fetched_at"))
        ),
    )
    return (
        listed_players.join(summaries, SUMMARY.keys, "left")
        .groupBy("snapshot_id")
        .agg(*metrics)
    )


def detect_outages(
    failures: DataFrame,
    gap_seconds: int = OUTAGE_GAP_SECONDS,
    min_failures: int = MIN_OUTAGE_FAILURES,
) -> DataFrame:
    """Sessionize distinct failed requests into bursts with at most ``gap_seconds`` between consecutive failures.

    Failures in the same ``gap_seconds`` time bucket always belong to the same burst, so only the
    buckets are sorted. Their number depends on the crawl's duration, not on its data volume.
    """
    bucket_key = ["snapshot_id", "stretch"]
    bucketed = failures.withColumn(
        "stretch", F.floor(F.unix_seconds("fetched_at") / gap_seconds)
    )
    snapshot_window = Window.partitionBy("snapshot_id").orderBy("stretch")
    exceeds_gap = (
        seconds_between(F.lag("last_at").over(snapshot_window), "first_at")
        > gap_seconds
    )
    bursts = (
        bucketed.groupBy(*bucket_key)
        .agg(
            F.min("fetched_at").alias("first_at"), F.max("fetched_at").alias("last_at")
        )
        .withColumn("after_pause", exceeds_gap)
        .select(
            *bucket_key, F.count_if("after_pause").over(snapshot_window).alias("burst")
        )
    )
    metrics = alias_columns(
        started_at=F.min("fetched_at"),
        ended_at=F.max("fetched_at"),
        failures=F.count("*"),
        endpoints=F.count_distinct("endpoint"),
    )
    return (
        SaltingPlan(bucketed, bucket_key)
        .join(bucketed, bursts, bucket_key, spread_by=["endpoint", "attempt"])
        .groupBy("snapshot_id", "burst")
        .agg(*metrics)
        .filter(F.col("failures") >= min_failures)
        .select(*OUTAGE_COLUMNS)
    )
