"""Streaming jobs that monitor a crawl from its stored responses.

Responses can arrive days late and must still be counted, so state is unbounded by default. Where a job
accepts ``lateness``, such as '7 days', it sets a watermark that bounds state by dropping later responses.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import alias_columns
from touchline.operators import crawl
from touchline.sinks.table import Table
from touchline.sources import responses
from touchline.sources.responses import ATTEMPT_KEY, DOCUMENT_KEY, is_usable
from touchline.storage import cached, checkpoint
from touchline.streaming.feed import StreamingTableWriter

HTTP_TOO_MANY_REQUESTS = 429

# Failures are bucketed into periods long enough that a burst below the outage threshold spans at most two.
_PERIOD_SECONDS = crawl.OUTAGE_GAP_SECONDS * crawl.MIN_OUTAGE_FAILURES
_PERIOD_KEY = ["snapshot_id", "period"]


def _deduplicate_attempts(attempts: DataFrame, lateness: str | None) -> DataFrame:
    """Deduplicate attempts across micro-batches. The state store holds only keys, never response bodies."""
    if lateness is None:
        return attempts.dropDuplicates(ATTEMPT_KEY)
    return attempts.withWatermark("fetched_at", lateness).dropDuplicates(
        [*ATTEMPT_KEY, "fetched_at"]
    )


def response_intake(
    payloads: DataFrame, output_folder: str, lateness: str | None = None
) -> StreamingTableWriter:
    """Upsert document state to ``documents``, first usable bodies to ``bodies``, and failures to ``quarantine``."""
    spark = payloads.sparkSession
    documents_table = Table(
        spark, f"{output_folder}/documents", DOCUMENT_KEY, clustered=True
    )
    bodies_table = Table(spark, f"{output_folder}/bodies", DOCUMENT_KEY)
    quarantine_table = Table(spark, f"{output_folder}/quarantine", ATTEMPT_KEY)

    def process_batch(batch: DataFrame, epoch_id: int) -> None:
        with cached(batch):
            quarantine_table.upsert(batch.filter(~is_usable()))
            states = _to_document_states(batch, epoch_id)
            if documents_table.exists():
                existing_states = documents_table.rows_of(batch.select(*DOCUMENT_KEY))
                # Counts are additive, so a replayed micro-batch must skip the documents it already updated.
                states = states.join(
                    existing_states, [*DOCUMENT_KEY, "epoch"], "left_anti"
                ).unionByName(existing_states)
            selected_attempts = documents_table.upsert(
                _combine_document_states(states)
            ).withColumnRenamed("kept_attempt", "attempt")
            bodies_table.upsert(
                batch.select(*ATTEMPT_KEY, "fetched_at", "body").join(
                    selected_attempts, ATTEMPT_KEY, "left_semi"
                )
            )

    return StreamingTableWriter(
        _deduplicate_attempts(responses.checked(payloads).drop("doc"), lateness),
        documents_table,
        process_batch,
    )


def _to_document_states(attempts: DataFrame, epoch_id: int) -> DataFrame:
    """Convert each attempt to a partial document state covering only that attempt."""
    state_cols = alias_columns(
        attempts=F.lit(1),
        failures=(~is_usable()).cast("int"),
        kept_attempt=F.when(is_usable(), F.col("attempt")),
        body_bytes=F.octet_length("body").cast("bigint"),
        last_attempt=F.col("attempt"),
        last_status=F.col("status"),
        epoch=F.lit(epoch_id).cast("bigint"),
    )
    return attempts.select(*DOCUMENT_KEY, *state_cols)


def _combine_document_states(states: DataFrame) -> DataFrame:
    aggregations = alias_columns(
        attempts=F.sum("attempts"),
        failures=F.sum("failures"),
        kept_attempt=F.min("kept_attempt"),
        body_bytes=F.min_by("body_bytes", "kept_attempt"),
        last_attempt=F.max("last_attempt"),
        last_status=F.max_by("last_status", "last_attempt"),
        epoch=F.max("epoch"),
    )
    return states.groupBy(*DOCUMENT_KEY).agg(*aggregations)


def crawl_progress(payloads: DataFrame, output_folder: str) -> StreamingTableWriter:
    """Maintain the ``progress`` table, which counts each snapshot's listed players that have a history."""
    spark = payloads.sparkSession
    fact_table = Table(
        spark, f"{output_folder}/collection_facts", DOCUMENT_KEY, clustered=True
    )
    progress_table = Table(spark, f"{output_folder}/progress", ["snapshot_id"])
    return StreamingTableWriter.deriving(
        crawl.collection_facts(payloads),
        fact_table,
        progress_table,
        crawl.collection_progress,
    )


def fetch_health(
    payloads: DataFrame,
    output_folder: str,
    length: str = "10 minutes",
    every: str = "5 minutes",
    lateness: str | None = None,
) -> StreamingTableWriter:
    """Maintain the ``fetch_health`` table of failure and throttling metrics per sliding window of fetch time."""
    reason = F.col("reason")
    aggregations = alias_columns(
        attempts=F.count("*"),
        retries=F.count_if(F.col("attempt") > 1),
        http_failures=F.count_if(reason == "http_status"),
        throttled=F.count_if(F.col("status") == HTTP_TOO_MANY_REQUESTS),
        bad_bodies=F.count_if(reason == "bad_json"),
    )
    window_metrics = (
        _deduplicate_attempts(
            responses.checked(payloads).select(
                *ATTEMPT_KEY, "fetched_at", "status", "reason"
            ),
            lateness,
        )
        .groupBy(F.window("fetched_at", length, every))
        .agg(*aggregations)
        .selectExpr("window.start AS window_start", "* EXCEPT (window)")
        .withColumn("failure_rate", F.expr("(http_failures + bad_bodies) / attempts"))
    )
    return StreamingTableWriter.upserting(
        window_metrics,
        Table(payloads.sparkSession, f"{output_folder}/fetch_health", ["window_start"]),
    )


def outages(payloads: DataFrame, output_folder: str) -> StreamingTableWriter:
    """Maintain the ``outages`` table of failed-request bursts per snapshot. A late failure can merge two outages.

    Each micro-batch reads only the failures in periods near its own and those of outages overlapping these periods.
    """
    spark = payloads.sparkSession
    failures_table = Table(
        spark,
        f"{output_folder}/failures",
        [*_PERIOD_KEY, "endpoint", "attempt"],
        clustered=True,
    )
    outages_table = Table(
        spark, f"{output_folder}/outages", ["snapshot_id", "started_at"], clustered=True
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        # Upserting by attempt deduplicates across micro-batches, so this stream can be stateless.
        new_failures = failures_table.upsert(batch.distinct())
        if not outages_table.exists():
            outages_table.upsert(crawl.detect_outages(failures_table.read()))
            return
        nearby_periods = new_failures.selectExpr(
            "snapshot_id", "explode(sequence(period - 1, period + 1)) AS period"
        ).distinct()
        existing_outages = _explode_periods(
            outages_table.rows_of(new_failures.select("snapshot_id").distinct())
        )
        affected_outages = _explode_periods(
            existing_outages.join(nearby_periods, _PERIOD_KEY, "left_semi")
            .drop("period")
            .distinct()
        )
        periods_to_scan = checkpoint(
            nearby_periods.union(affected_outages.select(*_PERIOD_KEY))
        )
        # Outages at the edge of the scanned periods may be truncated, but those containing a new failure are complete.
        updated_outages = checkpoint(
            _join_bursts_to_timestamps(
                crawl.detect_outages(failures_table.rows_of(periods_to_scan)),
                new_failures,
            )
            .select(*crawl.OUTAGE_COLUMNS)
            .distinct()
        )
        existing_starts = affected_outages.select(
            "snapshot_id", F.col("started_at").alias("fetched_at")
        )
        outages_table.upsert(
            updated_outages,
            _join_bursts_to_timestamps(updated_outages, existing_starts).selectExpr(
                "snapshot_id", "fetched_at AS started_at"
            ),
        )

    failure_stream = payloads.filter(~responses.is_http_ok()).select(
        *ATTEMPT_KEY, "fetched_at", _to_period("fetched_at")
    )
    return StreamingTableWriter(failure_stream, outages_table, process_batch)


def _to_period(timestamp_col: str) -> Column:
    return F.floor(F.unix_seconds(timestamp_col) / _PERIOD_SECONDS).alias("period")


def _explode_periods(bursts: DataFrame) -> DataFrame:
    return bursts.withColumn(
        "period",
        F.explode(F.sequence(_to_period("started_at"), _to_period("ended_at"))),
    )


def _join_bursts_to_timestamps(bursts: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Range-join each failure burst to every ``fetched_at`` in ``timestamps`` that falls within it."""
    timestamps = timestamps.select(
        "snapshot_id", "fetched_at", _to_period("fetched_at")
    )
    return (
        _explode_periods(bursts)
        .join(timestamps, _PERIOD_KEY)
        .filter("fetched_at BETWEEN started_at AND ended_at")
    )
