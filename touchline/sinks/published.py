"""Publish sets of tables atomically, one batch of snapshots per run.

Each run writes its tables to its own folders and then commits to the manifest. Readers resolve
tables through the manifest, so they see all of a snapshot's tables from one run, or none.

Change detection has two steps. A ``fingerprint`` of a snapshot's responses detects changed input
without parsing it. If it differs, digests of the accepted documents determine whether the tables
must be rebuilt. For example, an additional failed attempt changes only the quarantine table.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import cached_property, partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from touchline.functions.columns import array_count, alias_columns, coalesce_zero, total
from touchline.operators.skew import broadcast_if_small
from touchline.session import run_concurrently
from touchline.sinks.table import Table
from touchline.storage import checkpoint, glob, scratch_folder

RESPONSES_PER_RUN = 2_000_000

# These tables describe the latest delivery, so they are written even if a snapshot's other tables are unchanged.
DOCUMENTS = "document_digests"
QUARANTINE = "quarantined_responses"

# Run boundaries are weighted quantiles, computed by repeating rows. An average snapshot gets this many.
_WEIGHT_STEPS = 8


class PublishedTables:
    """A point-in-time view of the tables in ``output``, optionally limited to ``snapshots``.

    ``entries`` is the manifest. It records the ``run`` that built each snapshot's tables and the ``intake_run``
    that last ingested new responses for it, along with that run's ``action`` and ``changed_documents``.
    """

    def __init__(
        self, spark: SparkSession, output: str, snapshots: DataFrame | None = None
    ):
        self._spark = spark
        self._output = output
        self.entries = get_manifest_table(spark, output).read()
        if snapshots is not None:
            self.entries = self.entries.join(snapshots, "snapshot_id", "left_semi")

    def table(self, name: str) -> DataFrame:
        """Read a table's published rows without listing the files of failed or superseded runs."""
        base_path = f"{self._output}/{name}"
        run_column = "intake_run" if name in (DOCUMENTS, QUARANTINE) else "run"
        folders = [f"{base_path}/run={run}" for run in self._runs[run_column]]
        rows = self._spark.read.option("basePath", base_path).parquet(
            *folders or [base_path]
        )
        current_runs = self.entries.select(
            "snapshot_id", F.col(run_column).alias("run")
        )
        return rows.join(current_runs, current_runs.columns, "left_semi").drop("run")

    @cached_property
    def _runs(self) -> Row:
        return self.entries.agg(
            *[F.collect_set(name).alias(name) for name in ("run", "intake_run")]
        ).first()


class PublishRun:
    """A batch of ``snapshots`` with new responses to publish, with their ``fingerprint`` and stored ``payloads``."""

    def __init__(self, snapshots: DataFrame, payloads: DataFrame, output: str):
        self.snapshots = snapshots
        self.payloads = payloads
        self.name = f"r{uuid.uuid4().hex}"
        self._spark = payloads.sparkSession
        self._output = output
        self._manifest = get_manifest_table(self._spark, output)

    def take_in(self, documents: DataFrame, quarantined: DataFrame) -> DataFrame | None:
        """Write the ``digest`` of each accepted ``endpoint`` and the quarantined responses.

        Return the snapshots whose tables must be built: new snapshots and those with an added, removed
        or changed document. Return None if there is nothing to build.
        """
        new_digests = self.write({DOCUMENTS: documents, QUARANTINE: quarantined})[
            DOCUMENTS
        ]
        old_digests = new_digests.limit(0)
        existing_snapshots = self.snapshots.limit(0)
        if resuming := self._manifest.exists():
            published = PublishedTables(self._spark, self._output, self.snapshots)
            old_digests = published.table(DOCUMENTS)
            existing_snapshots = published.entries
        change_counts = (
            new_digests.join(
                old_digests.selectExpr("snapshot_id", "endpoint", "digest AS held"),
                ["snapshot_id", "endpoint"],
                "full",
            )
            .filter("digest IS DISTINCT FROM held")
            .groupBy("snapshot_id")
            .count()
        )
        action = (
            F.when(F.isnull("known"), "added")
            .when(F.isnull("count"), "kept")
            .otherwise("replaced")
        )
        self.snapshots = checkpoint(
            self.snapshots.join(
                existing_snapshots.selectExpr("snapshot_id", "true AS known"),
                "snapshot_id",
                "left",
            )
            .join(change_counts, "snapshot_id", "left")
            .select(
                *self.snapshots.columns,
                *alias_columns(action=action, changed_documents=coalesce_zero("count")),
            )
        )
        changed_snapshots = self.snapshots.filter("action != 'kept'").select(
            "snapshot_id"
        )
        return None if resuming and changed_snapshots.isEmpty() else changed_snapshots

    def write(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write this run's partition of each table concurrently and read the partitions back."""
        return dict(
            zip(
                tables,
                run_concurrently(
                    self._spark,
                    [partial(self._write, *table) for table in tables.items()],
                ),
            )
        )

    def commit(self, built_snapshots: DataFrame | None) -> None:
        """Make this run visible to readers. ``built_snapshots`` is the result of ``take_in`` plus any extra columns."""
        entries = (
            None
            if built_snapshots is None
            else built_snapshots.withColumn("run", F.lit(self.name))
        )
        if self._manifest.exists():
            unchanged = self._manifest.read().join(
                self.snapshots.filter("action = 'kept'"), "snapshot_id", "left_semi"
            )
            unchanged = unchanged.drop(
                "intake_run", *self.snapshots.drop("snapshot_id").columns
            )
            entries = unchanged if entries is None else entries.unionByName(unchanged)
        self._manifest.upsert(
            entries.join(self.snapshots, "snapshot_id").withColumn(
                "intake_run", F.lit(self.name)
            )
        )

    def _write(self, name: str, rows: DataFrame) -> DataFrame:
        folder = f"{self._output}/{name}/run={self.name}"
        rows.sortWithinPartitions("snapshot_id").write.parquet(folder)
        return self._spark.read.schema(rows.schema).parquet(folder)


def compute_fingerprints(payloads: DataFrame) -> DataFrame:
    """Count each snapshot's distinct ``responses`` and compute a ``fingerprint`` that ignores order and duplicates."""
    # xxhash64 skips nulls, so include explicit null flags.
    response_hash = F.xxhash64(
        "endpoint", "attempt", "status", "body", F.isnull("status"), F.isnull("body")
    )
    distinct_hashes = payloads.select(
        "snapshot_id", response_hash.alias("response")
    ).distinct()
    return distinct_hashes.groupBy("snapshot_id").agg(
        *alias_columns(responses=F.count("*"), fingerprint=F.bit_xor("response"))
    )


@contextmanager
def due_runs(
    payloads: DataFrame, output: str, job: str, responses_per_run: int
) -> Iterator[list[PublishRun]]:
    """Batch new or changed snapshots into runs of about ``responses_per_run`` responses.

    Snapshots are never split, so a large one can exceed the target size. ``payloads`` is scanned twice,
    regardless of row order or run count: once to find the snapshots and once to stage their responses,
    partitioned by run. Each ``job`` writes different tables, so it cannot resume another job's output.
    """
    spark, pending = payloads.sparkSession, compute_fingerprints(payloads).withColumn(
        "job", F.lit(job)
    )
    manifest = get_manifest_table(spark, output)
    if resuming := manifest.exists():
        entries = manifest.read()
        if (
            "job" not in entries.columns
            or not entries.filter(F.col("job") != job).isEmpty()
        ):
            raise ValueError(f"{output} was not written by {job}; name a new folder")
        pending = pending.join(entries, ["snapshot_id", "fingerprint"], "left_anti")
    pending = checkpoint(pending)
    boundaries = _compute_run_boundaries(pending, responses_per_run)
    run_index = array_count(
        F.lit(boundaries).cast("array<bigint>"),
        lambda boundary: boundary < F.col("snapshot_id"),
    )
    if resuming or len(boundaries) > 1:
        payloads = payloads.join(
            broadcast_if_small(pending.select("snapshot_id", run_index.alias("turn"))),
            "snapshot_id",
        )
    if len(boundaries) <= 1:
        # With no snapshots, the initial run still creates empty tables.
        yield (
            [PublishRun(pending, payloads.drop("turn"), output)]
            if boundaries or not resuming
            else []
        )
        return
    with scratch_folder(spark) as staging_dir:
        payloads.hint("rebalance", "turn").write.partitionBy("turn").parquet(
            staging_dir, compression="zstd"
        )
        reader = spark.read.schema(payloads.drop("turn").schema)
        yield [
            PublishRun(
                pending.filter(run_index == index),
                reader.parquet(f"{staging_dir}/turn={index}"),
                output,
            )
            for index in range(len(boundaries))
        ]


def _compute_run_boundaries(pending: DataFrame, run_size: int) -> list[int]:
    """Return the maximum snapshot id of each run of about ``run_size`` responses."""
    num_responses, num_snapshots, max_id = pending.agg(
        total("responses"), F.count("*"), F.max("snapshot_id")
    ).first()
    if num_responses <= run_size:
        return [max_id] if num_snapshots else []
    quantiles = [
        offset / num_responses for offset in range(run_size, num_responses, run_size)
    ]
    weight = F.ceil(
        F.col("responses") * (_WEIGHT_STEPS * num_snapshots / num_responses)
    ).cast("int")
    weighted = pending.select(
        F.explode(F.array_repeat("snapshot_id", weight)).alias("snapshot_id")
    )
    return sorted(
        {
            *weighted.agg(
                F.percentile_approx("snapshot_id", quantiles, 100 * len(quantiles))
            ).first()[0],
            max_id,
        }
    )


def get_manifest_table(spark: SparkSession, output: str) -> Table:
    """Return the manifest table, which maps each published snapshot to its runs."""
    return Table(spark, f"{output}/manifest", ["snapshot_id"])


def is_published(spark: SparkSession, output: str, name: str) -> bool:
    """Return whether ``output`` contains a published table with this name."""
    return (
        bool(glob(spark, f"{output}/{name}"))
        and get_manifest_table(spark, output).exists()
    )


def read_published(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read one published table. For consistent reads across tables, use a single ``PublishedTables``."""
    return PublishedTables(spark, output).table(name)
