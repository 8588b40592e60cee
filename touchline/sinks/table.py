"""Merge-on-read upserts on plain Parquet: writes append a batch, and reads use the latest batch for each key."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from touchline.operators.skew import broadcast_if_small
from touchline.sinks import clustering
from touchline.sinks.clustering import BUCKET, CELL
from touchline.storage import glob, get_size_bytes

# Compact a table once it has this many batches and the deltas reach this fraction of the base
# batch's size in bytes. The second condition keeps compaction cost proportional to the changes.
COMPACT_AFTER_BATCHES = 32
COMPACTION_GROWTH_THRESHOLD = 0.25

RESERVED_COLUMNS = ("batch", "_removed", BUCKET, CELL)

_METADATA_FIELDS = [
    StructField("_removed", BooleanType()),
    StructField("batch", StringType()),
]


class Table:
    """A single-writer table stored as ``batch=<number>-...`` folders.

    Writes append only the changed rows and never modify existing files. A batch is committed once
    Spark writes its ``_SUCCESS`` marker, so failed writes are invisible, retries are idempotent,
    and ``read`` returns a point-in-time view that later writes do not affect.

    ``keys`` must be non-null and define the unit of replacement: a row, or all rows of a document. A
    partitioned table requires a ``schema``, because an empty batch has no files to infer it from.

    A ``clustered`` table is optimised for key lookups, however scattered the keys are
    (see ``touchline.sinks.clustering``).
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        schema: StructType | None = None,
        clustered: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.partition_by = list(partition_by)
        self.clustered = clustered
        self._schema = schema

    def exists(self) -> bool:
        return bool(self._batches())

    def read(self, only: Column | str = "true") -> DataFrame:
        """Read the current rows, optionally filtered by ``only``, a predicate on the key columns."""
        batches = self._batches()
        if not batches:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        rows = self._scan(batches).filter(only)
        if len(batches) > 1:
            if not self.keys:
                raise ValueError(
                    f"{self.path} has been upserted into, so reading it takes its keys"
                )
            latest_batches = (
                self._scan(batches[1:])
                .filter(only)
                .groupBy(*self.keys)
                .agg(F.max("batch").alias("batch"))
            )
            is_superseded = " AND ".join(
                [
                    *[f"old.{key} = new.{key}" for key in self.keys],
                    "old.batch < new.batch",
                ]
            )
            rows = rows.alias("old").join(
                latest_batches.alias("new"), F.expr(is_superseded), "left_anti"
            )
        return _drop_tombstones(rows)

    def rows_under(self, first_key: object, only: Column) -> DataFrame:
        """Read the current rows that match ``first_key`` and the key predicate ``only``."""
        predicate = (F.col(self.keys[0]) == first_key) & only
        return self.read(
            clustering.build_cell_filter(first_key) & predicate
            if self.clustered
            else predicate
        )

    def rows_of(self, lookup_keys: DataFrame) -> DataFrame:
        """Read the current rows that match a row of ``lookup_keys`` on all its columns.

        If those columns include the first key of a clustered table, non-matching pages are skipped.
        Unless ``lookup_keys`` is very large, it is broadcast to avoid shuffling the table.
        """
        can_prune = self.clustered and self.keys[0] in lookup_keys.columns
        candidates = self.read(
            clustering.build_pruning_filter(lookup_keys, self.keys)
            if can_prune
            else "true"
        )
        return candidates.join(
            broadcast_if_small(lookup_keys.distinct()), lookup_keys.columns, "left_semi"
        )

    def upsert(self, rows: DataFrame, scope: DataFrame | None = None) -> DataFrame:
        """Insert ``rows``, replacing existing rows with the same keys, and return the written rows.

        Keys that are in ``scope`` but not in ``rows`` are deleted.
        """
        changes = rows.withColumn("_removed", F.lit(False))
        if scope is not None and self.exists():
            tombstones = (
                scope.select(*self.keys).distinct().withColumn("_removed", F.lit(True))
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        written = self._write(changes, "changes")
        if self._worth_compacting():
            self.replace(self.read())
        return written

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return it. Earlier batches may then be expired."""
        return self._write(rows.withColumn("_removed", F.lit(False)), "whole")

    def _write(self, rows: DataFrame, batch_type: str) -> DataFrame:
        batches = self._batches()
        batch_number = int(batches[-1].split("-")[0]) + 1 if batches else 0
        name = f"{batch_number:09d}-{batch_type}-{uuid.uuid4().hex[:8]}"
        folder = f"{self.path}/batch={name}"
        options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
        self._schema = rows.drop("_removed").schema
        if self.clustered:
            rows = clustering.cluster_by_keys(rows, self.keys)
            options = options | clustering.WRITE_OPTIONS
            if batch_type == "whole" or not batches:
                # Write a zero-row file so that readers can infer the schema even if the batch is empty.
                rows.drop(BUCKET).limit(0).write.parquet(f"{folder}/{BUCKET}=0")
        partition_by = [BUCKET] if self.clustered else self.partition_by
        rows.write.options(**options).partitionBy(*partition_by).parquet(
            folder, mode="append"
        )
        return _drop_tombstones(self._scan([name]))

    def _worth_compacting(self) -> bool:
        batches = self._batches()
        if len(batches) < COMPACT_AFTER_BATCHES:
            return False
        base_size, *delta_sizes = (
            get_size_bytes(self.spark, f"{self.path}/batch={name}") for name in batches
        )
        return sum(delta_sizes) >= COMPACTION_GROWTH_THRESHOLD * base_size

    def _batches(self) -> list[str]:
        """List the committed batches from the last full overwrite onwards, oldest first."""
        markers = glob(self.spark, f"{self.path}/batch=*/_SUCCESS")
        names = [marker.split("/")[-2].removeprefix("batch=") for marker in markers]
        start = max(
            (index for index, name in enumerate(names) if "-whole-" in name), default=0
        )
        return names[start:]

    def _scan(self, batches: list[str]) -> DataFrame:
        reader = self.spark.read.option("basePath", self.path)
        if self._schema is not None:
            cell_fields = [StructField(CELL, LongType())] if self.clustered else []
            reader = reader.schema(
                StructType([*self._schema, *cell_fields, *_METADATA_FIELDS])
            )
        return reader.parquet(*[f"{self.path}/batch={name}" for name in batches])


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.filter("NOT _removed").drop(*RESERVED_COLUMNS)


def refresh(
    facts: Table,
    changes: DataFrame,
    derived: Table,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert ``changes`` into ``facts``, then recompute only the affected keys of ``derived``.

    The refresh is idempotent, so a rerun recovers from a failure between the two writes.
    """
    facts_existed = facts.exists()
    written = facts.upsert(changes)
    affected_keys = written.select(*derived.keys)
    derived.upsert(
        transform(facts.rows_of(affected_keys) if facts_existed else written),
        scope=affected_keys,
    )
