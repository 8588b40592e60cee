"""Spark session creation and configuration."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

# Performance tuning for sessions created by the library or passed to ``configure``. Does not affect results.
RUNTIME_SETTINGS = {
    # These tables compress 20x or more, so a few megabytes can occupy several cores. Estimates from file
    # sizes are too low, so all but tiny broadcasts are left to AQE, which uses runtime statistics.
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.autoBroadcastJoinThreshold": "512k",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    # Without this, a small cached result is written as one file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# Streaming state grows with key cardinality, so clusters store it on disk rather than on the heap.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Applied only to sessions created by the library.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*])?", spark.sparkContext.master) is not None


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value, unless the option is already set.

    By default Spark rejects such documents. This is the only setting the library changes implicitly and never restores.
    """
    if spark.conf.get(_DUPLICATE_KEYS_SETTING, None) is None:
        spark.conf.set(_DUPLICATE_KEYS_SETTING, "true")


def configure(spark: SparkSession) -> SparkSession:
    """Apply defaults for unset runtime settings. Local mode uses one shuffle partition per core."""
    allow_duplicate_json_keys(spark)
    local_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    for key, value in (
        RUNTIME_SETTINGS | (local_settings if is_local(spark) else CLUSTER_SETTINGS)
    ).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("touchline").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


@contextmanager
def changed_setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily override a session setting and restore its previous value on exit."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        # Skip the restore if the value already matched, as another thread may own the override.
        if previous is None:
            spark.conf.unset(key)
        elif previous != str(value):
            spark.conf.set(key, previous)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs can use cores left idle by large ones."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
