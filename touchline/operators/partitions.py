"""Repartitioning helpers that scale the partition count with data size to bound per-task memory.

Grouping by a nearly unique key gains little from map-side aggregation, yet each task still buffers its
entire input, and a file split of these tables decompresses to many times its size on disk. Repartitioning
by the key first lets the aggregation run on partitions of bounded size.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import total
from touchline.session import get_shuffle_partitions

ROWS_PER_TASK = 500_000
BYTES_PER_TASK = 64 << 20

# Number of numeric array elements that use as much memory as one narrow row.
ITEMS_PER_ROW = 4


def repartition_by_rows(
    rows: DataFrame, *keys: str, size: int | None = None
) -> DataFrame:
    """Repartition by ``keys``, sized for ``size`` narrow rows. Eagerly counts ``rows`` if ``size`` is omitted."""
    return _repartition_for_tasks(
        rows, keys, (rows.count() if size is None else size) / ROWS_PER_TASK
    )


def repartition_by_bytes(rows: DataFrame, text: str, *keys: str) -> DataFrame:
    """Repartition by ``keys``, sized by the total bytes in the large column ``text``. Triggers a Spark job."""
    return _repartition_for_tasks(
        rows, keys, rows.agg(total(F.octet_length(text))).first()[0] / BYTES_PER_TASK
    )


def _repartition_for_tasks(
    rows: DataFrame, keys: tuple[str, ...], num_tasks: float
) -> DataFrame:
    spark = rows.sparkSession
    # Round up to a multiple of the parallelism so that no cores sit idle in the last wave of tasks.
    parallelism = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return rows.repartition(
        parallelism * max(math.ceil(num_tasks / parallelism), 1), *keys
    )
