"""Skew-resistant joins and ranking for tables in which one snapshot holds a large share of the rows.

Teams, players, gameweeks and fixtures are bounded per snapshot by the size of a season. Managers
and requests are unbounded: one popular game can account for a third of a table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from touchline.functions.columns import array_sum, coalesce_zero, total
from touchline.session import get_shuffle_partitions
from touchline.storage import checkpoint

MOST_BROADCAST_ROWS = 500_000
MOST_BROADCAST_BYTES = 16 << 20

ROWS_PER_SALT_SETTING = "spark.touchline.rowsPerSalt"
ROWS_PER_SALT = 250_000
MOST_SALTS = 4096


class SaltingPlan:
    """Salt counts for the skewed groups in ``df``, used to join DataFrames derived from it.

    Adaptive query execution (AQE) does not split a skewed join whose other side was just aggregated on
    the same keys, which is the common case here. Groups are counted once, on construction; if none is
    skewed, joins are not salted.
    """

    def __init__(self, df: DataFrame, group_keys: Sequence[str] = ("snapshot_id",)):
        spark = df.sparkSession
        rows_per_salt = int(spark.conf.get(ROWS_PER_SALT_SETTING, str(ROWS_PER_SALT)))
        num_salts = F.least(F.ceil(F.count("*") / rows_per_salt), F.lit(MOST_SALTS))
        skewed_groups = (
            df.groupBy(*group_keys).agg(num_salts.alias("_salts")).filter("_salts > 1")
        )
        collected_groups = skewed_groups.limit(MOST_BROADCAST_ROWS + 1).toArrow()
        self._group = list(group_keys)
        self._needed = len(collected_groups) > 0
        if len(collected_groups) > MOST_BROADCAST_ROWS:
            self._counts = checkpoint(skewed_groups)
        elif self._needed:
            self._counts = F.broadcast(spark.createDataFrame(collected_groups))

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        spread_by: Sequence[str] = ("manager_id",),
    ) -> DataFrame:
        """Run a salted inner, left, semi or anti join, with the same result as an unsalted join.

        ``on`` must include the group keys. Skewed groups are salted by ``spread_by``; only their lookup rows are replicated.
        """
        if not self._needed:
            return rows.join(lookup, list(on), how)
        num_salts = F.coalesce("_salts", F.lit(1))
        salted_rows = rows.join(self._counts, self._group, "left").withColumn(
            "_salt", shard(num_salts, *spread_by)
        )
        replicated_lookup = lookup.join(self._counts, self._group, "left").withColumn(
            "_salt", explode_shards(num_salts)
        )
        return (
            salted_rows.drop("_salts")
            .join(replicated_lookup.drop("_salts"), [*on, "_salt"], how)
            .drop("_salt")
        )

    def split(self, rows: DataFrame) -> DataFrame:
        """Add the group's salt count (``parts``) and a salt derived from ``manager_id`` (``part``) to each row."""
        if not self._needed:
            return rows.withColumns({"parts": F.lit(1), "part": F.lit(0)})
        with_counts = rows.join(self._counts, self._group, "left").withColumn(
            "parts", F.coalesce("_salts", F.lit(1))
        )
        return with_counts.withColumn("part", shard(F.col("parts"), "manager_id")).drop(
            "_salts"
        )


def adaptive_lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join manager ``rows`` to a narrow ``lookup``, broadcasting it if its measured size is small and salting otherwise.

    AQE would also broadcast a small lookup, but only after shuffling ``rows``.
    """
    lookup = checkpoint(lookup)
    if is_broadcastable(lookup):
        return rows.join(F.broadcast(lookup), list(on), how)
    return SaltingPlan(rows).join(rows, lookup, on, how)


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``lookup`` is within the row and byte limits. Triggers a Spark job.

    A larger lookup is returned unchanged for a shuffle join.
    """
    return F.broadcast(lookup) if is_broadcastable(lookup) else lookup


def is_broadcastable(lookup: DataFrame) -> bool:
    """Return whether ``lookup`` is within the broadcast row and byte limits. Triggers a Spark job."""
    column_sizes = (
        _estimate_bytes(F.col(field.name), field.dataType) for field in lookup.schema
    )
    row_count, size_bytes = lookup.agg(
        F.count("*"), sum(map(total, column_sizes))
    ).first()
    return row_count <= MOST_BROADCAST_ROWS and size_bytes <= MOST_BROADCAST_BYTES


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Recursively estimate the size of ``value``: byte length for strings and binary, 8 bytes for other scalars."""
    match kind:
        case StringType() | BinaryType():
            return coalesce_zero(F.octet_length(value)).cast("bigint")
        case StructType():
            return sum(
                (_estimate_bytes(value[field.name], field.dataType) for field in kind),
                F.lit(0),
            )
        case ArrayType(elementType=element_type):
            return coalesce_zero(
                array_sum(
                    value,
                    lambda element: _estimate_bytes(element, element_type),
                    "bigint",
                )
            )
        case MapType(keyType=key_type, valueType=value_type):
            return _estimate_bytes(
                F.map_keys(value), ArrayType(key_type)
            ) + _estimate_bytes(F.map_values(value), ArrayType(value_type))
    return F.lit(8)


def shard(num_shards: Column, *spread_by: str) -> Column:
    """Hash the ``spread_by`` columns to a deterministic, evenly distributed shard ID in ``[0, num_shards)``."""
    return F.pmod(F.xxhash64(*spread_by), num_shards)


def explode_shards(num_shards: Column) -> Column:
    """Replicate a row once per shard ID in ``[0, num_shards)``."""
    return F.explode(F.sequence(F.lit(0).cast("bigint"), num_shards - 1))


def compute_score_ranks(
    rows: DataFrame, group_keys: Sequence[str], score: str
) -> DataFrame:
    """Rank each group's distinct scores in descending order, adding the group size (``members``) and top score (``best``).

    Ties share a ``rank`` and leave gaps; ``tied`` counts the rows with each score. Only the score histogram
    is sorted, so the cost per group depends on the number of distinct scores rather than the group size.
    """
    histogram = rows.groupBy(*group_keys, score).agg(F.count("*").alias("tied"))
    rank_window = Window.partitionBy(*group_keys).orderBy(F.desc(score))
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "rank": F.sum("tied").over(rank_window) - F.col("tied") + 1,
            "members": F.sum("tied").over(group_window),
            "best": F.max(score).over(group_window),
        }
    )


def compute_shard_counts(rows: DataFrame, rows_per_shard: int) -> DataFrame:
    """Return each snapshot's row count (``members``) and the number of ``shards`` needed at ``rows_per_shard``."""
    row_counts = rows.groupBy("snapshot_id").agg(F.count("*").alias("members"))
    return row_counts.withColumn("shards", F.ceil(F.col("members") / rows_per_shard))


def assign_shards(rows: DataFrame, shard_counts: DataFrame) -> DataFrame:
    """Join manager rows to the output of ``compute_shard_counts`` and assign each a ``shard`` to group by."""
    return (
        SaltingPlan(rows)
        .join(rows, shard_counts, ["snapshot_id"])
        .withColumn("shard", shard(F.col("shards"), "manager_id"))
    )


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with an explicit count so AQE does not coalesce small but compute-heavy partitions."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def repartition_and_group(rows: DataFrame, *keys: str) -> GroupedData:
    """Apply ``repartition_by_keys`` and group by ``keys``, for a solver that runs once per group."""
    return repartition_by_keys(rows, *keys).groupBy(*keys)
