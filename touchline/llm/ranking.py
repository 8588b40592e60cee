"""Merge per-task top-k results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], score_col: str, tie_break_col: str, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group by descending ``score_col``, with a 1-based ``rank``.

    Spark applies the limit within each task first, so only ``k`` rows per group and task are shuffled.
    """
    rank = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(F.desc(score_col), tie_break_col)
    )
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)
