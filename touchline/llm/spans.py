"""Utilities for position ranges within documents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merged_spans(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges (``doc_id``, ``start``, exclusive ``end``).

    Returns one row per document that has ranges, with its sorted ``spans`` and their total length, ``covered``.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_ranges = (
        ranges.select(
            "doc_id", "start", "end", (F.col("start") > prev_max_end).alias("after_gap")
        )
        .withColumn("run", F.count_if("after_gap").over(doc_window))
        .groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    return merged_ranges.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        F.sum(F.col("end") - F.col("start")).alias("covered"),
    )
