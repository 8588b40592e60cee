"""Read and normalize corpus documents. These rules apply to every operator and pipeline stage:

- Rows with a null id are dropped.
- Rows with the same id are deduplicated, keeping the one with the lexicographically greatest text.
- Null text is treated as an empty string. Texts are never truncated.
- Columns that an operator does not use are ignored, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.columns import total
from touchline.storage import is_file, get_size_bytes

# A single file below this size usually has one row group, which only one task can read.
_ROW_GROUP_BYTES = 64 << 20


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``. A single small file is repartitioned across all cores by its first column."""
    path = f"{folder}/{name}.parquet"
    df = spark.read.parquet(path)
    if is_file(spark, path) and get_size_bytes(spark, path) < _ROW_GROUP_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism, df.columns[0])
    return df


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Keep the row with the greatest ``content_col`` per non-null ``key``, breaking ties on the other columns.

    Keys are counted first, so a table whose keys are already unique is not shuffled.
    """
    non_null_df = df.filter(F.col(key).isNotNull())
    if non_null_df.groupBy(key).count().filter("count > 1").isEmpty():
        return non_null_df
    struct_df = non_null_df.select(key, F.struct("*").alias("row"))
    sort_key = F.struct(F.col("row")[content_col], F.to_json("row"))
    return (
        struct_df.groupBy(key)
        .agg(F.max_by("row", sort_key).alias("row"))
        .select("row.*")
    )


def prepare_documents(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per document, with a bigint ``doc_id``, a non-null ``text`` and any ``extra_cols``."""
    selected_df = documents.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string"), *extra_cols
    )
    return deduplicate_by_key(selected_df).withColumn(
        "text", F.coalesce("text", F.lit(""))
    )


def total_text_bytes(documents: DataFrame) -> int:
    """Return the total UTF-8 size of all texts, which operators use to decide how to partition their work."""
    return documents.agg(total(F.octet_length("text"))).first()[0]
