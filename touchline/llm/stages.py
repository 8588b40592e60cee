"""Run a corpus pipeline with checkpoints, so an interrupted run resumes from its last completed stage.

Each attempt at a stage writes a new table under ``<work_dir>/<stage>/from-<input id>/``. A table is used only
once Spark has written its success marker, and nothing is overwritten or deleted. Outputs are keyed by their
input, so changing the input files or rerunning a stage also reruns all downstream stages.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.columns import alias_columns
from touchline.llm.corpus import read_corpus_table
from touchline.storage import glob, saved

# A stage name and its transform, which takes the session, the documents and the data directory.
Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_INPUT_GLOB = "{documents,labels,benchmark}.parquet"
_SUCCESS_SUFFIX = "/_SUCCESS"


def resume_pipeline(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, work_dir: str
) -> dict[str, DataFrame]:
    """Return each stage's output for the documents in ``data_dir``, reusing checkpoints in ``work_dir``.

    Changes to a stage's code or tokenizer are not detected: rename the stage or use a new work directory.
    Concurrent runs must not share a work directory. An empty output still counts as completed.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    input_id = _fingerprint_inputs(spark, data_dir)
    results = {}
    for name, transform in stages:
        folder = f"{work_dir}/{name}/from-{input_id}"
        if not _list_completed_tables(spark, folder):
            saved(transform(spark, documents, data_dir), folder)
        table_path = _list_completed_tables(spark, folder)[0]
        documents = spark.read.parquet(table_path)
        input_id = table_path.rpartition("/")[2]
        results[name] = documents
    return results


def count_documents_by_stage(results: Mapping[str, DataFrame]) -> DataFrame:
    """Count the distinct ``documents`` output by each ``stage``, ordered by 1-based ``step``."""
    counts = (
        df.agg(
            *alias_columns(
                step=F.lit(step),
                stage=F.lit(name),
                documents=F.count_distinct("doc_id"),
            )
        )
        for step, (name, df) in enumerate(results.items(), start=1)
    )
    return reduce(DataFrame.union, counts).orderBy("step")


def _list_completed_tables(spark: SparkSession, folder: str) -> list[str]:
    return [
        marker.removesuffix(_SUCCESS_SUFFIX)
        for marker in glob(spark, f"{folder}/*{_SUCCESS_SUFFIX}")
    ]


def _fingerprint_inputs(spark: SparkSession, data_dir: str) -> str:
    """Hash the paths, sizes and modification times of the input files without reading their contents."""
    files = spark.read.load(
        f"{data_dir}/{_INPUT_GLOB}", "binaryFile", recursiveFileLookup=True
    )
    return files.agg(
        F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    ).first()[0]
