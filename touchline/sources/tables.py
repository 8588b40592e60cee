"""Batch and streaming readers for the stored tables, always with an explicit schema.

A data folder stores each table as ``<name>.parquet`` or ``<name>.jsonl``, either a single file or a folder of files.
A folder of published tables can also be read as a data folder.
"""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from touchline.sinks.published import PublishedTables, is_published
from touchline.sources.schemas import get_table_schema
from touchline.storage import glob, is_file

FORMATS = {"parquet": "parquet", "jsonl": "json"}

# A malformed line must fail the job rather than be parsed as a row of nulls.
_READ_OPTIONS = {"parquet": {}, "jsonl": {"mode": "FAILFAST", "timeZone": "UTC"}}


def read_files(
    spark: SparkSession, path: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the files at ``path`` using the schema of the table ``name``."""
    reader = spark.read.schema(get_table_schema(name))
    return reader.load(path, FORMATS[file_format], **_READ_OPTIONS[file_format])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table from a data folder."""
    return read_tables(spark, folder, name)[0]


def read_tables(spark: SparkSession, folder: str, *table_names: str) -> list[DataFrame]:
    """Read tables from a data folder in the given order. Published tables are read as of the same point in time."""
    get_published_tables = functools.cache(lambda: PublishedTables(spark, folder))

    def load_table(name: str) -> DataFrame:
        if file_format := _detect_format(spark, folder, name):
            return read_files(
                spark, f"{folder}/{name}.{file_format}", name, file_format
            )
        if is_published(spark, folder, name):
            return (
                get_published_tables()
                .table(name)
                .select(*StructType.fromDDL(get_table_schema(name)).names)
            )
        raise FileNotFoundError(
            f"{folder} holds neither {name}.parquet nor {name}.jsonl nor a written table {name}"
        )

    return list(map(load_table, table_names))


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read one table from a data folder as a file stream, with at most ``files_per_batch`` files per micro-batch."""
    file_format = _detect_format(spark, folder, name)
    if file_format is None:
        raise FileNotFoundError(
            f"{folder} holds neither {name}.parquet nor {name}.jsonl"
        )
    reader = spark.readStream.schema(get_table_schema(name)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    path = f"{folder}/{name}.{file_format}"
    if is_file(spark, path):
        # The file stream source rejects a single-file path but accepts a glob pattern that matches one file.
        path = f"{folder}/{{{name}}}.{file_format}"
    return reader.load(path, FORMATS[file_format], **_READ_OPTIONS[file_format])


def _detect_format(spark: SparkSession, folder: str, name: str) -> str | None:
    return next(
        (
            file_format
            for file_format in FORMATS
            if glob(spark, f"{folder}/{name}.{file_format}")
        ),
        None,
    )
