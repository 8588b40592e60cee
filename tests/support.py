"""Test helpers for building small tables, injecting failures, and comparing results with DuckDB."""

import json
import os
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.sinks.table import Table
from touchline.sources.schemas import TABLES, get_table_schema

START_TIME = datetime(2024, 8, 1, tzinfo=UTC)

_RUNNING_PROPERTY = "touchline.tests.running"


def get_data_dir(name: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def make_arrow_table(name: str, records: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named table's schema.

    ``snapshot_id`` defaults to 1, ``ord`` to the record's index, and all other columns to null.
    """
    with_defaults = [
        {"snapshot_id": 1, "ord": index, **record}
        for index, record in enumerate(records)
    ]
    return pa.Table.from_pylist(
        with_defaults, to_arrow_schema(StructType.fromDDL(get_table_schema(name)))
    )


def table(name: str, records: Iterable[Mapping] = ()) -> DataFrame:
    return SparkSession.active().createDataFrame(make_arrow_table(name, records))


def make_records(columns: str, *values: tuple) -> list[dict]:
    """Build records from space-separated column names and row tuples."""
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def make_response(
    endpoint: str,
    body: object,
    attempt: int = 1,
    status: int | None = 200,
    **overrides: object,
) -> dict:
    """Build a stored response record. The body is JSON-encoded unless it is a string or None."""
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    timestamps = {"fetched_at": at(attempt), "stored_at": at(attempt)}
    return {
        "endpoint": endpoint,
        "attempt": attempt,
        "status": status,
        "body": text,
        **timestamps,
        **overrides,
    }


def payloads(*responses: Mapping) -> DataFrame:
    return table("payloads", responses)


def squad(
    manager_id: int, player_ids: Iterable[int], gw: int = 1, **overrides: object
) -> list[dict]:
    """Build pick records in slot order, with the first player as captain and the second as vice-captain."""
    return [
        {
            "manager_id": manager_id,
            "gw": gw,
            "slot": slot,
            "player_id": player_id,
            "multiplier": 2 if slot == 1 else int(slot <= 11),
            "is_captain": slot == 1,
            "is_vice_captain": slot == 2,
            **overrides,
        }
        for slot, player_id in enumerate(player_ids, start=1)
    ]


def rows(df: DataFrame, columns: str | None = None) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first, with timestamps in UTC."""
    arrow_table = (df.select(*columns.split()) if columns else df).toArrow()
    tuples = zip(*[column.to_pylist() for column in arrow_table.columns])
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def extra_as_json(df: DataFrame) -> DataFrame:
    return df.withColumn("extra", F.to_json("extra"))


def run_concurrently(
    spark: SparkSession, names: Iterable[str], action: Callable[[str], object]
) -> dict[str, Future]:
    """Run ``action`` for each name in a thread pool. Return futures so each test gets its own result or error."""

    def run(name: str) -> object:
        spark.sparkContext.setLocalProperty(_RUNNING_PROPERTY, name)
        return action(name)

    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            name: pool.submit(inheritable_thread_target(spark)(run), name)
            for name in names
        }


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_scan_metrics(df: DataFrame, *metrics: str) -> list[int]:
    """Sum each Spark metric over the Parquet scans of a DataFrame, which must already have been collected."""

    def find_scans(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return find_scans(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return find_scans(node.plan())
        child_scans = [
            scan
            for i in range(node.children().size())
            for scan in find_scans(node.children().apply(i))
        ]
        return [node] if node.nodeName().startswith("Scan parquet") else child_scans

    scans = find_scans(df._jdf.queryExecution().executedPlan())
    return [
        sum(scan.metrics().apply(metric).value() for scan in scans)
        for metric in metrics
    ]


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[dict[str, list[str]]]:
    """Record the physical plan of every checkpointed or written DataFrame, keyed by its ``run_concurrently`` name."""
    plans = defaultdict(list)
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget

    def record_plan(df: DataFrame) -> DataFrame:
        plans[spark.sparkContext.getLocalProperty(_RUNNING_PROPERTY)].append(
            get_physical_plan(df.select("*"))
        )
        return df

    with (
        mock.patch.object(
            df_class, "checkpoint", lambda df: original_checkpoint(record_plan(df))
        ),
        mock.patch.object(
            df_class, "write", property(lambda df: original_write(record_plan(df)))
        ),
    ):
        yield plans


class Stopped(Exception):
    """Raised to simulate a job crash."""


def fail_before_upsert(*names: str) -> AbstractContextManager:
    """Make a job fail just before it upserts into any of the named tables."""
    return _patch_upsert_to_fail(names, written=False)


def fail_after_upsert(*names: str) -> AbstractContextManager:
    """Make a job fail just after it has upserted into any of the named tables."""
    return _patch_upsert_to_fail(names, written=True)


def _patch_upsert_to_fail(
    names: tuple[str, ...], written: bool
) -> AbstractContextManager:
    original_upsert = Table.upsert

    def failing_upsert(target: Table, *args: object, **kwargs: object) -> DataFrame:
        if Path(target.path).name not in names:
            return original_upsert(target, *args, **kwargs)
        if written:
            original_upsert(target, *args, **kwargs)
        raise Stopped(target.path)

    return mock.patch.object(Table, "upsert", failing_upsert)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``folder``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(folder, f"{name}.parquet")
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def fetch_sql_rows(folder: str, query: str) -> list[tuple]:
    with connect_duckdb(folder) as connection:
        return connection.sql(query).fetchall()


def assert_matches_sql(actual: pa.Table, folder: str, query: str) -> None:
    """Assert that the schema and rows match the DuckDB result, ignoring row order and floating-point rounding."""
    with connect_duckdb(folder) as connection:
        expected = pa.table(connection.sql(query).arrow())
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_floating(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            first_mismatch = next(
                i
                for i, pair in enumerate(zip(actual_col, expected_col))
                if pair[0] != pair[1]
            )
            assert (
                actual.slice(first_mismatch, 1).to_pylist()
                == expected.slice(first_mismatch, 1).to_pylist()
            )
