"""Cluster tables by key for data skipping, and build the matching pruning filters.

``CELL`` is a hash of a row's first key, and each ``BUCKET`` partition holds one range of cells. Files are
sorted by cell and keys and written with small pages, so Parquet can skip pages whose min/max statistics
cannot match a filter. Pruning must filter by cell rather than by key: key ranges overlap across buckets,
so a key filter would read a page in every bucket.
"""

from collections.abc import Sequence
from itertools import batched
from math import ceil

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

BUCKET, CELL = "_bucket", "_cell"
NUM_BUCKETS = 32

WRITE_OPTIONS = {"parquet.page.row.count.limit": 128, "parquet.block.size": 8 << 20}

# Maximum OR terms per filter. Spark pushes IN lists of up to ten cells down to Parquet as equality predicates,
# so page skipping works for up to 10 * MOST_TERMS first keys. Longer lists use row group dictionary filtering.
MOST_TERMS = 100
MOST_CELLS = 50_000

_CELL_BITS = 48


def hash_to_cell(first_key: Column) -> Column:
    """Hash a key to its cell, casting to string so that the result does not depend on the key's type."""
    return F.pmod(
        F.xxhash64(first_key.cast("string")), F.lit(NUM_BUCKETS << _CELL_BITS)
    )


def _cell_to_bucket(cell: Column) -> Column:
    return F.shiftright(cell, _CELL_BITS).cast("int")


def cluster_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add cell and bucket columns to ``rows``, then rebalance by bucket and sort for writing."""
    bucketed = rows.withColumn(CELL, hash_to_cell(F.col(keys[0]))).withColumn(
        BUCKET, _cell_to_bucket(F.col(CELL))
    )
    return bucketed.hint("rebalance", BUCKET).sortWithinPartitions(BUCKET, CELL, *keys)


def build_cell_filter(first_key: object) -> Column:
    """Build a filter for the bucket and cell that contain ``first_key``."""
    cell = hash_to_cell(F.lit(first_key))
    return (F.col(BUCKET) == _cell_to_bucket(cell)) & (F.col(CELL) == cell)


def build_pruning_filter(lookup_keys: DataFrame, keys: Sequence[str]) -> Column:
    """Build a filter that keeps at least the rows whose leading ``keys`` match a row of ``lookup_keys``.

    Small lookups match exact (cell, second key) pairs; larger ones use a second-key range per cell. Above
    ``MOST_CELLS`` first keys, pruning is disabled to bound the data collected to the driver.
    """
    first_key, *other_keys = keys
    types = {field.name: field.dataType for field in lookup_keys.schema}
    range_keys = [
        key
        for key in other_keys[:1]
        if isinstance(types.get(key), IntegralType | StringType)
    ]
    cells = lookup_keys.dropna(subset=[first_key, *range_keys]).select(
        hash_to_cell(F.col(first_key)).alias(CELL), *range_keys
    )
    spans = cells.distinct().select(CELL, *range_keys, *range_keys)
    if range_keys:
        if len(collected_spans := spans.take(MOST_TERMS + 1)) <= MOST_TERMS:
            return _build_range_filter(collected_spans, range_keys)
        spans = cells.groupBy(CELL).agg(F.min(*range_keys), F.max(*range_keys))
    collected_spans = spans.take(MOST_CELLS + 1)
    return (
        _build_range_filter(collected_spans, range_keys)
        if len(collected_spans) <= MOST_CELLS
        else F.lit(True)
    )


def _build_range_filter(spans: list[Row], range_keys: list[str]) -> Column:
    """Build a filter from ``spans``, each holding a cell and, if there is a range key, its min and max."""
    if not spans:
        return F.lit(False)
    terms = []
    for chunk in batched(sorted(spans), ceil(len(spans) / MOST_TERMS)):
        cells, *bounds = zip(*chunk)
        range_predicates = [
            f"`{key}` >= {_to_sql_literal(min(bounds[0]))} AND `{key}` <= {_to_sql_literal(max(bounds[1]))}"
            for key in range_keys
        ]
        terms.append(
            " AND ".join(
                [
                    f"{CELL} IN ({', '.join(map(_to_sql_literal, cells))})",
                    *range_predicates,
                ]
            )
        )
    return F.col(BUCKET).isin(
        sorted({cell >> _CELL_BITS for cell, *_ in spans})
    ) & F.expr(" OR ".join(terms))


def _to_sql_literal(value: int | str) -> str:
    """Format a SQL literal. Passing thousands of values in one SQL string is much faster than one at a time."""
    return (
        f"string(X'{value.encode().hex()}')" if isinstance(value, str) else str(value)
    )
