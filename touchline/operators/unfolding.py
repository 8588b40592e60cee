"""Flatten arbitrarily nested JSON into one row per value.

Input rows hold a variant ``value``; their other columns are passed through. Each output row has its ``json_type``
and its ``path`` as a JSON Pointer, with ``ARRAY_WILDCARD`` in place of array indices. Scalars
keep their ``value``; arrays and objects have a count of their ``entries`` instead.
"""

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import alias_columns
from touchline.functions.documents import RECORD_TYPE, json_type
from touchline.storage import CheckpointFn

ARRAY_WILDCARD = "~*"

# Deep enough to flatten typical documents, which hold arrays of records, in a single pass.
_FIRST_PASS_DEPTH = 4
_LATER_PASS_DEPTH = 10

_TRAVERSAL_COLUMNS = ["path", "value", "json_type", "entries", "pending"]
_ESCAPED_KEY = "replace(replace(part.key, '~', '~0'), '/', '~1')"


def key_of(step: str) -> str:
    """Unescape a JSON Pointer segment into an object key."""
    return step.replace("~1", "/").replace("~0", "~")


def escape_path_key(key: str) -> str:
    """Escape an object key for use as a JSON Pointer segment."""
    return key.replace("~", "~0").replace("/", "~1")


def flatten_json(
    roots: DataFrame,
    checkpoint_fn: CheckpointFn,
    enter_arrays: bool,
    summarise: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return one row per root and nested value. Each pass processes only the nodes left pending by the last.

    ``summarise`` aggregates each pass's rows before they are checkpointed. It must preserve the ``pending``
    flag, which marks rows for the next pass to process.
    """
    nodes = roots.withColumn("path", F.lit(""))
    pass_results = []
    while True:
        flattened = _flatten_levels(
            nodes,
            enter_arrays,
            _LATER_PASS_DEPTH if pass_results else _FIRST_PASS_DEPTH,
        )
        checkpointed = checkpoint_fn(summarise(flattened) if summarise else flattened)
        pass_results.append(checkpointed.filter("NOT pending").drop("pending"))
        if checkpointed.filter("pending").count() == 0:
            return functools.reduce(DataFrame.union, pass_results)
        pending_nodes = (
            (flattened if summarise else checkpointed)
            .filter("pending")
            .select(*nodes.columns)
        )
        nodes = checkpoint_fn(pending_nodes) if summarise else pending_nodes


def _flatten_levels(nodes: DataFrame, enter_arrays: bool, depth: int) -> DataFrame:
    null_columns = {
        "json_type": F.lit(None).cast("string"),
        "entries": F.lit(None).cast("bigint"),
    }
    nodes = nodes.withColumns({**null_columns, "pending": F.lit(True)})
    for _ in range(depth):
        nodes = _expand_pending(nodes, enter_arrays)
    scalar_type = F.when(~F.col("pending"), json_type("value"))
    return nodes.withColumn(
        "json_type", F.coalesce("json_type", scalar_type, F.lit("null"))
    )


def _expand_pending(nodes: DataFrame, enter_arrays: bool) -> DataFrame:
    """Expand pending nodes by one level: mark every input row as processed and add a pending row per child."""
    passthrough_columns = [
        name for name in nodes.columns if name not in _TRAVERSAL_COLUMNS
    ]
    pending_value = F.when(F.col("pending"), F.col("value"))
    # Casting to a scalar element type avoids decoding an array when only its size is needed.
    items = pending_value.try_cast(
        "array<variant>" if enter_arrays else "array<boolean>"
    )
    child_entries = F.map_entries("members")
    if enter_arrays:
        child_entries = F.coalesce(
            child_entries,
            F.arrays_zip(
                *alias_columns(
                    key=F.array().cast("array<string>"), value=F.col("items")
                )
            ),
        )
    parent_entry = F.expr(
        "array(named_struct('key', '', 'value', if(members IS NULL AND items IS NULL, value, NULL)))"
    )
    parts = nodes.withColumns(
        {"members": pending_value.try_cast(RECORD_TYPE), "items": items}
    ).select(
        *passthrough_columns,
        "path",
        F.expr(
            "coalesce(json_type, nvl2(members, 'object', NULL), nvl2(items, 'array', NULL)) AS json_type"
        ),
        F.expr(
            "coalesce(entries, array_size(map_keys(members)), array_size(items)) AS entries"
        ),
        F.coalesce(F.concat(parent_entry, child_entries), parent_entry).alias("parts"),
    )
    step = f"if(json_type = 'array', '{ARRAY_WILDCARD}', {_ESCAPED_KEY})"
    # A non-outer explode would add a filter that decodes every value a second time.
    return parts.select(
        "*", F.posexplode_outer("parts").alias("place", "part")
    ).selectExpr(
        *passthrough_columns,
        f"if(place = 0, path, path || '/' || {step}) AS path",
        "part.value",
        "if(place = 0, json_type, NULL) AS json_type",
        "if(place = 0, entries, NULL) AS entries",
        "place > 0 AS pending",
    )
