"""Pre-aggregate JSON value statistics by path within each task, to avoid exploding every value into a row."""

import json
from collections import defaultdict
from collections.abc import Iterator
from decimal import Decimal
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from touchline.operators.unfolding import ARRAY_WILDCARD, escape_path_key

_CHUNK_SIZE_BYTES = 1 << 20
_TYPE_NAMES = {
    dict: "struct",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}
_PATH_STATS_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "path": pa.string(),
        "data_type": pa.string(),
        "count": pa.int64(),
        "total": pa.float64(),
    }
)


def compute_partial_json_stats(documents: DataFrame) -> DataFrame:
    """Compute partial ``count`` and ``total`` by ``kind``, ``path`` and ``data_type``. ``text`` must be valid JSON."""
    return documents.select("kind", "text").mapInArrow(
        _profile_batches, from_arrow_schema(_PATH_STATS_SCHEMA)
    )


def _profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Match variant parsing: fractional numbers are exact decimals unless they have an exponent.
    decoder = json.JSONDecoder(
        parse_float=lambda text: float(text) if "e" in text.lower() else Decimal(text)
    )
    for batch in batches:
        chunk_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            // _CHUNK_SIZE_BYTES
        )
        for offset, size in zip(
            *np.unique(chunk_ids, return_index=True, return_counts=True)[1:]
        ):
            by_kind = defaultdict(list)
            for kind, text in zip(*batch.slice(offset, size).to_pydict().values()):
                by_kind[kind].append(decoder.decode(text))
            rows = [
                (kind, *stats)
                for kind, values in by_kind.items()
                for stats in _iter_path_stats(values)
            ]
            yield pa.record_batch(list(zip(*rows)), schema=_PATH_STATS_SCHEMA)


def _iter_path_stats(roots: list) -> Iterator[tuple[bytes, str, int, float | None]]:
    stack = [("", roots)]
    while stack:
        path, values = stack.pop()
        for python_type in (types := set(map(type, values))):
            values_of_type = (
                values
                if len(types) == 1
                else [value for value in values if type(value) is python_type]
            )
            if python_type is dict:
                fields = defaultdict(list)
                for key, value in chain.from_iterable(map(dict.items, values_of_type)):
                    fields[key].append(value)
                stack += [
                    (f"{path}/{escape_path_key(key)}", field_values)
                    for key, field_values in fields.items()
                ]
            elif python_type is list:
                stack.append(
                    (
                        f"{path}/{ARRAY_WILDCARD}",
                        list(chain.from_iterable(values_of_type)),
                    )
                )
            # Unpaired surrogates become '?', matching Spark's parser.
            yield path.encode(errors="replace"), *_summarise_values(
                values_of_type, _TYPE_NAMES.get(python_type)
            )


def _summarise_values(
    values: list, data_type: str | None
) -> tuple[str, int, float | None]:
    if data_type in ("struct", "null"):
        return data_type, len(values), None
    if data_type:
        return (
            data_type,
            len(values),
            float(sum(values if data_type == "boolean" else map(len, values))),
        )
    if min(values) < -(2**63) or max(values) >= 2**63:
        return "double", len(values), sum(float(Decimal(number)) for number in values)
    all_integers = all(number == int(number) for number in set(values))
    return "bigint" if all_integers else "double", len(values), sum(map(float, values))
