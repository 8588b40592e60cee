"""Infer nested schemas from JSON values and cast the values to those schemas.

``profile`` computes statistics for every JSON path of each ``kind``. ``infer_merged_types`` converts a profile
to Spark types, and ``expand_variant`` casts the values, so undeclared fields keep their types.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from touchline.functions.columns import alias_columns
from touchline.functions.documents import try_cast_variant
from touchline.operators.tallies import compute_partial_json_stats
from touchline.operators.unfolding import ARRAY_WILDCARD, flatten_json, key_of
from touchline.storage import CheckpointFn, saved, scratch_tables

# Nested objects with more than MOST_FIELDS keys are assumed to have dynamic keys. These, and values nested deeper
# than MOST_DEPTH, are stored unexpanded. This keeps schemas small enough for Spark to plan without losing data.
MOST_FIELDS = 10_000
MOST_DEPTH = 32

_SCALAR_TYPES = {
    "boolean": BooleanType(),
    "string": StringType(),
    "bigint": LongType(),
    "double": DoubleType(),
}

# Parquet does not support untyped columns or empty structs. These placeholders hold only nulls.
_FALLBACK_TYPE = StringType()
_PLACEHOLDER_FIELDS = [StructField("_empty", _FALLBACK_TYPE)]


def profile(values: DataFrame) -> DataFrame:
    """Profile the variant column ``value``, returning statistics per ``kind`` and ``path`` at any depth:

    - ``value_count``: the number of non-null values.
    - ``data_type``: 'struct', 'array', 'boolean' or 'string' if all non-null values have that type. Numbers are
      'bigint' if all are integers in range, otherwise 'double'. All-null paths are 'null'. Paths with
      conflicting types are 'mixed', and their descendants are omitted.
    - ``mean_value``: the mean of numbers, of booleans as 0 and 1, or of the lengths of arrays and strings.
    """
    with scratch_tables(values.sparkSession) as save:
        partial_stats = flatten_json(
            values.select("kind", "value"),
            save,
            enter_arrays=True,
            summarise=_compute_path_stats,
        )
        return _merge_path_stats(partial_stats, save)


def profile_json_text(json_df: DataFrame) -> DataFrame:
    """Compute a ``profile`` from valid JSON strings in ``text``, which is much cheaper than traversing variants."""
    with scratch_tables(json_df.sparkSession) as save:
        return _merge_path_stats(compute_partial_json_stats(json_df), save)


def _merge_path_stats(partial_stats: DataFrame, save: CheckpointFn) -> DataFrame:
    is_non_null = F.col("data_type") != "null"
    types = F.collect_set(F.when(is_non_null, F.col("data_type")))
    data_type = (
        F.when(F.size(types) <= 1, F.coalesce(F.get(types, 0), F.lit("null")))
        .when(F.size(F.array_except(types, F.lit(["bigint", "double"]))) == 0, "double")
        .otherwise("mixed")
    )
    value_count = F.sum(F.when(is_non_null, F.col("count")).otherwise(0))
    mean = F.when(data_type != "mixed", F.try_divide(F.sum("total"), value_count))
    aggregations = alias_columns(
        data_type=data_type, value_count=value_count, mean_value=mean
    )
    path_stats = save(partial_stats.groupBy("kind", "path").agg(*aggregations))
    return saved(
        _exclude_descendants(path_stats, path_stats.filter("data_type = 'mixed'"))
    )


def _compute_path_stats(values: DataFrame) -> DataFrame:
    value = F.col("value")
    json_type = F.col("json_type")
    number_type = F.when(
        try_cast_variant(value, "bigint").isNull(), "double"
    ).otherwise("bigint")
    data_type = (
        F.when(json_type == "number", number_type)
        .when(json_type == "object", "struct")
        .otherwise(json_type)
    )
    measure = (
        F.when(json_type == "string", F.length(value.cast("string")))
        .when(json_type.isin("number", "boolean"), value.cast("double"))
        .when(json_type == "array", F.col("entries"))
    )
    by_type = values.groupBy("kind", "path", "pending", data_type.alias("data_type"))
    return by_type.agg(*alias_columns(count=F.count("*"), total=F.sum(measure)))


def _path_depth() -> Column:
    return F.regexp_count("path", F.lit("/"))


def _exclude_descendants(paths: DataFrame, terminal_paths: DataFrame) -> DataFrame:
    levels = paths.filter("path != ''").select(
        "kind", "path", F.explode(F.sequence(F.lit(1), _path_depth())).alias("level")
    )
    ancestors = levels.selectExpr(
        "kind", "substring_index(path, '/', level) AS path", "path AS below"
    )
    descendants = ancestors.join(terminal_paths, ["kind", "path"], "semi").selectExpr(
        "kind", "below AS path"
    )
    return paths.join(descendants, ["kind", "path"], "anti")


def infer_merged_types(
    path_stats: DataFrame, whole: DataType = VariantType()
) -> dict[str, DataType]:
    """Infer a merged Spark type for each kind in a ``profile``. Struct fields use the original JSON keys, sorted.

    Values that have mixed types or exceed ``MOST_FIELDS`` or ``MOST_DEPTH`` fall back to ``whole`` (variant or string).
    """
    parent = F.call_function(
        "substring_index", F.col("path"), F.lit("/"), _path_depth()
    ).alias("path")
    wide_paths = (
        path_stats.filter(_path_depth() > 1)
        .groupBy("kind", parent)
        .count()
        .filter(F.col("count") > MOST_FIELDS)
    )
    is_too_deep = (_path_depth() == MOST_DEPTH) & F.col("data_type").isin(
        "struct", "array"
    )
    path_types = path_stats.join(wide_paths, ["kind", "path"], "left").select(
        "kind",
        "path",
        F.when(is_too_deep | F.isnotnull("count"), "mixed")
        .otherwise(F.col("data_type"))
        .alias("data_type"),
    )
    roots, children = {}, defaultdict(dict)
    for kind, path, data_type in _exclude_descendants(
        path_types, path_types.filter("data_type = 'mixed'")
    ).toLocalIterator():
        parent_path, _, segment = path.rpartition("/")
        if path:
            children[kind, parent_path][segment] = data_type
        else:
            roots[kind] = data_type

    def build_type(kind: str, path: str, data_type: str) -> DataType:
        child_types = {
            segment: build_type(kind, f"{path}/{segment}", type_name)
            for segment, type_name in children[kind, path].items()
        }
        if data_type == "array":
            return ArrayType(child_types.get(ARRAY_WILDCARD, _FALLBACK_TYPE))
        if data_type == "struct":
            fields = [
                StructField(key_of(segment), child_types[segment])
                for segment in sorted(child_types, key=key_of)
            ]
            return StructType(fields or (_PLACEHOLDER_FIELDS if path else []))
        return (
            whole
            if data_type == "mixed"
            else _SCALAR_TYPES.get(data_type, _FALLBACK_TYPE)
        )

    return {kind: build_type(kind, "", data_type) for kind, data_type in roots.items()}


def expand_variant(
    rows: DataFrame,
    keys: Sequence[str],
    data_type: DataType,
    name: str = "value",
    reserved_names: Iterable[str] = (),
) -> DataFrame:
    """Select ``keys`` and cast the variant column ``value`` to a type from ``infer_merged_types``.

    A struct expands to one column per field, renamed if it collides with ``keys`` or ``reserved_names``.
    Any other type produces a single column called ``name``.
    """
    typed_df = rows.select(
        *keys, _cast_variant("value", data_type, [*keys, *reserved_names]).alias(name)
    )
    return (
        typed_df.select(*keys, f"{name}.*")
        if isinstance(data_type, StructType)
        else typed_df
    )


def with_extra_columns(rows: DataFrame) -> DataFrame:
    """Replace a loaded table's ``extra`` column with one typed column per undeclared field.

    Types are merged across all rows, and missing fields are null. A field whose name collides with
    an existing column gets a numeric suffix.
    """
    declared_cols = [name for name in rows.columns if name != "extra"]
    values = rows.filter("extra IS NOT NULL").selectExpr(
        "'extra' AS kind", "extra AS value"
    )
    data_type = infer_merged_types(profile(values)).get("extra", StructType())
    return rows.withColumn(
        "extra", _cast_variant("extra", data_type, declared_cols)
    ).select(*declared_cols, "extra.*")


def _cast_variant(
    value: str, data_type: DataType, reserved_names: Iterable[str]
) -> Column:
    return (
        F.col(value)
        .try_cast(data_type)
        .cast(_sanitize_field_names(data_type, reserved_names))
    )


def _sanitize_field_names(
    data_type: DataType, reserved_names: Iterable[str] = ()
) -> DataType:
    match data_type:
        case ArrayType(elementType=element_type):
            return ArrayType(_sanitize_field_names(element_type))
        case StructType():
            name_map = column_names(data_type.names, reserved_names)
            return StructType(
                [
                    StructField(
                        name_map[field.name], _sanitize_field_names(field.dataType)
                    )
                    for field in data_type
                ]
            )
    return data_type


def column_names(
    fields: Iterable[str], reserved_names: Iterable[str]
) -> dict[str, str]:
    """Map each field to a column name that is unique ignoring case, since Spark is case-insensitive.

    Names are assigned in sorted order, lowercase fields first. An empty, reserved or already assigned name
    becomes the first unused one of ``<name>_2``, ``<name>_3``, etc. that does not collide with another field.
    """
    fields = sorted(fields, key=lambda field: (field != field.lower(), field))
    used_names = {"", *(name.lower() for name in reserved_names)}
    source_names = {field.lower() for field in fields}
    name_map = {}
    for field in fields:
        suffixed_names = (
            name
            for suffix in count(2)
            if (name := f"{field}_{suffix}").lower() not in source_names
        )
        name_map[field] = next(
            name
            for name in chain([field], suffixed_names)
            if name.lower() not in used_names
        )
        used_names.add(name_map[field].lower())
    return name_map
