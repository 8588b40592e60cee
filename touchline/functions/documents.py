"""Strict JSON parsing and typed field extraction that returns null instead of failing the job.

A *document* is a parsed response, accessed by dotted keys such as 'entry_history.points'; omitting
the key selects the root value. A *record* is a JSON object stored as a map of field name to
variant. This way an array is decoded once, and only the fields that a query uses are cast.

Casts depend on the field's JSON type. Only true and false are booleans. Integers accept whole numbers
in any notation, quoted or not. Any scalar can be cast to a string, but arrays and objects cannot.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from touchline.functions.columns import bind_once, map_lookup
from touchline.functions.times import parse_iso_timestamp

# Maps the three-letter prefix of each Spark type the parser can produce to its JSON type.
_JSON_TYPES = {
    "ARR": "array",
    "BOO": "boolean",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "OBJ": "object",
    "STR": "string",
}

# Strings are the only JSON values that can be cast to this type.
_QUOTED_TYPE = "binary"

RECORD_TYPE = "map<string, variant>"


def parse_document(text: Column) -> Column:
    """Parse ``text`` into a document, returning null unless it is exactly one complete JSON value.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the text
    is wrapped in a two-element array with its own hash as a sentinel: the hash is parsed as the second
    element only if the text held exactly one value. The document is the variant of that array.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    return bind_once(
        wrapped,
        lambda parsed: F.when(
            F.try_variant_get(parsed, "$[1]", "bigint") == sentinel, parsed
        ),
    )


def _variant_get(document: Column | str, key: str | None, data_type: str) -> Column:
    return F.try_variant_get(
        document, "$[0]" if key is None else f"$[0].{key}", data_type
    )


def get_field(document: Column | str, key: str, data_type: str) -> Column:
    """Return the value at ``key`` as ``data_type``, or null if it is missing or cannot be cast."""
    return try_cast_variant(_variant_get(document, key, "variant"), data_type)


def as_variant(document: Column | str) -> Column:
    """Unwrap the document into a plain variant."""
    return _variant_get(document, None, "variant")


def prune_to_key(document: Column | str, key: str) -> Column:
    """Prune the document to its top-level ``key`` to reduce shuffle and cache size."""
    return F.to_variant_object(
        F.array(F.struct(_variant_get(document, key, "variant").alias(key)))
    )


def get_record(document: Column | str, key: str | None = None) -> Column:
    """Return the object at ``key`` as a record, or null if it is not an object."""
    return _variant_get(document, key, RECORD_TYPE)


def get_array_elements(
    document: Column | str, key: str | None = None, element_type: str = RECORD_TYPE
) -> Column:
    """Return the array at ``key`` as records, or null if it is not an array. Non-object elements become null."""
    return _variant_get(document, key, f"array<{element_type}>")


def partial_record_type(field_names: Iterable[str]) -> str:
    """Build the DDL type for a record with only the given fields, so other fields are never decoded."""
    return f"struct<{', '.join(f'{name}: variant' for name in field_names)}>"


def get_array_variant(document: Column | str, key: str | None = None) -> Column:
    """Return the array at ``key`` as a single variant, or null if it is not an array.

    Prefer this form for shuffling or storage. Every variant's metadata holds all key names of its source
    document, so ``get_array_elements`` duplicates them in each field of each record.
    """
    return F.when(
        array_length(document, key).isNotNull(), _variant_get(document, key, "variant")
    )


def decode_array_variant(array: str, element_type: str = RECORD_TYPE) -> Column:
    """Decode a column produced by ``get_array_variant`` into an array of ``element_type``."""
    return F.try_variant_get(array, "$", f"array<{element_type}>")


def get_element_fields(
    document: Column | str, key: str, name: str, data_type: str
) -> Column:
    """Extract the field ``name`` as ``data_type`` from every element of the array at ``key``."""
    elements = get_array_elements(document, key, partial_record_type([name]))
    return F.transform(
        elements, lambda element: get_typed_field(element, name, data_type)
    )


def array_length(document: Column | str, key: str | None = None) -> Column:
    """Return the length of the array at ``key``, or null if it is not an array."""
    # Request a scalar element type to avoid decoding the records.
    return F.array_size(get_array_elements(document, key, "boolean"))


def is_object(value: Column) -> Column:
    """Check whether a variant is a JSON object without decoding its fields."""
    return value.try_cast("struct<>").isNotNull()


def is_object_document(document: Column | str) -> Column:
    """Check whether a document's root value is a JSON object without copying the document."""
    return _variant_get(document, None, "struct<>").isNotNull()


def json_type(value: Column | str) -> Column:
    """Return the JSON type of a variant (array, boolean, number, object or string), or null for JSON null."""
    return map_lookup(_JSON_TYPES, F.substring(F.schema_of_variant(value), 1, 3))


def try_cast_text(text: Column, data_type: str) -> Column:
    """Cast a value's text to ``data_type``, or return null. A direct variant cast would coerce 1.5 or true to 1."""
    if data_type == "string":
        return text
    if data_type == "timestamp":
        return parse_iso_timestamp(text)
    if data_type == "boolean":
        return F.when(text == "true", True).when(text == "false", False)
    if data_type in ("int", "bigint"):
        # Numbers with an exponent are parsed as doubles, whose string form always has a fractional part.
        decimal_value = F.when(
            text.rlike(r"\A-?\d+\.\d+(E\d+)?\z"), text.try_cast("decimal(38,18)")
        )
        return F.coalesce(
            text.try_cast(data_type),
            F.when(decimal_value % 1 == 0, decimal_value.try_cast(data_type)),
        )
    return text.try_cast(data_type)


def try_cast_variant(value: Column, data_type: str) -> Column:
    """Cast a variant to ``data_type``, returning null on failure."""
    # Serializing to JSON reveals the value's type and is several times cheaper than a cast.
    json_text = F.to_json(value)
    if data_type == "boolean":
        return try_cast_text(json_text, data_type)
    if data_type == "string":
        scalar_text = F.when(
            ~F.substring(json_text, 1, 1).isin("[", "{", "n"), json_text
        )
        return F.coalesce(value.try_cast(_QUOTED_TYPE).cast("string"), scalar_text)
    if data_type in ("int", "bigint"):
        return F.coalesce(
            json_text.try_cast(data_type),
            try_cast_text(value.cast("string"), data_type),
        )
    return try_cast_text(value.cast("string"), data_type)


def get_typed_field(record: Column, name: str, data_type: str) -> Column:
    """Return a record's field as ``data_type``, or null if it is missing or cannot be cast."""
    return try_cast_variant(record[name], data_type)


def get_typed_fields(record: Column, fields: Mapping[str, str]) -> list[Column]:
    """Extract each of ``fields`` from a record as a typed, aliased column."""
    return [
        get_typed_field(record, name, data_type).alias(name)
        for name, data_type in fields.items()
    ]


def get_undeclared_fields(record: Column, declared_names: Sequence[str]) -> Column:
    """Collect the fields not in ``declared_names`` into one variant object, preserving their JSON types.

    If there are none, return an empty object, because PySpark cannot convert a null variant to Arrow.
    """
    undeclared = F.map_filter(record, lambda name, _: ~name.isin(*declared_names))
    # A rebuilt variant stores only its own keys in its metadata, not those of the whole document.
    return F.when(F.size(undeclared) > 0, F.to_variant_object(undeclared)).otherwise(
        F.parse_json(F.lit("{}"))
    )


def get_extra_field(name: str, data_type: str) -> Column:
    """Read an undeclared field from the ``extra`` column, using the same cast rules as declared fields."""
    return get_typed_field(F.col("extra").try_cast(RECORD_TYPE), name, data_type)


def explode_records(
    df: DataFrame,
    array: Column,
    fields: Mapping[str, str],
    keys: Sequence[str],
    carried: Sequence[str] = (),
) -> DataFrame:
    """Explode ``array`` into one row per record, with its index ``ord``, typed ``fields``, and the rest in ``extra``.

    The ``keys`` and ``carried`` columns of ``df`` are passed through. Keys override fields of the same name.
    The ``extra`` column is omitted when the element type comes from ``partial_record_type``.
    """
    record_fields = {
        name: data_type
        for name, data_type in fields.items()
        if name not in (*keys, *carried, "ord", "extra")
    }
    record = F.col("_record")
    exploded_df = df.select(
        *keys, *carried, F.posexplode(array).alias("ord", "_record")
    )
    is_full_record = isinstance(exploded_df.schema["_record"].dataType, MapType)
    extra_columns = (
        [get_undeclared_fields(record, [*record_fields, *keys]).alias("extra")]
        if is_full_record
        else []
    )
    return exploded_df.select(
        *keys, *carried, "ord", *get_typed_fields(record, record_fields), *extra_columns
    )
