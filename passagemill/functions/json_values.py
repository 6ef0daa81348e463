"""Strict, type-preserving JSON parsing, and JSON serialization of rows."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    concat,
    create_map,
    forall,
    is_variant_null,
    lit,
    map_values,
    rtrim,
    schema_of_variant,
    sha2,
    struct,
    substring_index,
    to_json,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructType,
    VariantType,
)

from passagemill.functions.binding import let, materialize_column

# Serialized forms of the falsy JSON values that are treated as empty.
_EMPTY_VALUES = ("null", "0", "0.0", "-0.0", "false", "[]", "{}")
# Maps Spark variant type names to JSON type names. Any other type is a number.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "object",
    "VOID": "null",
}
# Maps Arrow float strings that would not round-trip through JSON to forms that Spark can parse.
_SPECIAL_FLOATS = {
    "-0": "-0.0",
    "nan": '"NaN"',
    "inf": '"Infinity"',
    "-inf": '"-Infinity"',
}


def with_parsed_json(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse ``input_col`` into the variant ``output_col``; null unless exactly one JSON value.

    Spark's parser stops after the first value and ignores trailing content. The input is therefore
    parsed as ``[input, sentinel]``, where the sentinel is the input's hash: it ends up as the
    second element only if the input is a single complete value.

    For duplicate keys, the last value wins. Spark supports this only through a session config,
    which this function enables as a side effect.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = xxhash64(input_col).cast("string")
    wrapped = try_parse_json(concat(lit("["), input_col, lit(","), sentinel, lit("]")))
    is_single_value = try_variant_get("_sealed", "$[1]", "string") == sentinel
    value = when(is_single_value, variant_get("_sealed", "$[0]", "variant"))
    return (
        df.withColumn("_sealed", wrapped)
        .withColumn(output_col, materialize_column(value))
        .drop("_sealed")
    )


def object_members(value: Column | str) -> Column:
    """Convert a JSON object to a map of variants; null for any other JSON value."""
    return try_variant_get(value, "$", "map<string, variant>")


def array_elements(value: Column | str) -> Column:
    """Convert a JSON array to an array of variants; null for any other JSON value."""
    return try_variant_get(value, "$", "array<variant>")


def json_type(value: Column | str) -> Column:
    """Return the JSON type name: 'string', 'number', 'boolean', 'array', 'object' or 'null'."""
    names = create_map(*(lit(name) for pair in _JSON_TYPES.items() for name in pair))
    return coalesce(
        names[substring_index(schema_of_variant(value), "<", 1)], lit("number")
    )


def is_string(value: Column) -> Column:
    """Check whether the value is a JSON string; null if it is missing."""
    return schema_of_variant(value) == "STRING"


def is_string_or_empty(value: Column) -> Column:
    """Check whether the value is missing, a string, or one of null, 0, false, [] and {}."""
    return value.isNull() | is_string(value) | to_json(value).isin(*_EMPTY_VALUES)


def matches_type(value: Column, data_type: DataType) -> Column:
    """Check recursively, without coercion, that a value is missing, null or of ``data_type``.

    Keys not in the struct schema are ignored. Integers must have no fraction or exponent.
    """

    def fields_match(fields: Column) -> Column:
        checks = (
            matches_type(fields[field.name], field.dataType) for field in data_type
        )
        return reduce(and_, checks, fields.isNotNull())

    def elements_match(values: Column, element_type: DataType) -> Column:
        return forall(values, lambda element: matches_type(element, element_type))

    def is_castable() -> Column:
        return try_variant_get(value, "$", data_type.simpleString()).isNotNull()

    match data_type:
        case StructType():
            is_match = let(object_members(value), fields_match)
        case ArrayType():
            is_match = elements_match(array_elements(value), data_type.elementType)
        case MapType():
            is_match = elements_match(
                map_values(object_members(value)), data_type.valueType
            )
        case VariantType():
            is_match = lit(True)
        case StringType() | BooleanType():
            is_match = schema_of_variant(value) == data_type.typeName().upper()
        case IntegralType():
            is_match = (schema_of_variant(value) == "BIGINT") & is_castable()
        case NumericType():
            is_match = (json_type(value) == "number") & is_castable()
        case _:
            is_match = is_string(value) & is_castable()
    return value.isNull() | is_variant_null(value) | coalesce(is_match, lit(False))


def as_json_string(value: Column) -> Column:
    """Return the decoded text of a JSON string; null for any other value."""
    return when(is_string(value), value.cast("string"))


def get_string_at_path(value: Column | str, path: str) -> Column:
    """Return the JSON string at ``path``, such as '$.a.b'; null if missing or not a string."""
    return as_json_string(variant_get(value, path, "variant"))


def encode_record(*columns: Column | str) -> Column:
    """Serialize the columns as a single-line JSON object, including null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def encode_vector(vector: Column | str) -> Column:
    """Serialize a vector as a JSON array; null for a null vector.

    Arrow formats each distinct value only once per batch, several times faster than ``to_json``.
    """

    @arrow_udf("string")
    def serialize_vectors(vectors: pa.Array) -> pa.Array:
        values = vectors.values.dictionary_encode(null_encoding="encode")
        formatted = values.dictionary.cast(pa.string()).fill_null("null")
        for arrow_repr, json_repr in _SPECIAL_FLOATS.items():
            formatted = pc.if_else(
                pc.equal(formatted, arrow_repr), json_repr, formatted
            )
        lists = pa.ListArray.from_arrays(
            vectors.offsets, formatted.take(values.indices)
        )
        prefix = pc.if_else(vectors.is_valid(), "[", None)
        return pc.binary_join_element_wise(prefix, pc.binary_join(lists, ","), "]", "")

    return serialize_vectors(vector)


def encode_record_with_raw_json(
    columns: Sequence[str], key: str, json_text: Column | str
) -> Column:
    """Serialize like ``encode_record``, appending ``key`` with an already serialized JSON value."""
    with_placeholder = encode_record(*columns, lit(None).alias(key))
    prefix = rtrim(with_placeholder, lit("null}"))
    return concat(prefix, coalesce(json_text, lit("null")), lit("}"))


def digest(*columns: Column | str) -> Column:
    """Return the SHA-256 of the column names and values, for use as a compact surrogate key."""
    return sha2(encode_record(*columns), 256)
