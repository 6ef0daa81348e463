"""Parse papers from raw JSON Lines in a ``line`` column. All functions tolerate malformed lines."""

import re
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    lower,
    map_entries,
    map_filter,
    map_keys,
    regexp_extract_all,
    schema_of_variant_agg,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import DataType, StructType

from passagemill.defaults import MIN_SENTENCES
from passagemill.functions.binding import let, materialize_column
from passagemill.functions.json_values import (
    as_json_string,
    matches_type,
    is_string,
    is_string_or_empty,
    json_type,
    object_members,
    with_parsed_json,
)
from passagemill.functions.text import drop_short_sentences, has_text, split_sentences
from passagemill.operators.corpus import count_chunks
from passagemill.plans.scratch import materialize
from passagemill.schemas import PAPER_FIELDS

_TEXT_FIELDS = tuple(field for field in PAPER_FIELDS if field != "id")
# Codes matching this pattern appear in JSON either literally or with escapes starting with '\u00'.
_PLAIN_CATEGORY = re.compile(r"[a-z]+[.-][A-Za-z.-]+")
_NUMBER = r"-?[0-9][0-9.eE+-]*"
# Replacements for variant types that Parquet tables name differently or do not support.
_TABLE_TYPES = {
    "OBJECT<>": "MAP<STRING, STRING>",
    "OBJECT<": "STRUCT<",
    "VOID": "STRING",
}


def prefilter_lines_by_category(lines: DataFrame, category: str) -> DataFrame:
    """Drop lines whose raw text cannot contain the category, to avoid parsing them."""
    if not _PLAIN_CATEGORY.fullmatch(category):
        return lines
    return lines.where(col("line").contains(category) | col("line").contains("\\u00"))


def parse_dump_records(lines: DataFrame) -> DataFrame:
    """Keep the lines that are JSON objects and add the paper fields as strings and ``other_keys``.

    Non-string fields are serialized as compact JSON. ``other_keys`` is the sorted list of the
    remaining keys with a non-null value.
    """
    non_null = map_filter("_members", lambda _, value: ~is_variant_null(value))
    other_keys = sort_array(array_except(map_keys(non_null), lit(list(PAPER_FIELDS))))
    fields = {field: _field_as_text(field) for field in PAPER_FIELDS}
    return (
        _parse_json_objects(lines)
        .withColumns({**fields, "other_keys": other_keys})
        .drop("_members")
    )


def filter_well_typed_papers(lines: DataFrame) -> DataFrame:
    """Keep the lines whose field types are valid for chunking and add the paper fields.

    In a text field, null, 0, false, [] and {} are treated as missing, and any other non-string
    value drops the paper. The id may have any type and is converted to a string.
    """
    fields = {field: as_json_string(_get_json_field(field)) for field in _TEXT_FIELDS}
    papers = _parse_json_objects(lines).where(_is_well_typed())
    return papers.withColumns({"id": _field_as_text("id"), **fields}).drop("_members")


def with_record(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add the parsed ``record``, or null unless the line is one JSON object matching the schema."""
    value = col("_value")
    matches_schema = ~is_variant_null(value) & matches_type(value, schema)
    record = when(matches_schema, value.try_cast(schema.toNullable()))
    return (
        with_parsed_json(lines, "line", "_value")
        .withColumn("record", materialize_column(record))
        .drop("_value")
    )


def infer_schema(lines: DataFrame) -> StructType:
    """Infer a schema from the most common type of each top-level key, with fields sorted by name.

    This prevents a few bad records from widening a column to string. For keys that differ only in
    case, the most common spelling is used.
    """
    values = _parse_json_objects(lines).select(explode("_members"))
    type_counts = values.groupBy("key", json_type("value")).agg(
        count_if(~is_variant_null("value")).alias("n"),
        schema_of_variant_agg("value").alias("type"),
    )
    most_common = type_counts.groupBy(lower("key")).agg(
        F.max(struct("n", "key", "type")).alias("usual")
    )
    schema = StructType()
    for key, ddl in sorted(most_common.select("usual.key", "usual.type").collect()):
        ddl = re.sub(
            r"OBJECT<>?|\bVOID\b(?!:)", lambda match: _TABLE_TYPES[match[0]], ddl
        )
        schema.add(key, DataType.fromDDL(ddl))
    return schema


def audit_lines(lines: DataFrame) -> DataFrame:
    """Add each line's chunking result: ``outcome``, ``n_sentences`` and ``n_chunks``."""
    reject_reason = (
        when(~has_text("line"), "blank")
        .when(isnull("_value"), "broken")
        .when(isnull("_members"), "not_object")
        .when(~_is_well_typed(), "wrong_type")
    )
    sentences = drop_short_sentences(
        split_sentences(as_json_string(_get_json_field("abstract")))
    )
    chunk_outcome = when(col("n_sentences") < MIN_SENTENCES, "too_short").otherwise(
        "chunked"
    )
    return (
        with_parsed_json(lines, "line", "_value")
        .withColumn("_members", object_members("_value"))
        .withColumn("_fault", reject_reason)
        .withColumn(
            "n_sentences", materialize_column(when(isnull("_fault"), size(sentences)))
        )
        .select(
            *lines.columns,
            coalesce("_fault", chunk_outcome).alias("outcome"),
            "n_sentences",
            count_chunks(col("n_sentences")).alias("n_chunks"),
        )
    )


def profile_keys(lines: DataFrame) -> DataFrame:
    """Return the frequency and first ``line_no`` of each top-level key and JSON type pair."""
    # Each object also emits one null entry, so the same pass counts the objects.
    entries = array_append(map_entries("_members"), lit(None))
    counts = materialize(
        _parse_json_objects(lines)
        .select("line_no", inline(entries))
        .groupBy(col("key").alias("key_name"), json_type("value").alias("json_type"))
        .agg(count("*").alias("n_lines"), F.min("line_no").alias("first_line_no"))
    )
    n_objects = counts.where(isnull("key_name")).agg(F.sum("n_lines")).scalar()
    return counts.where(isnotnull("key_name")).withColumn(
        "share", col("n_lines") / n_objects
    )


def _parse_json_objects(lines: DataFrame) -> DataFrame:
    parsed = with_parsed_json(lines, "line", "_value").withColumn(
        "_members", materialize_column(object_members("_value"))
    )
    return parsed.where(isnotnull("_members")).drop("_value")


def _get_json_field(field: str) -> Column:
    return col("_members")[field]


def _is_well_typed() -> Column:
    return reduce(
        and_, (is_string_or_empty(_get_json_field(field)) for field in _TEXT_FIELDS)
    )


def _field_as_text(field: str) -> Column:
    # Variants sort keys and drop trailing zeros, so reparse the raw line for the rare non-string.
    value = _get_json_field(field)
    compact_json = expr(f"from_json(line, '{field} string').{field}")
    decoded = when(is_string(value), value.cast("string"))
    # from_json puts very large and very small numbers in scientific notation; keep their literals.
    literals = regexp_extract_all("line", lit(rf'"{field}"\s*:\s*({_NUMBER})'), 1)
    matches = F.filter(
        literals, lambda text: text.try_cast("double") == value.try_cast("double")
    )

    def restore_literal(text: Column) -> Column:
        is_reformatted = (json_type(value) == "number") & text.rlike("E|Infinity")
        return coalesce(when(is_reformatted, try_element_at(matches, lit(-1))), text)

    return decoded.when(
        value.isNotNull() & ~is_variant_null(value), let(compact_json, restore_literal)
    )
