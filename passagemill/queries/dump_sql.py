"""DuckDB reference SQL for the dump queries."""

from passagemill.queries.rules_sql import (
    IN_CATEGORY,
    normalize_whitespace,
    paper_chunks,
    retained_sentences,
)

_FIELDS = ("id", "title", "abstract", "authors", "categories", "update_date")
_PARSED_LINES = (
    "select *, case when json_valid(line) then line end::json as record from dump_lines"
)
_JSON_OBJECTS = f"from ({_PARSED_LINES}) where json_type(record) = 'OBJECT'"
_HAS_WRONG_TYPE = " or ".join(
    f"""coalesce(json_type(record, '{field}') <> 'VARCHAR'
        and (record ->> '{field}') not in ('0', '0.0', 'false', '[]', '{{}}'), false)"""
    for field in _FIELDS[1:]
)
_STRING_COLUMNS = ", ".join(
    f"case json_type(record, '{field}') when 'VARCHAR' then record ->> '{field}' end as {field}"
    for field in _FIELDS[1:]
)

WELL_TYPED_PAPERS = f"""
select line_no, record ->> 'id' as id, {_STRING_COLUMNS} {_JSON_OBJECTS} and not ({_HAS_WRONG_TYPE})"""

FILTERED_DUMP = f"""
from (
    select {", ".join(f"record ->> '{field}' as {field}" for field in _FIELDS)},
        list_sort(list_filter(
            json_keys(record), lambda k: k not in {_FIELDS} and json_type(record, k) <> 'NULL'
        )) as other_keys
    {_JSON_OBJECTS}
)
where {IN_CATEGORY}"""

_TEXT_KEYS = (*_FIELDS, "submitter", "comments", "journal-ref")


def _is_json_type_or_null(json_expr: str, key: str, allowed_types: str) -> str:
    return f"coalesce(json_type({json_expr}, '/{key}'), 'NULL') in ('NULL', {allowed_types})"


TYPED_RECORDS = f"""
select {", ".join(f"record ->> '/{key}' as {key.replace('-', '_')}" for key in _TEXT_KEYS)},
    list_transform(
        listed,
        lambda v: {{version: (v ->> 'version'), size_kb: try_cast(v ->> 'size_kb' as bigint)}}
    ) as versions
from (
    select record,
        if(json_type(record, 'versions') = 'ARRAY', json_extract(record, '$.versions[*]'), null)
            as listed
    {_JSON_OBJECTS}
)
where {" and ".join(_is_json_type_or_null("record", key, "'VARCHAR'") for key in _TEXT_KEYS)}
    and {_is_json_type_or_null("record", "versions", "'ARRAY'")}
    and len(list_filter(coalesce(listed, []), lambda v: not (
        json_type(v) in ('NULL', 'OBJECT') and {_is_json_type_or_null("v", "version", "'VARCHAR'")}
        and {_is_json_type_or_null("v", "size_kb", "'BIGINT', 'UBIGINT'")}
    ))) = 0"""

DUMP_CHUNKS = paper_chunks(WELL_TYPED_PAPERS)

DUMP_KEY_PROFILE = f"""
select key_name,
    case json_type(record, key_name)
        when 'VARCHAR' then 'string' when 'BOOLEAN' then 'boolean' when 'ARRAY' then 'array'
        when 'OBJECT' then 'object' when 'NULL' then 'null' else 'number'
    end as json_type,
    count(*) as n_lines,
    min(line_no) as first_line_no,
    count(*) / (select count(*) {_JSON_OBJECTS}) as share
from (select line_no, record, unnest(json_keys(record)) as key_name {_JSON_OBJECTS})
group by 1, 2"""

DUMP_LINE_OUTCOMES = f"""
with checked as (
    select line_no, {_STRING_COLUMNS},
        case
            when {normalize_whitespace("line")} = '' then 'blank'
            when record is null then 'broken'
            when json_type(record) <> 'OBJECT' then 'not_object'
            when {_HAS_WRONG_TYPE} then 'wrong_type'
        end as fault
    from ({_PARSED_LINES})
), counted as (
    select *, case when fault is null then len({retained_sentences("abstract")})::int end as n from checked
)
select line_no, coalesce(fault, if(n < 2, 'too_short', 'chunked')) as outcome,
    n as n_sentences, if(n >= 2, (n + 1) // 2, 0) as n_chunks
from counted"""
