"""Tests for raw dump parsing and file-based ingestion stages. Malformed lines are synthetic."""

import json

import pytest
from pyspark.errors import AnalysisException

from passagemill import schemas
from passagemill.jobs import ingest
from passagemill.operators.corpus import filter_category
from passagemill.operators.dump import (
    audit_lines,
    parse_dump_records,
    profile_keys,
    filter_well_typed_papers,
)
from passagemill.sources.jsonl import read_chunks, read_corpus, read_lines
from passagemill.sources.tables import read_table
from tests.comparison import column, collect_sorted_rows

ABSTRACT = "The first sentence is long. The second sentence is long!"


def make_paper_json(**fields):
    return json.dumps(
        {"id": "1", "categories": "cs.AI", "abstract": ABSTRACT, **fields}
    )


def make_lines_df(spark, *lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string")


@pytest.fixture
def dump(tmp_path):
    path = tmp_path / "dump.jsonl"
    path.write_text(
        "\n".join(
            [
                make_paper_json(extra={"a": [1.50]}),
                "",
                "{oops",
                make_paper_json(categories="math"),
            ]
        )
    )
    return str(path)


def test_audit_requires_exactly_one_json_value_per_line(spark):
    expected_outcomes = {
        " \x1f": "blank",
        make_paper_json() + " x": "broken",
        make_paper_json() + make_paper_json(): "broken",
        make_paper_json() + "," + make_paper_json(): "broken",
        make_paper_json() + ",0]": "broken",
        "{'id': 1}": "broken",
        '{"id": NaN}': "broken",
        '{"id": "raw\ttab"}': "broken",
        "null": "not_object",
        f"[{make_paper_json()}]": "not_object",
        json.dumps(make_paper_json()): "not_object",
        make_paper_json(authors=["A", "B"]): "wrong_type",
        make_paper_json(update_date=0.5): "wrong_type",
        "{}": "too_short",
        f"\t{make_paper_json(title='7', authors='[1]')} ": "chunked",
    }
    assert column(
        audit_lines(make_lines_df(spark, *expected_outcomes)), "outcome"
    ) == list(expected_outcomes.values())


def test_duplicate_json_key_uses_last_value(spark):
    line = '{"id": "a", "title": [1], "x": 1, "y": {"k": 1, "k": 2}, "id": 7, "title": "T", "x": null}'
    lines_df = make_lines_df(spark, line)
    assert collect_sorted_rows(
        filter_well_typed_papers(lines_df).select("id", "title")
    ) == [("7", "T")]
    assert column(parse_dump_records(lines_df), "other_keys") == [["y"]]
    types_by_key = dict(
        collect_sorted_rows(profile_keys(lines_df).select("key_name", "json_type"))
    )
    assert types_by_key == {
        "id": "number",
        "title": "string",
        "x": "null",
        "y": "object",
    }


def test_falsy_values_become_null_but_string_equivalents_are_preserved(spark):
    lines_df = make_lines_df(
        spark,
        make_paper_json(title=0.0, authors=[]),
        make_paper_json(title="0", authors="[]"),
    )
    papers_df = filter_well_typed_papers(lines_df).select("line_no", "title", "authors")
    assert collect_sorted_rows(papers_df) == [(0, None, None), (1, "0", "[]")]


def test_non_string_values_serialize_as_compact_json_preserving_key_order(spark):
    lines_df = make_lines_df(
        spark,
        make_paper_json(id=2.0, title={"z": ["é", None], "a": True}, authors=None),
    )
    records_df = parse_dump_records(lines_df).select("id", "title", "authors")
    assert collect_sorted_rows(records_df) == [
        ("2.0", '{"z":["é",null],"a":true}', None)
    ]


def test_numeric_ids_preserve_source_formatting(spark):
    numeric_ids = [
        "12345678.5",
        "0.00012",
        "1e400",
        "-2.5E-9",
        "704.001",
        "12345678901234567890",
    ]
    lines_df = make_lines_df(
        spark, *(f'{{"x": {{"id": 1e30}}, "id" : {number}}}' for number in numeric_ids)
    )
    assert (
        column(parse_dump_records(lines_df), "id")
        == column(filter_well_typed_papers(lines_df), "id")
        == numeric_ids
    )


def test_convert_dump_quarantines_invalid_lines_without_type_coercion(spark, tmp_path):
    def make_line_with_size(size_kb):
        return f'{{"versions": [{{"size_kb": {size_kb}}}]}}'

    valid_lines = [
        '{"id": 1, "id": "a", "ID": 2, "versions": [null, {"x": 1}]}',
        make_line_with_size(-(2**63)),
        "{}",
    ]
    invalid_lines = [
        "",
        " ",
        "null",
        "[]",
        "{} x",
        make_paper_json(id=7),
        make_paper_json(title=False),
        make_paper_json(versions={}),
    ]
    invalid_lines += [
        make_paper_json(versions=[1]),
        *map(make_line_with_size, ["1.0", "1e2", 2**63, '"1"']),
    ]
    (tmp_path / "dump").write_text("\n".join(valid_lines + invalid_lines))
    source = str(tmp_path / "dump")
    output = str(tmp_path / "table")

    counts = ingest.convert_dump(
        spark, source, output, schema=schemas.DUMP_RECORD_SCHEMA
    )

    assert counts == {"papers": 3, "set_aside": len(invalid_lines)}
    assert column(read_lines(spark, f"{output}.set_aside"), "line") == invalid_lines
    saved_rows = spark.read.parquet(output).select("id", "versions").collect()
    assert saved_rows == [
        ("a", [None, (None, None)]),
        (None, [(None, -(2**63))]),
        (None, None),
    ]


def test_schema_inference_uses_most_common_value_type(spark, tmp_path):
    lines = [make_paper_json(tags=[{"a b": 1}], none=None, bare={})] * 2 + [
        make_paper_json(tags="x", Id=1)
    ]
    (tmp_path / "dump").write_text("\n".join(lines))
    counts = ingest.convert_dump(spark, str(tmp_path / "dump"), str(tmp_path / "table"))
    assert counts == {"papers": 2, "set_aside": 1}
    assert (
        column(spark.read.parquet(str(tmp_path / "table")), "tags")
        == [[{"a b": 1}]] * 2
    )


def test_filter_dump_with_schema_keeps_valid_records_intact(spark, tmp_path):
    lines = [
        make_paper_json(extra=1),
        make_paper_json(id=2),
        make_paper_json(id=3, categories="math"),
    ]
    (tmp_path / "dump").write_text("\n".join(lines))
    source = str(tmp_path / "dump")
    output = str(tmp_path / "filtered")
    counts = ingest.filter_dump(spark, source, output, schema="id string")
    assert counts == {"papers": 1, "set_aside": 1}
    assert column(read_lines(spark, output), "line") == lines[:1]
    assert column(read_lines(spark, f"{output}.set_aside"), "line") == lines[1:2]


def test_filter_dump_writes_records_unchanged_and_overwrites_previous_output(
    spark, dump, tmp_path
):
    output = str(tmp_path / "filtered")
    ingest.filter_dump(spark, dump, output, "math")
    assert ingest.filter_dump(spark, dump, output) == {"papers": 1}
    assert column(read_lines(spark, output), "line") == [
        make_paper_json(extra={"a": [1.50]})
    ]


@pytest.mark.parametrize("category", ["cs.AI", "a/b"])
def test_filter_dump_matches_json_escaped_category(spark, tmp_path, category):
    lines = [
        r'{"categories": "cs\u002eAI a\/b"}',
        '{"title": "cs.AI a/b", "categories": "math"}',
    ]
    (tmp_path / "dump").write_text("\n".join(lines))
    ingest.filter_dump(
        spark, str(tmp_path / "dump"), str(tmp_path / "filtered"), category
    )
    assert column(read_lines(spark, str(tmp_path / "filtered")), "line") == lines[:1]


def test_read_corpus_supports_inferred_and_explicit_schemas(spark, dump):
    inferred_df = read_corpus(spark, dump)
    assert inferred_df.columns == ["abstract", "categories", "extra", "id"]
    assert collect_sorted_rows(inferred_df.select("categories", "extra.a")) == [
        ("cs.AI", [1.5]),
        ("math", None),
    ]
    assert (
        collect_sorted_rows(read_corpus(spark, dump, "id string, categories int"))
        == [("1", None)] * 2
    )


def test_filter_dump_refuses_to_overwrite_input_or_unrelated_files(
    spark, dump, tmp_path
):
    unrelated_file = tmp_path / "precious" / "notes.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep me")
    for output in (unrelated_file.parent, unrelated_file):
        with pytest.raises(FileExistsError):
            ingest.filter_dump(spark, dump, str(output))
    with pytest.raises(ValueError, match="must not contain the input"):
        ingest.filter_dump(spark, dump, str(tmp_path))
    assert unrelated_file.read_text() == "keep me"


def test_chunk_dump_fails_without_modifying_existing_output(spark, dump, tmp_path):
    output = tmp_path / "chunks"
    assert ingest.chunk_dump(spark, dump, str(output)) == {"chunks": 2}
    original_files = sorted(output.iterdir())
    with pytest.raises(AnalysisException, match="already exists"):
        ingest.chunk_dump(spark, dump, str(output))
    assert sorted(output.iterdir()) == original_files


def test_audit_dump_writes_dropped_lines_unchanged(spark, tmp_path):
    ingest.audit_dump(
        make_lines_df(spark, " {oops ", make_paper_json(), "{}"), str(tmp_path)
    )
    dropped_df = spark.read.parquet(str(tmp_path))
    assert collect_sorted_rows(dropped_df) == [
        (0, " {oops ", "broken"),
        (2, "{}", "too_short"),
    ]


def test_category_partitions_can_be_read_individually(spark, odd_dir, tmp_path):
    papers_df = read_table(spark, odd_dir, "papers")
    ingest.split_by_category(papers_df.replace("cs.ai", "gone.XX"), str(tmp_path))
    ingest.split_by_category(papers_df, str(tmp_path))
    assert (tmp_path / "corpus=cs.AI").is_dir()
    for category in ("cs.AI", "007", "a/b=c", "gone.XX"):
        category_df = ingest.read_category(spark, str(tmp_path), category)
        assert collect_sorted_rows(category_df) == collect_sorted_rows(
            filter_category(papers_df, category)
        )


def test_write_pending_chunks_writes_one_row_per_unembedded_duplicate(spark, tmp_path):
    payload_exprs = [f"'x' as {field}" for field in schemas.PAYLOAD_FIELDS]
    chunks_df = spark.range(20_005).selectExpr(*payload_exprs)
    embedded_df = spark.range(2).selectExpr(
        *payload_exprs, "array(1f, 2f) as embedding"
    )
    ingest.write_pending_chunks(chunks_df, embedded_df, str(tmp_path), dim=2)
    assert read_chunks(spark, str(tmp_path)).count() == 20_003
