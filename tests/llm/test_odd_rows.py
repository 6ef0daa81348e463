"""Tests for every text operator and pipeline stage on synthetic edge cases and empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from passagemill.llm import bpe, queries
from passagemill.llm.decontamination import mark_leaks
from passagemill.llm.license_scan import scan_licenses
from passagemill.llm.line_dedup import dedup_lines
from passagemill.llm.near_dedup import cluster_near_duplicates
from passagemill.llm.quality import score_quality
from passagemill.llm.secret_scan import scan_secrets
from passagemill.llm.substring_dedup import dedup_substrings
from tests.llm.texts import DOCUMENTS_SCHEMA, random_text

TEXT = random_text("text", 80)
ITEM = random_text("item", 12)
LONG_TEXT = (
    f"{random_text('long', 250_000)}\n{TEXT}\n{ITEM} MIT License token=made-up-value"
)
EDGE_CASE_ROWS = {
    "first": (1, TEXT),
    "same_row": (1, TEXT),
    "copy": (2, TEXT),
    "lesser_text_of_id": (2, f"\n{TEXT}"),
    "no_id": (None, TEXT),
    "null": (3, None),
    "empty": (4, ""),
    "blank": (5, " \n"),
    "nothing": (None, None),
    "long": (6, LONG_TEXT),
}
# Names of the operators' intermediate columns, followed by two of their output columns.
CONFLICTING_COLUMNS = "id key group tile count line digest start weight first label block score kept".split()

OPERATORS = {
    "substrings": lambda spark, docs, tables_dir: dedup_substrings(docs),
    "classes": lambda spark, docs, tables_dir: cluster_near_duplicates(docs),
    "lines": lambda spark, docs, tables_dir: dedup_lines(docs),
    "secrets": lambda spark, docs, tables_dir: scan_secrets(docs),
    "licenses": lambda spark, docs, tables_dir: scan_licenses(docs),
    "quality": lambda spark, docs, tables_dir: score_quality(
        docs, queries.train_quality_model(docs, tables_dir)
    ),
    "leaks": lambda spark, docs, tables_dir: mark_leaks(
        docs, queries.read_table(spark, tables_dir, "benchmark")
    ),
    "tokens": lambda spark, docs, tables_dir: bpe.decode(
        bpe.encode(docs, queries.read_vocabulary()), queries.read_vocabulary()
    ),
    **dict(corpus_pipeline.STAGES),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return a lookup of output rows by operator. All run concurrently to avoid idle cores."""
    tables_dir = tmp_path_factory.mktemp("tables")
    tables = {
        "labels": (
            [(1, 1), (3, 0), (6, 1), (None, None)],
            "doc_id bigint, quality int",
        ),
        "benchmark": ([(None, ITEM), (1, None)], "item_id bigint, text string"),
        "documents": (
            [(case, *row) for case, row in EDGE_CASE_ROWS.items()],
            f"case string, {DOCUMENTS_SCHEMA}",
        ),
    }
    for name, table in tables.items():
        spark.createDataFrame(*table).coalesce(1).write.parquet(
            f"{tables_dir}/{name}.parquet"
        )
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    docs = docs.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})

    def run_operator(name, df):
        return OPERATORS[name](spark, df, str(tables_dir)).toArrow().to_pylist()

    with ThreadPoolExecutor(6) as pool:
        futures = {
            (name, empty): pool.submit(
                run_operator, name, docs.where("doc_id < 0") if empty else docs
            )
            for empty in (False, True)
            for name in OPERATORS
        }
    return lambda name, empty=False: futures[name, empty].result()


def values(rows, column):
    by_case = {row["case"]: row[column] for row in rows}
    assert len(by_case) == len(rows)
    return by_case


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_extra_columns_and_handles_empty_input(results, name):
    assert {
        row[column] for row in results(name) for column in CONFLICTING_COLUMNS[:-2]
    } == {"mine"}
    assert results(name, empty=True) == []


@pytest.mark.parametrize("name", ["substrings", "lines", "line_dedup"])
def test_duplicate_text_is_removed_from_later_documents_only(results, name):
    expected = {case: text for case, (_, text) in EDGE_CASE_ROWS.items()}
    expected.update(copy="", long=LONG_TEXT.replace(f"{TEXT}\n", ""))
    if name == "line_dedup":
        del expected["copy"]
    assert values(results(name), "text") == expected


def test_only_a_copy_with_a_different_id_is_a_near_duplicate(results):
    component_ids = values(results("classes"), "component_id")
    assert [component_ids[case] for case in EDGE_CASE_ROWS] == [
        1,
        1,
        1,
        None,
        None,
        3,
        4,
        5,
        None,
        6,
    ]
    assert values(results("classes"), "kept") == {
        case: case != "copy" for case in EDGE_CASE_ROWS
    }
    dropped = EDGE_CASE_ROWS.keys() - values(results("near_dedup"), "text").keys()
    assert dropped in ({"copy", "first"}, {"copy", "same_row"})


@pytest.mark.parametrize(
    ("name", "column"),
    [("secrets", "secrets"), ("licenses", "notices"), ("leaks", "leaks")],
)
def test_scans_match_at_end_of_long_text_without_false_positives(results, name, column):
    spans_by_case = values(results(name), column)
    [span] = spans_by_case.pop("long")
    assert LONG_TEXT[span["start"] : span["end"]] in (
        ITEM,
        "MIT License",
        "token=made-up-value",
    )
    assert list(spans_by_case.values()) == [[]] * (len(EDGE_CASE_ROWS) - 1)


def test_only_the_contaminated_row_is_dropped(results):
    assert EDGE_CASE_ROWS.keys() - values(
        results("decontamination"), "text"
    ).keys() == {"long"}


def test_scoring_and_tokenization_treat_null_as_empty(results):
    scores = values(results("quality"), "score")
    assert scores["null"] == scores["empty"] and all(
        0 <= score <= 1 for score in scores.values()
    )
    decoded = values(results("tokens"), "decoded")
    assert decoded == {
        case: (text or "").encode() for case, (_, text) in EDGE_CASE_ROWS.items()
    }
