"""In-process tests for the CLI commands."""

import json
import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from passagemill.cli import main
from passagemill.defaults import METRICS
from passagemill.jobs import configured
from passagemill.queries.catalog import all_queries
from tests.odd_tables import START_TIME, to_arrow_table

QUESTION = "Why do deep trees overfit?"
# Synthetic paper abstracts.
ABSTRACTS = [
    "Decision trees split the data greedily. Deep trees overfit unless they are pruned.",
    "An agent acts in its environment. Rewards tell the agent what to repeat.",
]


@pytest.fixture
def run(spark, capsys, configure, tmp_path):
    """Return a CLI runner that resolves '@name' under ``tmp_path`` and parses the JSON output."""
    configure({configured.ENCODER: "hashing"})
    papers = [
        {"id": n, "categories": "cs.AI", "abstract": text}
        for n, text in enumerate(ABSTRACTS)
    ]
    (tmp_path / "dump").write_text(
        "\n".join([*map(json.dumps, papers), '{"categories": "math"}'])
    )

    def run_command(command, *extra_args):
        main(
            [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
            + list(extra_args)
        )
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def test_pipeline_stages_run_individually_from_dump_to_report(run):
    assert run("filter @dump @filtered") == [{"papers": 2}]
    assert run("convert @dump @table --only math") == [{"papers": 1, "set_aside": 0}]
    assert run("chunk @filtered @chunks") == [{"chunks": 2}]
    [counts] = run("embed @chunks @embedded")
    assert counts == {"chunks": 2, "batches": 1, "embeddings": 2, "failed": 0}
    assert run("load @embedded @papers") == run("load @embedded @papers")
    assert run("compact @papers") == [{"removed": 2}]
    assert len(run("unused @papers")[0]["folders"]) == 2
    assert run("export @papers @backup") == [{"written": 2, "left_out": 0}]
    assert run("reload @backup @papers") == [{"action": "present", "count": 2}]
    assert run("describe @papers")[0]["n_points"] == 2
    assert run("ask @papers", QUESTION)[0]["with_context"]["answer"] == ABSTRACTS[0]
    [counts] = run("evaluate @papers @report --question Agents? --question", QUESTION)
    assert counts == {"results": 2}
    means = {
        row["metric"]: row["mean_with_context"] for row in run("scores @report @scores")
    }
    assert means.keys() == set(METRICS)
    assert {row["outcome"] for row in run("compare @report @report @changes")} == {
        "same"
    }
    assert run("summarize --folders @report @summary") == [{"scores": 2 * len(METRICS)}]
    assert run("regressions --folders @report @drops") == [{"drops": 0}]


def test_score_hits_computes_retrieval_metrics(run, tmp_path):
    hits = {"question_id": [1, 1, 3], "point_id": ["x", "a", "a"], "rank": [1, 2, 1]}
    pq.write_table(pa.table(hits), tmp_path / "hits")
    pq.write_table(
        pa.table({"question_id": [1, 2], "point_id": ["a", "a"]}), tmp_path / "relevant"
    )
    expected = {
        "questions": 2,
        "recall": 0.5,
        "reciprocal_rank": 0.25,
        "ndcg": 0.5 / math.log2(3),
    }
    assert run("score-hits @hits @relevant @scores") == [pytest.approx(expected)]


def test_search_with_trained_index_and_fitted_encoder(run):
    assert run("index @dump @papers")[0]["points"] == 2
    run("chunk @dump @chunks")
    run("fit-encoder @chunks @encoder")
    assert run("reembed @papers @moved --encoder fitted:@encoder") == [
        {"points": 2, "failed": 0}
    ]
    assert run("train-index @moved @index") == [{"indexed": 2, "left_out": 0}]
    assert run("sync-index @moved @index") == [{"kept": 2}]
    hits = run(
        "search --encoder fitted:@encoder --index @index --recall 0.9 -k 1 @moved",
        QUESTION,
    )
    assert [hit["chunk"] for hit in hits] == ABSTRACTS[:1]


def test_restored_collection_infers_dimension_and_accepts_upserts(run, tmp_path):
    writes = [(1, "b", [0.0, 1.0], None, START_TIME), (2, "c", [1.0], None, START_TIME)]
    pq.write_table(to_arrow_table("point_writes", writes), tmp_path / "writes")
    pq.write_table(
        to_arrow_table("points", [("a", [1.0, 2.0], None)]), tmp_path / "points"
    )
    assert run("restore @points @papers") == [{"points": 1}]
    assert run("describe @papers")[0]["dim"] == 2
    assert run("upsert @writes @papers") == [{"applied": 1, "rejected": 1}]


def test_evaluate_corpus_runs_end_to_end(run):
    means = run("evaluate-corpus @dump @run --question", QUESTION)
    assert {row["metric"]: row["lift"] for row in means}["Overall"] == 4


def test_named_query_saves_result(run, data_dir):
    assert run(f"query stage_counts {data_dir}/sf0.001 @counts") == [{"rows": 6}]


def test_stream_resumes_from_previous_run(run, tmp_path):
    (tmp_path / "dump_lines.parquet").mkdir()
    for line_no, line in enumerate((tmp_path / "dump").read_text().splitlines()[:2], 1):
        batch_path = tmp_path / "dump_lines.parquet" / f"{line_no}.parquet"
        pq.write_table(to_arrow_table("dump_lines", [(line_no, line)]), batch_path)
        assert run("stream stream_chunk_dump @ @run") == [{"rows": line_no}]


def test_list_prints_description_for_every_query(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_queries().keys() and all(descriptions.values())


def test_documentation_lists_every_query():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in all_queries() if f"| `{name}` |" not in query_docs] == []
