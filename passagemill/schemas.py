"""Spark DDL schemas for the records passed between pipeline stages."""

PAPER_FIELDS = ("id", "title", "abstract", "authors", "categories", "update_date")
PAYLOAD_FIELDS = ("id", "title", "authors", "year", "chunk")

PAPER_SCHEMA = ", ".join(f"{field} string" for field in PAPER_FIELDS)
DUMP_RECORD_SCHEMA = (
    f"{PAPER_SCHEMA}, submitter string, comments string, `journal-ref` string, "
    "versions array<struct<version string, size_kb bigint>>"
)
CHUNK_SCHEMA = ", ".join(f"{field} string" for field in PAYLOAD_FIELDS)
NUMBERED_CHUNK_SCHEMA = (
    "id string, title string, authors string, year string, chunk_idx int, chunk string"
)
EMBEDDED_CHUNK_SCHEMA = f"{CHUNK_SCHEMA}, embedding array<float>"

POINT_SCHEMA = f"point_id string, vector array<float>, payload struct<{CHUNK_SCHEMA}>"
POINT_WRITE_SCHEMA = f"write_id bigint, {POINT_SCHEMA}, sent_at timestamp"

_ARM_RESULT_TYPE = "struct<answer string, evaluation string>"
RESULT_SCHEMA = f"question_id bigint, question string, no_context {_ARM_RESULT_TYPE}, with_context {_ARM_RESULT_TYPE}"

_QUESTION_SCHEMA = "question string, query_vector array<float>"

# Schemas of the queries' input tables, keyed by table name.
TABLE_SCHEMAS = {
    "dump_lines": "line_no bigint, line string",
    "papers": PAPER_SCHEMA,
    "chunks": CHUNK_SCHEMA,
    "embedded_chunks": f"line_no bigint, {EMBEDDED_CHUNK_SCHEMA}",
    "points": POINT_SCHEMA,
    "point_writes": POINT_WRITE_SCHEMA,
    "index_cells": "cell_id bigint, centre array<float>",
    "index_entries": "point_id string, vector array<float>, cell_id bigint",
    "questions": f"question_id bigint, {_QUESTION_SCHEMA}",
    "question_log": f"ask_id bigint, asked_at timestamp, {_QUESTION_SCHEMA}",
    "search_hits": "ask_id bigint, shard int, point_id string, score double",
    "judged_answers": (
        "answer_id bigint, ask_id bigint, arm string, answer_model string, "
        "answer string, evaluation string, judged_at timestamp"
    ),
    "report_files": "report_id bigint, saved_at timestamp, body string",
    "documents": "doc_id bigint, text string",
    "benchmark": "item_id bigint, text string",
}
