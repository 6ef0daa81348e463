"""Small tables of edge-case rows, skewed so that one hot key holds about a third of the rows.

All papers, questions, answers and evaluations here are synthetic, including the malformed ones.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from passagemill.defaults import ARMS, DIMENSION, METRICS
from passagemill.schemas import PAPER_FIELDS, PAYLOAD_FIELDS

TEXT = pa.string()
LONG = pa.int64()
TIME = pa.timestamp("us", "UTC")
VECTOR_TYPE = pa.list_(pa.float32())
CHUNK_COLUMNS = dict.fromkeys(PAYLOAD_FIELDS, TEXT)
POINT_COLUMNS = {
    "point_id": TEXT,
    "vector": VECTOR_TYPE,
    "payload": pa.struct(CHUNK_COLUMNS),
}
SCHEMAS = {
    "dump_lines": {"line_no": LONG, "line": TEXT},
    "papers": dict.fromkeys(PAPER_FIELDS, TEXT),
    "chunks": CHUNK_COLUMNS,
    "embedded_chunks": {"line_no": LONG, **CHUNK_COLUMNS, "embedding": VECTOR_TYPE},
    "points": POINT_COLUMNS,
    "point_writes": {"write_id": LONG, **POINT_COLUMNS, "sent_at": TIME},
    "index_cells": {"cell_id": LONG, "centre": VECTOR_TYPE},
    "questions": {"question_id": LONG, "question": TEXT, "query_vector": VECTOR_TYPE},
    "question_log": {
        "ask_id": LONG,
        "asked_at": TIME,
        "question": TEXT,
        "query_vector": VECTOR_TYPE,
    },
    "search_hits": {
        "ask_id": LONG,
        "shard": pa.int32(),
        "point_id": TEXT,
        "score": pa.float64(),
    },
    "judged_answers": {
        "answer_id": LONG,
        "ask_id": LONG,
        **dict.fromkeys(["arm", "answer_model", "answer", "evaluation"], TEXT),
        "judged_at": TIME,
    },
    "report_files": {"report_id": LONG, "saved_at": TIME, "body": TEXT},
    "documents": {"doc_id": LONG, "text": TEXT},
    "benchmark": {"item_id": LONG, "text": TEXT},
    "index_entries": {"point_id": TEXT, "vector": VECTOR_TYPE, "cell_id": LONG},
}

START_TIME = datetime(2025, 3, 3, 22, tzinfo=UTC)
LINE_SEPARATOR = "\N{LINE SEPARATOR}"
ZERO_WIDTH_SPACE = "\N{ZERO WIDTH SPACE}"
WORDS = "agent Agents model Über 图像 x² 3.14 a_b {context} %s 😀 graph proof loss tree e.g.".split()
WORD_SEPARATORS = [" "] * 12 + [
    "\n  ",
    "\t",
    "\xa0",
    "\x1f",
    "\x85",
    LINE_SEPARATOR,
    ZERO_WIDTH_SPACE,
]
CATEGORIES = ["cs.AI"] * 5 + [
    "cs.LG\xa0cs.AI cs.AI",
    "optics.AI",
    "cs.ai",
    "007 a/b=c %",
    "",
    None,
]
DATES = ["2023-05-17", "2023-05-17", "2021-01-02", "2022/03/04", "-03", "", None]
YEARS = ["2021", "2022", "2024", "2024", "2023\n", "20245", "unknown", "", None]
INVALID_VECTORS = [
    [],
    [1.0] * (DIMENSION - 1),
    [0.0] * DIMENSION,
    [-0.0] * DIMENSION,
    [float("nan")] + [1.0] * (DIMENSION - 1),
    [float("-inf")] + [1.0] * (DIMENSION - 1),
    [None] + [1.0] * (DIMENSION - 1),
    [1.0] * (DIMENSION - 1) + [None],
]
INVALID_LINES = [
    "",
    " \xa0",
    "null",
    "17",
    '"cs.AI"',
    "[]",
    "{}",
    '{"id": 1} x',
    "{'id': 1}",
    '{"id":',
]
WRONG_TYPE_VALUES = [0, 7, True, False, [], ["cs.AI", "x"], {}, {"z": "cs.AI", "a": 1}]
EDGE_CASE_SCORE_LINES = [
    "- Overall: 3/50",
    "- Overall: 10/5",
    "- Clarity: 4.5/5",
    "\xa0 - Accuracy: 0/5",
    "- **Overall**: 4/5",
    "-  Overall: 1/5",
    "- Qualità_2: 9/5",
    "- overall: 2/5",
    "see - Overall: 1/5",
]


class EdgeCaseRowGenerator:
    """Generate edge-case rows. Each public method returns rows for the table of the same name."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._pick = self._random.choice
        self._topics = [self._noise(4) for _ in range(5)]
        self._hot_vector = self._noise(4)
        self._passages = [self._passage() for _ in range(40)]

    def dump_lines(self):
        records = [
            {**self._paper(), self._pick(["Id", "é"]): self._pick([1.5, None])}
            for _ in range(50)
        ]
        for record in records[:30]:
            record[self._pick(PAPER_FIELDS)] = self._pick(WRONG_TYPE_VALUES)
            record.pop(self._pick(PAPER_FIELDS))
        lines = [
            json.dumps(record, ensure_ascii=self._pick([True, False]))
            for record in records
        ]
        return [
            (3 * n, line)
            for n, line in enumerate(lines + lines[-1:] * 25 + INVALID_LINES)
        ]

    def papers(self):
        rows = [tuple(self._paper().values()) for _ in range(70)]
        return rows + rows[:10]

    def chunks(self):
        return [self._mostly_first(self._passages) for _ in range(90)]

    def embedded_chunks(self):
        vectors = [None, [], self._hot_vector, *(self._vector(None) for _ in range(60))]
        rows = [
            (2 * n, *self._mostly_first(self._passages), v)
            for n, v in enumerate(vectors)
        ]
        return rows[::-1]

    def points(self):
        rows = [(f"p{n}", self._vector(), self._payload()) for n in range(110)]
        return rows + [
            (f"bad{n}", vector, None) for n, vector in enumerate(INVALID_VECTORS * 2)
        ]

    def point_writes(self):
        point_ids = [f"p{n}" for n in range(95, 125)] + ["bad2", "bad4"]
        rows = [
            (
                n,
                self._mostly_first(point_ids),
                self._vector(None),
                self._payload(),
                self._moment(3),
            )
            for n in self._random.sample(range(70), 70)
        ]
        zero_vector = [0.0] * DIMENSION
        zero_vector_rows = [
            (70, "p1", zero_vector, None, START_TIME),
            (71, "bad0", zero_vector, None, START_TIME),
        ]
        return rows + rows[:10] + zero_vector_rows

    def index_cells(self):
        outlier_centroids = [self._noise(4) for _ in range(4)]
        centroids = [
            *self._topics,
            self._topics[0],
            *outlier_centroids,
            *INVALID_VECTORS,
        ]
        return [(40 - 7 * n, centroid) for n, centroid in enumerate(centroids)]

    def questions(self):
        random_rows = [(n, self._question(), self._vector(None)) for n in range(1, 30)]
        return [(0, "first", None), *random_rows]

    def question_log(self):
        return [
            (n, self._moment(4), self._question(), self._vector(None))
            for n in range(40)
        ]

    def search_hits(self):
        ask_ids = range(5, 44)
        point_ids = [f"p{n}" for n in range(120)]
        scores = [step / 20 for step in range(-3, 20)]
        return [
            (
                self._mostly_first(ask_ids),
                n % 2,
                self._mostly_first(point_ids),
                self._pick(scores),
            )
            for n in range(700)
        ]

    def judged_answers(self):
        rows = [
            (
                n,
                self._mostly_first(range(2, 46)),
                self._pick([*ARMS * 8, "other"]),
                self._pick(["small", "large"]),
                self._pick(
                    [self._sentence()] * 6
                    + ["", "???", "Error: timeout", "Error bounds"]
                ),
                self._verdict(),
                self._moment(self._pick([4, 60]))
                + timedelta(microseconds=self._pick([0, 0, 1])),
            )
            for n in range(240)
        ]
        return self._random.sample(rows + rows[:20] + rows[-1:] * 100, 360)

    def report_files(self):
        def make_result():
            arms = {
                arm: self._pick([{"evaluation": self._verdict()}] * 9 + [7, {}])
                for arm in ARMS
            }
            record = {
                "question": self._pick(["same", "same", "Same", "", None, 7]),
                **arms,
            }
            return self._pick([record] * 9 + [None, [record], json.dumps(record)])

        bodies = [
            json.dumps([make_result() for _ in range(5)], indent=2) for _ in range(30)
        ]
        bodies += [
            bodies[0],
            bodies[1][:-9],
            bodies[2] + "]",
            "",
            "[]",
            '{"question": "same"}',
        ]
        return [(n, self._moment(4), body) for n, body in enumerate(bodies)]

    def documents(self):
        texts = [self._abstract() for _ in range(20)]
        return [(n, self._mostly_first(texts)) for n in range(40)]

    def benchmark(self):
        return [(n, self._question()) for n in range(15)]

    def index_entries(self):
        point_ids = [*(f"p{n}" for n in range(20, 125)), "bad2"]
        cell_ids = [40, 33, 5, -30, 999, None]
        return [
            (point_id, self._vector(None), self._mostly_first(cell_ids))
            for point_id in point_ids
        ]

    def _mostly_first(self, values):
        return values[0] if self._random.random() < 1 / 3 else self._pick(values)

    def _moment(self, n_intervals):
        return START_TIME + timedelta(minutes=10 * self._random.randrange(n_intervals))

    def _noise(self, amplitude):
        return [
            float(self._random.randint(-amplitude, amplitude)) for _ in range(DIMENSION)
        ]

    def _vector(self, *extra_invalid_vectors):
        near_topic = [
            a + b for a, b in zip(self._pick(self._topics), self._noise(5), strict=True)
        ]
        invalid = self._pick([*INVALID_VECTORS, *extra_invalid_vectors])
        scaled = [4 * value for value in self._hot_vector]
        return self._pick(
            [near_topic] * 7 + [self._hot_vector] * 4 + [scaled, invalid, invalid]
        )

    def _sentence(self):
        words = self._random.choices(WORDS, k=self._pick([1, 4, 6, 9]))
        return "".join(
            self._pick(WORD_SEPARATORS) + word for word in words
        ) + self._pick([*"..!?", '."', ""])

    def _abstract(self):
        text = " ".join(self._sentence() for _ in range(self._pick([1, 4, 7, 12])))
        return self._pick([text] * 10 + ["", None])

    def _question(self):
        edge_cases = ["Why trees?", " why\tTREES? ", "???", " ", None]
        return self._pick([self._sentence()] * 5 + edge_cases)

    def _verdict(self):
        lines = [f"- {metric}: {self._random.randint(1, 5)}/5  " for metric in METRICS]
        lines = lines[: self._pick([5, 5, 5, 4])]
        lines += self._random.sample(EDGE_CASE_SCORE_LINES, self._pick([0, 1, 2]))
        text = self._pick(
            ["\n", "\n", "\r\n", "\x1c", "\x85", LINE_SEPARATOR, "\x1f"]
        ).join(lines)
        return self._pick(
            [text] * 12 + [None, "", "No scores.", "Evaluation error:\ntimeout"]
        )

    def _paper_id(self):
        return self._mostly_first(
            ["0704.0010", *(f"id{n}" for n in range(15)), " id1", "", None]
        )

    def _paper(self):
        names = [
            self._pick([self._sentence(), self._sentence(), "", None]) for _ in range(2)
        ]
        values = (self._paper_id(), names[0], self._abstract(), names[1])
        values += (self._pick(CATEGORIES), self._pick(DATES))
        return dict(zip(PAPER_FIELDS, values, strict=True))

    def _passage(self):
        long_text = "😀 proof " * self._pick([150, 250, 500])
        chunk = self._pick(
            [self._sentence()] * 8 + [long_text, long_text, "", " \x1f", "---", None]
        )
        names = (
            self._pick(["Title", "Other {id}", "Third", "", None]) for _ in range(2)
        )
        return (self._paper_id(), *names, self._pick(YEARS), chunk)

    def _payload(self):
        payload = dict(
            zip(PAYLOAD_FIELDS, self._pick(self._passages[10:]), strict=True)
        )
        return self._pick([payload] * 12 + [None])


def to_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(SCHEMAS[table_name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_edge_case_tables(
    output_dir: Path, seed: int = 0, empty: tuple[str, ...] = ()
) -> str:
    """Write all tables as Parquet and return the directory. Tables in ``empty`` have no rows."""
    generator = EdgeCaseRowGenerator(seed)
    for name in SCHEMAS:
        table = to_arrow_table(name, getattr(generator, name)())
        pq.write_table(
            table[:0] if name in empty else table, output_dir / f"{name}.parquet"
        )
    return str(output_dir)
