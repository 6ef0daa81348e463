"""Tests for writing JSON Lines and overwriting existing output."""

import json

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import raise_error

from passagemill.sources.jsonl import to_json_lines, read_jsonl, write_jsonl
from passagemill.sources.tables import write_table
from tests.comparison import column


def test_floats_round_trip_through_json_exactly(spark, tmp_path):
    bits = np.random.default_rng(0).integers(1 << 32, size=(200, 384), dtype=np.uint32)
    edge_cases = [
        0.0,
        -0.0,
        1e-45,
        3.4028235e38,
        16777216.0,
        1e10,
        np.nan,
        np.inf,
        -np.inf,
        None,
    ]
    vectors = [None, [], edge_cases, *bits.view(np.float32).tolist()]
    embedding = pa.array(vectors, pa.list_(pa.float32()))
    df = spark.createDataFrame(
        pa.table({"number": range(len(vectors)), "embedding": embedding})
    )

    write_jsonl(df, str(tmp_path / "records"))

    saved = read_jsonl(spark, str(tmp_path / "records"), df.schema).orderBy("number")
    assert list(map(repr, column(saved, "embedding"))) == list(
        map(repr, embedding.to_pylist())
    )


def test_json_lines_handle_special_characters_and_null_text(spark):
    texts = ['}, "embedding": [', "line\nbreak}", None]
    records = [{"chunk": text, "embedding": [0.5, -2.0]} for text in texts]
    df = spark.createDataFrame(records, "chunk string, embedding array<float>")
    assert [json.loads(line) for line in column(to_json_lines(df), "line")] == records


def test_overwrite_backs_up_existing_output(spark, tmp_path):
    write_table(spark.range(2), str(tmp_path / "numbers"))
    assert column(write_table(spark.range(5, 6), f"{tmp_path}/numbers/"), "id") == [5]
    [backup_dir] = tmp_path.glob("_numbers.*")
    assert backup_dir.suffix == ".replaced"
    assert sorted(column(spark.read.parquet(str(backup_dir)), "id")) == [0, 1]


def test_failed_overwrite_preserves_existing_output(spark, tmp_path):
    path = str(tmp_path / "numbers")
    write_table(spark.range(2), path)
    with pytest.raises(Exception, match="stopped on purpose"):
        write_table(
            spark.range(2).where(raise_error("stopped on purpose").isNull()), path
        )
    assert sorted(column(spark.read.parquet(path), "id")) == [0, 1]
