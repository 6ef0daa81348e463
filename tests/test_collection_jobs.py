"""Tests for loading, updating, compacting and exporting a collection."""

import json
import uuid
from datetime import UTC, datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from passagemill import schemas
from passagemill.jobs import loading, maintenance
from passagemill.jobs.retriever import Retriever
from passagemill.models.encoders import HashingEncoder
from passagemill.operators.points import vector_dimension
from passagemill.operators.writes import with_action
from passagemill.queries.collection import export_collection
from passagemill.sources.collection import (
    Collection,
    CollectionSettings,
    create_collection,
)
from passagemill.sources.tables import read_table
from tests.comparison import column, collect_sorted_rows
from tests.fakes import CallLog, FailingEncoder

RECORD = {
    "id": "0704.0010",
    "title": "",
    "authors": "A",
    "year": "2007",
    "chunk": "text",
}


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "collection")


def write_records(directory, *embeddings):
    source = directory / f"{uuid.uuid4().hex}.jsonl"
    source.write_text(
        "\n".join(json.dumps({**RECORD, "embedding": vec}) for vec in embeddings)
    )
    return str(source)


def make_points_df(spark, **vectors):
    rows = [
        (key, vector, ("1", "", "", "", f"text {key}"))
        for key, vector in vectors.items()
    ]
    return spark.createDataFrame(rows, schemas.POINT_SCHEMA)


def make_writes_df(spark, *writes):
    rows = [
        (write_id, point_id, vector, None, datetime(2025, 3, day, tzinfo=UTC))
        for write_id, point_id, vector, day in writes
    ]
    return spark.createDataFrame(rows, schemas.POINT_WRITE_SCHEMA)


def test_load_creates_collection_once_then_appends(spark, tmp_path, path):
    source = write_records(tmp_path, [1, 0], [1, 0], [0, 0])
    assert loading.load_collection(spark, source, path) == {"points": 3, "rejected": 0}
    loading.load_collection(spark, source, path)

    collection = Collection.open(spark, path)
    assert collection.settings == CollectionSettings(dim=2, shards=2, metric="cosine")
    assert len({uuid.UUID(key) for key in column(collection.points(), "point_id")}) == 6


@pytest.mark.parametrize(
    ("embedding", "reason"),
    [(None, "missing_field"), ([1], "wrong_dimension"), ([1, None], "not_finite")],
)
def test_strict_load_fails_before_writing(spark, tmp_path, path, embedding, reason):
    with pytest.raises(ValueError, match=reason):
        loading.load_collection(spark, write_records(tmp_path, [1, 0], embedding), path)
    assert not (tmp_path / "collection").exists()


def test_lenient_load_quarantines_invalid_records(spark, tmp_path, path):
    create_collection(spark, path, dim=3)
    source = write_records(tmp_path, [1, 0], [1, 2, 3])
    rejects_path = str(tmp_path / "rejects")
    assert loading.load_collection(spark, source, path, rejects_path) == {
        "points": 1,
        "rejected": 1,
    }
    rejected = spark.read.json(rejects_path).select("embedding", "reason")
    assert collect_sorted_rows(rejected) == [([1, 0], "wrong_dimension")]


def test_rejects_mismatched_vector_dimensions(spark, path):
    mixed_points = make_points_df(spark, a=[1.0, 0.0], b=[1.0, 0.0, 0.0])
    assert vector_dimension(mixed_points.where("point_id = 'a'")) == 2
    with pytest.raises(ValueError, match="differ in dimension"):
        vector_dimension(mixed_points)
    collection = create_collection(spark, path, dim=2)
    with pytest.raises(Exception, match="point b does not have 2 values"):
        collection.add(mixed_points)
    assert collection.size() == 0


def test_reindexing_is_idempotent_and_skips_encoding(spark, odd_dir, tmp_path, path):
    papers = read_table(spark, odd_dir, "papers")
    encoder = FailingEncoder(CallLog(tmp_path / "calls"))
    first = loading.index_corpus(spark, papers, path, encoder)
    points = collect_sorted_rows(Collection.open(spark, path).points())
    n_calls = len(encoder.log)
    assert first["papers"] == papers.count() > first["filtered"] > 0
    assert first["chunks"] > first["embedded"] == first["points"] == len(points)

    second = loading.index_corpus(spark, papers.repartition(3), path, encoder)
    assert second == {**first, "embedded": 0}
    assert collect_sorted_rows(Collection.open(spark, path).points()) == points
    assert len(encoder.log) == n_calls


def test_collection_rejects_mismatched_encoder(spark, odd_dir, path):
    create_collection(spark, path, encoder="first")
    with pytest.raises(ValueError, match="was encoded with first"):
        loading.index_corpus(
            spark, read_table(spark, odd_dir, "papers"), path, HashingEncoder()
        )


def test_text_search_requires_collection_with_named_encoder(spark, tmp_path, path):
    source = write_records(tmp_path, [1, 0])
    encoder = HashingEncoder(2)
    loading.load_collection(spark, source, path)
    loading.load_collection(spark, source, f"{path}-named", encoder=encoder.name)
    Retriever(Collection.open(spark, f"{path}-named"), encoder)
    with pytest.raises(ValueError, match="an unnamed encoder"):
        Retriever(Collection.open(spark, path), encoder)


def test_reembed_resumes_after_failure_and_skips_saved_points(spark, tmp_path, path):
    points = make_points_df(spark, **{f"p{n}": [] for n in range(30)})
    last_batch_point = points.where(pmod(F.hash("point_id"), lit(3)) == 2).first()
    crashing_encoder = FailingEncoder(
        CallLog(tmp_path / "first"), fatal=last_batch_point.payload.chunk
    )
    with pytest.raises(Exception, match="the model went away"):
        loading.reembed_collection(points, path, crashing_encoder, points_per_save=10)
    n_saved = Collection.open(spark, path).size()
    assert 0 < n_saved < 30

    encoder = FailingEncoder(CallLog(tmp_path / "second"))
    collection = loading.reembed_collection(points, path, encoder, points_per_save=10)

    assert sum(len(call["texts"]) for call in encoder.log.calls()) == 30 - n_saved
    columns = ["point_id", "payload"]
    assert collect_sorted_rows(
        collection.points().select(columns)
    ) == collect_sorted_rows(points.select(columns))


def test_failed_points_are_tracked_until_stored(spark, tmp_path, path):
    points = make_points_df(spark, fine=[], poison=[])
    encoder = FailingEncoder(CallLog(tmp_path / "calls"))
    for _ in range(2):
        collection = loading.reembed_collection(points, path, encoder)
        assert column(collection.points(), "point_id") == ["fine"]
        assert column(collection.failed_points(), "point_id") == ["poison"]
    assert (
        loading.reembed_collection(points, path, HashingEncoder(8))
        .failed_points()
        .count()
        == 0
    )


def test_replace_papers_keeps_existing_points_when_encoding_fails(
    spark, tmp_path, path
):
    def make_papers_df(*words):
        abstracts = (f"This sentence is about {word}. " * 2 for word in words)
        rows = [(str(n), "", text, "", "cs.AI", "") for n, text in enumerate(abstracts)]
        return spark.createDataFrame(rows, schemas.PAPER_SCHEMA)

    encoder = FailingEncoder(CallLog(tmp_path / "calls"))
    collection = create_collection(spark, path, encoder.dim, encoder.name)
    maintenance.replace_papers(collection, make_papers_df("old", "old"), encoder)
    maintenance.replace_papers(collection, make_papers_df("poison", "new"), encoder)
    stored = collection.points().selectExpr("payload.id", "right(payload.chunk, 4)")
    assert collect_sorted_rows(stored) == [("0", "old."), ("1", "new.")]
    assert column(collection.failed_points(), "payload.id") == ["0"]


def test_upsert_ignores_replayed_and_stale_writes(spark, path):
    collection = loading.copy_points(
        make_points_df(spark, a=[1.0], b=[1.0]), path, dim=1
    )
    writes = make_writes_df(
        spark, (1, "a", [2.0], 5), (2, "c", [3.0], 5), (3, "b", [], 5)
    )
    assert maintenance.upsert_points(collection, writes) == {
        "applied": 2,
        "rejected": 1,
    }
    before = collection.points()

    assert maintenance.upsert_points(collection, writes)["applied"] == 0
    maintenance.upsert_points(
        collection, make_writes_df(spark, (9, "a", [9.0], 4), (4, "c", [4.0], 5))
    )

    after = with_action(collection.points(), before).select(
        "point_id", "vector", "action"
    )
    assert collect_sorted_rows(after) == [
        ("a", [2], "untouched"),
        ("b", [1], "untouched"),
        ("c", [4], "replaced"),
    ]
    assert column(
        maintenance.get_rejected_writes_table(spark, path).read(), "write_id"
    ) == [3]


def test_reload_is_idempotent(spark, odd_dir, path):
    collection = loading.copy_points(read_table(spark, odd_dir, "points"), path)
    embedded = read_table(spark, odd_dir, "embedded_chunks")
    first = loading.reload_collection(collection, embedded)
    second = loading.reload_collection(collection, embedded)
    assert set(column(first, "action")) == {"added", "present"}
    assert set(column(second, "action")) == {"present"}
    assert set(column(first.union(second), "n_points_after")) == {
        collection.points().count()
    }


def test_in_place_compaction_preserves_remaining_points_and_is_idempotent(
    spark, odd_dir, path
):
    points = read_table(spark, odd_dir, "points")
    collection = loading.copy_points(points, path)
    removed = maintenance.compact_collection(collection.points(), collection)
    remaining = collect_sorted_rows(collection.points().select(points.columns))
    assert repr(remaining) == repr(
        collect_sorted_rows(points.join(removed, "point_id", "anti"))
    )
    assert removed.count() > 0
    assert maintenance.compact_collection(collection.points(), collection).count() == 0


def test_export_returns_counts_and_overwrites_only_with_replace(spark, tmp_path):
    points = make_points_df(spark, a=[0.1], b=[float("nan")])
    output = str(tmp_path / "export")
    assert maintenance.export_collection(points, output) == {
        "written": 1,
        "left_out": 1,
    }
    with pytest.raises(AnalysisException, match="already exists"):
        maintenance.export_collection(points, output)
    assert maintenance.export_collection(points, output, replace=True)["written"] == 1


def test_exported_records_include_null_fields(spark, odd_dir):
    keys = {
        tuple(json.loads(line))
        for line in column(export_collection(spark, odd_dir), "record")
    }
    assert keys == {("point_id", *schemas.PAYLOAD_FIELDS, "embedding")}
