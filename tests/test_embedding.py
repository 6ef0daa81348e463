"""Tests for encoders and the embedding job. The malformed records are synthetic."""

import hashlib
import json
import re
import shutil
import sys
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer, models, pre_tokenizers

from passagemill import schemas
from passagemill.jobs import configured
from passagemill.jobs.ingest import embed_chunk_files
from passagemill.jobs.loading import load_collection
from passagemill.jobs.retriever import Retriever
from passagemill.models.encoders import (
    HashingEncoder,
    OnnxEncoder,
    SentenceTransformerEncoder,
)
from passagemill.operators.embedding import _encode_or_skip, embed_chunks
from passagemill.queries.embedding import embed_chunks_neural
from passagemill.sources.collection import Collection
from passagemill.sources.jsonl import read_chunks, read_embedded
from tests.comparison import column, collect_sorted_rows
from tests.fakes import CallLog, FailingEncoder

VOCABULARY = {"[UNK]": 0, "graph": 1, "proof": 2, "tree": 3}


def write_chunks(directory, *lines):
    path = directory / "chunks.jsonl"
    path.write_text("\n".join(lines))
    return str(path)


def encode_protobuf(*fields):
    """Encode a protobuf message. Supports only small integers and short byte strings."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += bytes([field_number << 3, value])
        else:
            encoded += (
                bytes([field_number << 3 | 2, len(value) & 127 | 128, len(value) >> 7])
                + value
            )
    return encoded


@pytest.fixture
def onnx_folder(tmp_path):
    """Write a minimal ONNX model that one-hot encodes four tokens and return its directory."""

    def encode_value_info(name, element_type):
        return encode_protobuf(
            (1, name), (2, encode_protobuf((1, encode_protobuf((1, element_type)))))
        )

    table = encode_protobuf(
        (1, 4), (1, 4), (2, 1), (8, b"table"), (9, np.eye(4, dtype="<f4").tobytes())
    )
    gather = encode_protobuf(
        (1, b"table"), (1, b"input_ids"), (2, b"vectors"), (4, b"Gather")
    )
    io_fields = (
        (11, encode_value_info(b"input_ids", 7)),
        (12, encode_value_info(b"vectors", 1)),
    )
    graph = encode_protobuf((1, gather), (2, b"lookup"), (5, table), *io_fields)
    model_dir = tmp_path / "one-hot"
    model_dir.mkdir()
    (model_dir / "model.onnx").write_bytes(
        encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))
    )
    tokenizer = Tokenizer(models.WordLevel(VOCABULARY, "[UNK]"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(model_dir / "tokenizer.json"))
    return str(model_dir)


def test_hashing_encoder_counts_lowercased_words_per_bucket():
    expected = np.zeros(384)
    for word in ["über", "a", "b", "über", "x²"]:
        expected[int(hashlib.md5(word.encode()).hexdigest()[:8], 16) % 384] += 1
    vectors = HashingEncoder().encode([" Über a_b,\x1füber (x²)", "???"])
    assert np.array_equal(vectors, [expected, np.zeros(384)])


def test_skips_failing_text_and_keeps_rest_of_batch(spark, tmp_path):
    texts = [f"text {n}" for n in range(130)]
    lines = [json.dumps({"chunk": text.replace("text 70", "poison")}) for text in texts]
    log = CallLog(tmp_path / "calls")
    output = str(tmp_path / "embedded")
    source = write_chunks(tmp_path, *lines, "", "  ")

    counts = embed_chunk_files(spark, source, output, FailingEncoder(log))

    assert counts == {"chunks": 130, "batches": 3, "embeddings": 129, "failed": 1}
    assert column(read_chunks(spark, f"{output}.failed"), "chunk") == ["poison"]
    assert set(texts) - set(column(read_embedded(spark, output), "chunk")) == {
        "text 70"
    }
    assert max(len(call["texts"]) for call in log.calls()) == 64


@pytest.mark.parametrize(
    "fault", [lambda _: 1 / 0, lambda texts: np.full((len(texts), 2), np.inf)]
)
def test_encoder_failure_preserves_existing_output(spark, tmp_path, fault):
    source = write_chunks(tmp_path, '{"chunk": "fine"}')
    output = str(tmp_path / "embedded")
    embed_chunk_files(spark, source, output, HashingEncoder())
    with pytest.raises(PythonException, match="fails on every text"):
        embed_chunk_files(
            spark, source, output, SimpleNamespace(name="x", dim=2, encode=fault)
        )
    assert column(read_embedded(spark, output), "chunk") == ["fine"]


def test_non_finite_vector_is_logged_and_treated_as_failure(caplog):
    encoder = SimpleNamespace(name="x", dim=2, encode=lambda _: [[1, 2], [1, np.inf]])
    assert np.isnan(_encode_or_skip(encoder, ["good", "bad"])).tolist() == [
        [0, 0],
        [1, 1],
    ]
    assert "'bad'" in caplog.text and "'good'" not in caplog.text


def test_encoder_name_propagates_from_embeddings_to_collection(spark, tmp_path):
    source = write_chunks(tmp_path, '{"chunk": "fine"}')
    path = str(tmp_path / "collection")
    encoder = HashingEncoder()
    other_encoder = HashingEncoder()
    other_encoder.name = "another"
    embed_chunk_files(spark, source, f"{tmp_path}/first", encoder)
    embed_chunk_files(spark, source, f"{tmp_path}/other", other_encoder)
    load_collection(spark, f"{tmp_path}/first", path)
    with pytest.raises(ValueError, match="not another"):
        Retriever(Collection.open(spark, path), other_encoder)
    with pytest.raises(ValueError, match="not another"):
        load_collection(spark, f"{tmp_path}/other/part-*", path)


def test_duplicate_texts_are_encoded_once_without_dropping_rows(spark, tmp_path):
    lines = [
        json.dumps({"chunk": text}) for text in ["notice", "own words", "notice "] * 50
    ]
    log = CallLog(tmp_path / "calls")
    output = str(tmp_path / "embedded")
    counts = embed_chunk_files(
        spark, write_chunks(tmp_path, *lines), output, FailingEncoder(log)
    )
    assert counts["embeddings"] == 150
    assert [call["texts"] for call in log.calls()] == [["notice", "own words"]]


def test_embedding_fails_on_malformed_json(spark, tmp_path):
    source = write_chunks(tmp_path, '{"chunk": "fine"}', '{"chunk": "cut off')
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        embed_chunk_files(spark, source, str(tmp_path / "embedded"), HashingEncoder())


def test_embedding_fails_on_dimension_mismatch(spark):
    encoder = SimpleNamespace(
        name="short", dim=3, encode=lambda texts: np.ones((len(texts), 2))
    )
    chunks = spark.createDataFrame([("1", "", "", "", "text")], schemas.CHUNK_SCHEMA)
    with pytest.raises(PythonException, match="not dimension 3"):
        embed_chunks(chunks, encoder).collect()


def test_embedding_fails_on_model_load_error(spark, tmp_path):
    chunks = spark.createDataFrame([("1", "", "", "", "text")], schemas.CHUNK_SCHEMA)
    with pytest.raises(PythonException, match="Cannot load"):
        embed_chunks(chunks, OnnxEncoder(str(tmp_path))).collect()


def test_onnx_encoder_pools_full_text_and_ignores_padding(onnx_folder):
    texts = ["tree", "graph graph graph proof proof proof proof", ""]
    vectors = OnnxEncoder(onnx_folder, dim=4, window=2).encode(texts)
    assert np.allclose(vectors, [[0, 0, 0, 1], [0, 0.6, 0.8, 0], [0, 0, 0, 0]])


def test_onnx_encoder_name_depends_on_model_content(onnx_folder, tmp_path):
    copy_dir = shutil.copytree(onnx_folder, tmp_path / "elsewhere" / "one-hot")
    assert OnnxEncoder(str(copy_dir)).name == OnnxEncoder(onnx_folder).name
    (copy_dir / "model.onnx").write_bytes(b"other weights")
    assert OnnxEncoder(str(copy_dir)).name != OnnxEncoder(onnx_folder).name


def test_configured_pretrained_model_encodes_all_texts(
    spark, odd_dir, onnx_folder, configure
):
    configure(
        {configured.ENCODER: f"onnx:{onnx_folder}", configured.ENCODER_DIMENSION: 4}
    )
    encoded = embed_chunks_neural(spark, odd_dir)
    assert collect_sorted_rows(encoded.select("kind", "encoder").distinct()) == [
        ("passage", OnnxEncoder(onnx_folder).name),
        ("question", OnnxEncoder(onnx_folder).name),
    ]
    texts, vectors = zip(
        *collect_sorted_rows(encoded.select("text", "embedding")), strict=True
    )
    assert np.allclose(vectors, OnnxEncoder(onnx_folder, dim=4).encode(texts))


def test_pretrained_encoder_defaults_to_sentence_transformer_if_installed(
    spark, monkeypatch
):
    monkeypatch.setattr(configured, "find_spec", lambda _: object())
    assert isinstance(
        configured.get_pretrained_encoder(spark), SentenceTransformerEncoder
    )


def test_falls_back_to_hashing_encoder_without_pretrained_model(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(configured, "find_spec", lambda _: None)
    assert set(column(embed_chunks_neural(spark, odd_dir), "encoder")) == {
        HashingEncoder().name
    }


@pytest.fixture
def loaded(monkeypatch):
    """Stub sentence_transformers (input truncated to 12 words) and record loaded model names."""
    model_names = []

    def tokenize(texts, **_):
        return {
            "offset_mapping": [
                [m.span() for m in re.finditer(r"\S+", text)] for text in texts
            ]
        }

    def encode(texts, **_):
        return HashingEncoder().encode([" ".join(text.split()[:12]) for text in texts])

    def load_model(name):
        model_names.append(name)
        return SimpleNamespace(tokenizer=tokenize, encode=encode, max_seq_length=12)

    stub_module = SimpleNamespace(SentenceTransformer=load_model)
    monkeypatch.setitem(sys.modules, "sentence_transformers", stub_module)
    return model_names


@pytest.mark.usefixtures("loaded")
def test_sentence_transformer_does_not_truncate_long_text():
    texts = [" ".join(f"word{n}" for n in range(30)), "short", ""]
    vectors = SentenceTransformerEncoder().encode(texts)
    assert np.array_equal(vectors > 0, HashingEncoder().encode(texts) > 0)


def test_sentence_transformer_is_loaded_once_and_never_pickled(loaded):
    encoder = SentenceTransformerEncoder()
    assert [encoder.encode(["a", "b"]).shape for _ in range(2)] == [(2, 384)] * 2
    assert loaded == [encoder.name]
    assert encoder.__getstate__()["_model"] is None
