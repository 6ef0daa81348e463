"""Tests for cell indexes, codecs and learned encoders, against brute force and on held-out data."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from passagemill.jobs import indexes as jobs
from passagemill.jobs.loading import copy_points
from passagemill.jobs.maintenance import compact_collection, upsert_points
from passagemill.jobs.retriever import Retriever
from passagemill.kernels.routing import CentroidRouter
from passagemill.kernels.vectors import Vectors, to_lists
from passagemill.models.words import words
from passagemill.operators import cells as cell_search
from passagemill.operators import vector_sums
from passagemill.operators.cells import Cells, ann_join, probe_search
from passagemill.operators.clustering import refine_cells, train_cells
from passagemill.operators.retrieval import knn_join
from passagemill.operators.seeding import sample_distinct_directions
from passagemill.queries import answering, indexes
from passagemill.queries.embedding import fit_text_encoder
from passagemill.sources.cell_index import CellIndex
from passagemill.sources.fitted import load_codec, load_topic_encoder
from passagemill.sources.tables import read_tables
from tests.brute_force import spherical_k_means, unit_vectors
from tests.comparison import column, collect_sorted_rows


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_unit_vectors(data_dir, name="points", key_col="point_id", vector_col="vector"):
    return unit_vectors(
        {row[key_col]: row[vector_col] for row in read_table_rows(data_dir, name)}
    )


def make_vectors_df(spark, matrix, schema="point_id string, vector array<float>"):
    rows = [(f"{n:04d}", row) for n, row in enumerate(matrix.tolist())]
    return spark.createDataFrame(rows, schema)


def assert_approx_nearest(hits, queries, points, others_only=False):
    """Assert seven ranked, correctly scored hits per query and tie-aware mean recall@7 >= 0.9."""
    hits_by_query = defaultdict(list)
    for query_id, _, point_id, score in sorted(map(tuple, hits.collect())):
        hits_by_query[query_id].append((point_id, score))
    assert hits_by_query.keys() == queries.keys()
    matrix = np.array(list(points.values()))
    in_top_k = []
    for query_id, query_hits in hits_by_query.items():
        assert len(dict(query_hits)) == 7 and not (
            others_only and query_id in dict(query_hits)
        )
        assert query_hits == sorted(query_hits, key=lambda hit: (-hit[1], hit[0]))
        kth_score = np.sort(matrix @ queries[query_id])[-8 if others_only else -7]
        for point_id, score in query_hits:
            assert score == pytest.approx(
                points[point_id] @ queries[query_id], abs=5.1e-7
            )
            in_top_k.append(score >= kth_score - 1e-6)
    assert np.mean(in_top_k) >= 0.9


def assert_refined(refined, data_dir, n_iterations):
    points = read_unit_vectors(data_dir)
    initial_centroids = read_unit_vectors(data_dir, "index_cells", "cell_id", "centre")
    matrix = np.array(list(points.values()))
    centroids, labels = spherical_k_means(
        matrix, np.array(list(initial_centroids.values())), n_iterations
    )
    cells = sorted(refined.collect())
    assert [cell.cell_id for cell in cells] == list(initial_centroids)
    assert np.allclose([cell.centre for cell in cells], centroids, rtol=0, atol=1e-12)
    for i, cell in enumerate(cells):
        similarities = matrix[labels == i] @ centroids[i]
        assert cell.n_points == len(similarities)
        assert cell.mean_similarity == (
            pytest.approx(similarities.mean()) if len(similarities) else None
        )


def test_refinement_matches_reference_k_means(spark, any_dir):
    assert_refined(indexes.refine_index_cells(spark, any_dir), any_dir, 10)


@pytest.mark.usefixtures("nothing_fits")
def test_join_based_refinement_matches_reference_k_means(spark, odd_dir):
    points, centroids = read_tables(spark, odd_dir, "points", "index_cells")
    assert_refined(refine_cells(points, centroids, 2), odd_dir, 2)


def test_cell_training_converges(spark, any_dir):
    points = read_unit_vectors(any_dir)
    rows = sorted(indexes.train_ann_index(spark, any_dir).collect())
    assert [row.point_id for row in rows] == list(points)

    matrix = np.array(list(points.values()))
    cell_ids, labels = np.unique([row.cell_id for row in rows], return_inverse=True)
    target_n_cells = math.ceil(math.sqrt(len(points)))
    assert (
        target_n_cells / 2 <= len(cell_ids)
        and 0 <= cell_ids[0]
        and cell_ids[-1] < target_n_cells
    )

    sums = np.array([matrix[labels == i].sum(axis=0) for i in range(len(cell_ids))])
    similarities = matrix @ (sums / np.linalg.norm(sums, axis=1, keepdims=True)).T
    assigned_similarities = similarities[np.arange(len(rows)), labels]
    assert np.allclose(
        [row.similarity for row in rows], assigned_similarities, rtol=0, atol=1e-9
    )
    assert np.mean(similarities.max(axis=1) <= assigned_similarities + 1e-6) >= 0.9


def test_join_based_training_matches_broadcast_training(spark, request):
    points = make_vectors_df(spark, np.random.default_rng(0).standard_normal((60, 3)))
    broadcast = sorted(train_cells(points, dim=3).collect())
    request.getfixturevalue("nothing_fits")
    joined = sorted(train_cells(points, dim=3).collect())
    assert [(c.cell_id, c.n_points) for c in joined] == [
        (c.cell_id, c.n_points) for c in broadcast
    ]
    assert np.allclose(
        [cell.centre for cell in joined], [cell.centre for cell in broadcast]
    )


def test_direction_sampling_deduplicates_scaled_copies(spark):
    copies = np.outer(np.arange(1, 200), [0.3, 0.5, 0.7])
    points = make_vectors_df(spark, np.vstack([copies, np.eye(3), np.zeros(3)]))
    assert sorted(
        column(sample_distinct_directions(points, 10, seed=1, dim=3), "number")
    ) == [0, 1, 2, 3]


def test_ann_join_meets_recall_target(spark, any_dir):
    queries = read_unit_vectors(any_dir, "question_log", "ask_id", "query_vector")
    assert_approx_nearest(
        indexes.ann_join(spark, any_dir), queries, read_unit_vectors(any_dir)
    )


def test_ann_join_meets_recall_target_on_unclustered_vectors(spark):
    vectors = np.random.default_rng(0).standard_normal((2200, 48), np.float32)
    point_vectors, query_vectors = np.split(vectors, [1500])
    points = make_vectors_df(spark, point_vectors)
    queries = make_vectors_df(
        spark, query_vectors, "query string, query_vector array<float>"
    )
    cells = Cells(train_cells(points, dim=48), dim=48)

    hits = ann_join(queries, cells.assign(points), cells, "query")

    normalized_inputs = (
        unit_vectors(dict(df.collect()), 48) for df in (queries, points)
    )
    assert_approx_nearest(hits, *normalized_inputs)


def test_probe_count_adapts_per_query_and_grows_with_recall_target(
    spark, tables_dir, monkeypatch
):
    table_names = ("questions", "points", "index_cells")
    questions, points, centroids = read_tables(spark, tables_dir, *table_names)
    cells = Cells(centroids)
    original_search = cell_search.search_distinct

    def count_probes(recall):
        counts = Counter()

        def search_spy(queries, *args):
            counts.update(dict(queries.selectExpr("_probe", "size(cells)").collect()))
            return original_search(queries, *args)

        monkeypatch.setattr(cell_search, "search_distinct", search_spy)
        ann_join(questions, cells.assign(points), cells, "question_id", recall=recall)
        return np.array(list(counts.values()))

    probes_at_50 = count_probes(0.5)
    probes_at_95 = count_probes(0.95)
    assert (
        probes_at_50.mean() < probes_at_95.mean() < centroids.count()
        and probes_at_95.min() < probes_at_95.max()
    )


def test_ann_join_probes_past_empty_cells(spark):
    angles = np.linspace(0, 3, 40)
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    centroids = make_vectors_df(spark, vectors).selectExpr(
        "bigint(point_id) cell_id", "vector centre"
    )
    cells = Cells(centroids, 2)
    query = make_vectors_df(spark, vectors[:1], "q string, query_vector array<float>")
    hits = ann_join(
        query, cells.assign(make_vectors_df(spark, vectors[-3:])), cells, "q"
    )
    assert sorted(column(hits, "rank")) == [1, 2, 3]


def test_indexed_evaluation_meets_passage_recall_target(spark, tables_dir):
    points = read_unit_vectors(tables_dir)
    queries = read_unit_vectors(tables_dir, "question_log", "ask_id", "query_vector")
    payloads = {
        row["point_id"]: row["payload"] or {}
        for row in read_table_rows(tables_dir, "points")
    }
    matrix = np.array(list(points.values()))
    chunks = [payloads[key].get("chunk") for key in points]
    in_context = []
    for result in answering.evaluate_through_index(spark, tables_dir).collect():
        if result.question_id in queries and not result.context.endswith("..."):
            top_k = np.argsort(
                -np.round(matrix @ queries[result.question_id], 6), kind="stable"
            )[:7]
            in_context += [chunks[i] in result.context for i in top_k if chunks[i]]
    assert len(in_context) > 5 * len(queries) and np.mean(in_context) >= 0.9


def test_retriever_rejects_stale_index(spark, odd_dir, tmp_path):
    table_names = ("questions", "points", "point_writes", "index_cells")
    questions, points, writes, centroids = read_tables(spark, odd_dir, *table_names)
    collection = copy_points(points, str(tmp_path / "collection"))
    jobs.build_ann_index(points, Cells(centroids), str(tmp_path / "index"))
    index = CellIndex.open(spark, str(tmp_path / "index"))
    index.note_match(collection)
    upsert_points(collection, writes)
    with pytest.raises(ValueError, match="out of date"):
        Retriever(collection, index=index).retrieve(questions)


def test_two_level_routing_approximates_exact_routing(tables_dir):
    matrix = np.array(list(read_unit_vectors(tables_dir).values()))
    centroids, vectors = (
        Vectors.usable(to_lists(part), 384) for part in np.split(matrix, [400])
    )
    approx, exact = (
        CentroidRouter(centroids, is_exact).nearest(vectors)
        for is_exact in (False, True)
    )
    similarity_gaps = np.vecdot(
        vectors.unit(), centroids.unit()[exact] - centroids.unit()[approx]
    )
    assert np.mean(similarity_gaps < 1e-6) >= 0.9
    assert len(CentroidRouter(centroids, False).nearest(vectors[:0])) == 0


def test_training_counts_every_reassignment_and_fails_without_convergence(spark):
    angles = np.concatenate([np.zeros(4001), [0.4, 0.7], np.ones(3998)])
    points = make_vectors_df(
        spark, np.column_stack([np.cos(angles), np.sin(angles)])
    ).coalesce(1)
    initial_centroids = (
        sorted(column(sample_distinct_directions(points, 2, seed, 2), "vector"))
        for seed in range(20)
    )
    seed = next(
        n
        for n, (left, right) in enumerate(initial_centroids)
        if left[0] > 0.9 or right[0] < 0.8
    )
    with pytest.raises(RuntimeError, match="not settled within 1 rounds"):
        train_cells(points, 2, seed, dim=2, settled=0, max_rounds=1)


def test_related_papers_meet_recall_target_and_exclude_self_matches(spark, any_dir):
    points = read_unit_vectors(any_dir)
    sums = defaultdict(float)
    for row in read_table_rows(any_dir, "points"):
        if row["point_id"] in points and row["payload"] and row["payload"]["id"]:
            sums[row["payload"]["id"]] += points[row["point_id"]]
    papers = unit_vectors(sums)
    assert_approx_nearest(
        indexes.related_papers(spark, any_dir), papers, papers, others_only=True
    )


def test_vector_sums_are_complete_when_keys_exceed_task_buffer(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(vector_sums, "_MOST_KEYS_HELD", 2)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 5})
    df = spark.range(0, 400, 1, 4).selectExpr(
        "id % 20 as key", "array(0d, 3d) as vector"
    )
    sums = vector_sums.sum_unit_vectors(df, "key", 2)
    assert sorted(collect_sorted_rows(sums)) == [(n, [0, 20], 20) for n in range(20)]


def test_probing_all_cells_matches_exact_search(spark, odd_dir):
    questions, points, centroids = read_tables(
        spark, odd_dir, "questions", "points", "index_cells"
    )
    cells = Cells(centroids)
    hits = probe_search(
        questions, cells.assign(points), cells, "question_id", n_probe=99
    )
    probed = hits.drop("cell_id")
    assert collect_sorted_rows(probed) == collect_sorted_rows(
        knn_join(questions, points).select(probed.columns)
    )


def test_incremental_index_update_matches_full_rebuild(spark, odd_dir, tmp_path):
    points, writes, centroids = read_tables(
        spark, odd_dir, "points", "point_writes", "index_cells"
    )
    collection = copy_points(points, str(tmp_path / "collection"))
    upsert_points(collection, writes)
    updated_path = str(tmp_path / "updated")
    rebuilt_path = str(tmp_path / "rebuilt")
    jobs.build_ann_index(collection.points(), Cells(centroids), rebuilt_path)
    counts = jobs.build_ann_index(points, Cells(centroids), updated_path)
    n_valid = len(read_unit_vectors(odd_dir))
    assert counts == {"indexed": n_valid, "left_out": points.count() - n_valid}

    index = CellIndex.open(spark, updated_path)
    jobs.update_ann_index(index, writes.where("write_id >= 35"))
    jobs.update_ann_index(index, writes.where("write_id < 35"))

    assert jobs.update_ann_index(index, writes).count() == 0
    assert collect_sorted_rows(index.entries()) == collect_sorted_rows(
        CellIndex.open(spark, rebuilt_path).entries()
    )
    with pytest.raises(FileExistsError):
        jobs.build_ann_index(points, Cells(centroids), updated_path)


def test_index_sync_matches_full_rebuild(spark, odd_dir, tmp_path):
    points, writes, centroids = read_tables(
        spark, odd_dir, "points", "point_writes", "index_cells"
    )
    synced_path = str(tmp_path / "synced")
    rebuilt_path = str(tmp_path / "rebuilt")
    jobs.build_ann_index(points, Cells(centroids), synced_path)
    collection = copy_points(points, str(tmp_path / "collection"))
    upsert_points(collection, writes)
    compact_collection(collection.points(), collection)
    jobs.build_ann_index(collection.points(), Cells(centroids), rebuilt_path)

    index = CellIndex.open(spark, synced_path)
    counts = Counter(column(jobs.sync_ann_index(index, collection.points()), "action"))

    assert (
        0 < counts["added"] + counts["reassigned"] < collection.size()
        and counts["removed"] > 0
    )
    assert collect_sorted_rows(index.entries()) == collect_sorted_rows(
        CellIndex.open(spark, rebuilt_path).entries()
    )
    assert index.table.count() == index.entries().count()
    commit = index.table.last_commit()
    assert set(column(jobs.sync_ann_index(index, collection.points()), "action")) == {
        "kept"
    }
    assert index.table.last_commit() == commit


def test_codes_are_compact_with_low_reconstruction_error(spark, any_dir):
    points = read_unit_vectors(any_dir)
    rows = sorted(indexes.compress_vectors(spark, any_dir).collect())
    assert [row.point_id for row in rows] == list(points)
    assert {len(row.code) for row in rows} == {96}
    errors = [((row.decoded - points[row.point_id]) ** 2).sum() for row in rows]
    assert np.allclose([row.squared_error for row in rows], errors, rtol=0, atol=1e-12)
    assert np.mean(errors) <= 0.15
    vector_code_pairs = {
        (points[row.point_id].tobytes(), bytes(row.code)) for row in rows
    }
    assert len(vector_code_pairs) == len(dict(vector_code_pairs))


def test_saved_codec_encodes_held_out_vectors(spark, tmp_path):
    train, held_out = np.split(
        np.random.default_rng(0).standard_normal((8500, 32)), [8000]
    )
    jobs.compress_vectors(make_vectors_df(spark, train), str(tmp_path), dim=32)
    codec = load_codec(spark, str(tmp_path / "codec"))
    held_out /= np.linalg.norm(held_out, axis=1, keepdims=True)
    assert ((codec.decode(codec.encode(held_out)) - held_out) ** 2).sum(
        axis=1
    ).mean() <= 0.15


def test_compressed_search_meets_recall_target(spark, any_dir):
    questions = read_unit_vectors(any_dir, "questions", "question_id", "query_vector")
    assert_approx_nearest(
        indexes.search_compressed(spark, any_dir), questions, read_unit_vectors(any_dir)
    )


def test_learned_encoder_ranks_same_title_passages_higher(spark, tables_dir):
    vectors = dict(fit_text_encoder(spark, tables_dir).collect())
    titles = {}
    for row in read_table_rows(tables_dir, "chunks"):
        if row["title"] and (text := (row["chunk"] or "").strip()) in vectors:
            titles[text] = min(row["title"], titles.get(text, row["title"]))
    matrix = np.array([vectors[text] for text in titles])
    labels = np.unique(list(titles.values()), return_inverse=True)[1]

    n_correct = n_triplets = 0
    for anchor, similarity in enumerate(matrix @ matrix.T):
        negatives = np.sort(similarity[labels != labels[anchor]])
        positives = similarity[
            (labels == labels[anchor]) & (np.arange(len(labels)) != anchor)
        ]
        n_correct += np.searchsorted(negatives, positives).sum()
        n_triplets += len(positives) * len(negatives)
    assert n_correct / n_triplets >= 0.97


def test_each_distinct_text_with_words_gets_unit_vector(spark, odd_dir):
    texts, vectors = zip(*fit_text_encoder(spark, odd_dir).collect(), strict=True)
    input_texts = {
        (row["chunk"] or "").strip() for row in read_table_rows(odd_dir, "chunks")
    }
    assert sorted(texts) == sorted(filter(words, input_texts))
    assert np.shape(vectors)[1] == 384 and np.allclose(
        np.linalg.norm(vectors, axis=1), 1
    )


def test_saved_encoder_encodes_unseen_texts(spark, tmp_path):
    texts = spark.createDataFrame(
        [("graph proof",), ("graph tree",), ("loss",)], "chunk string"
    )
    fitted = jobs.fit_text_encoder(texts, str(tmp_path))
    reloaded = load_topic_encoder(spark, str(tmp_path))
    unseen_texts = ["A proof?", "a, PROOF", "entirely unseen", "???"]
    vectors = reloaded.encode(unseen_texts)
    assert reloaded.name == fitted.name and np.array_equal(
        vectors, fitted.encode(unseen_texts)
    )
    assert np.array_equal(vectors[0], vectors[1])
    assert np.allclose(np.linalg.norm(vectors, axis=1), [1, 1, 1, 0])
