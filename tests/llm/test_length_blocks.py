"""Tests that similar-length lines are compared without replication. All data is synthetic."""

from corpus_pipeline import remove_repeated_lines
from passagemill.llm import length_blocks, line_join
from passagemill.llm.line_dedup import dedup_lines
from tests.llm.texts import collect_sorted_by_id, make_documents_df, random_text
from tests.measuring import task_figures


def test_smaller_blocks_do_not_increase_pipeline_shuffle_size(spark, monkeypatch):
    lines = [random_text(n, 200)[:400] for n in range(1200)]
    texts = ["\n".join(lines[start::40]) for start in range(40)]
    docs = make_documents_df(
        spark, [*texts, "\n".join(f"# {line[30:]}" for line in lines[::50])]
    )
    monkeypatch.setattr(line_join, "_SCAN_BYTES", 40_000)

    with task_figures(spark) as metrics:
        rows = collect_sorted_by_id(remove_repeated_lines(spark, docs, ""))

    assert [row.text for row in rows] == texts
    assert 0 < metrics.shuffled < 3 * sum(map(len, texts))


def test_near_duplicates_match_across_blocks_at_max_edit_distance(spark, monkeypatch):
    lines = [random_text(n, 200)[: 400 + n % 100] for n in range(1200)]
    at_limit = [line + "#" * (len(line) // 10) for line in lines[:100]]
    over_limit = [line + "#" * (len(line) // 10 + 1) for line in lines[100:200]]
    texts = [
        "\n".join(part) for part in (at_limit[::2], lines, at_limit[1::2], over_limit)
    ]
    monkeypatch.setattr(line_join, "_SCAN_BYTES", 40_000)

    with task_figures(spark) as metrics:
        rows = collect_sorted_by_id(dedup_lines(make_documents_df(spark, texts)))

    assert [row.n_near_lines for row in rows] == [0, 50, 50, 0]
    assert 0 < metrics.shuffled < 3 * sum(map(len, texts))


def test_pipeline_tasks_receive_one_pair_of_large_blocks_per_batch(spark, monkeypatch):
    def scan_with_batch_size_limit(batches, scan=length_blocks._scan_tiles, **kwargs):
        def check_batch_size(batch):
            if batch[:-1].nbytes > 3_000_000:
                raise MemoryError(
                    f"{len(batch)} tiles of {batch.nbytes} bytes came at once"
                )
            return batch

        return scan(map(check_batch_size, batches), **kwargs)

    line_expr = "concat(sha2(string(id), 512), sha2(string(-id - 1), 512))"
    docs = spark.range(0, 36_000, numPartitions=4).selectExpr(
        "id doc_id", f"{line_expr} text"
    )
    monkeypatch.setattr(line_join, "_SCAN_BYTES", 3_200_000)
    monkeypatch.setattr(length_blocks, "_scan_tiles", scan_with_batch_size_limit)

    assert remove_repeated_lines(spark, docs, "").count() == 36_000


def test_large_blocks_are_split_into_rows_of_bounded_size(spark, monkeypatch):
    def scan_with_row_size_limit(batches, scan=length_blocks._scan_tiles, **kwargs):
        def check_row_size(batch):
            if (
                max_bytes := max(
                    batch[row : row + 1].nbytes for row in range(len(batch))
                )
            ) > 200_000:
                raise MemoryError(f"A row of {max_bytes} bytes came")
            return batch

        return scan(map(check_row_size, batches), **kwargs)

    line_expr = "concat(sha2(string(id % 17500), 512), id div 17500)"
    docs = spark.range(0, 18_000, numPartitions=4).selectExpr(
        "id doc_id", f"{line_expr} text"
    )
    monkeypatch.setattr(line_join, "_SCAN_BYTES", 800_000)
    monkeypatch.setattr(length_blocks, "_scan_tiles", scan_with_row_size_limit)

    duplicates = dedup_lines(docs).where("n_near_lines = 1")
    assert [row.doc_id for row in collect_sorted_by_id(duplicates)] == list(
        range(17_500, 18_000)
    )


def test_tasks_without_an_assigned_block_do_not_scan(spark, configure, monkeypatch):
    def scan_non_empty(batches, scan=length_blocks._scan_tiles, **kwargs):
        if not (batches := list(batches)):
            raise ValueError("A task got no block")
        return scan(batches, **kwargs)

    docs = spark.range(2000).selectExpr("id doc_id", "sha2(string(id), 512) text")
    configure(
        {
            "spark.sql.files.openCostInBytes": 10_000,
            "spark.sql.files.minPartitionNum": 4,
        }
    )
    monkeypatch.setattr(length_blocks, "_scan_tiles", scan_non_empty)

    assert dedup_lines(docs).where("n_near_lines = 0").count() == 2000


def test_exact_duplicates_are_merged_across_runs_and_tasks_without_extra_blocks(
    spark, monkeypatch
):
    def assign_single_block(
        lines, min_lengths, n_blocks, assign=length_blocks.deal_lines
    ):
        assert set(n_blocks) == {1}
        return assign(lines, min_lengths, n_blocks)

    text_expr = "concat_ws('\n', repeat(sha2(string(id % 3), 512), 20), 'ok', ' \t', string(id))"
    docs = spark.range(0, 20_000, numPartitions=2).selectExpr(
        "19999 - id doc_id", f"{text_expr} text"
    )
    monkeypatch.setattr(length_blocks, "deal_lines", assign_single_block)

    rows = collect_sorted_by_id(dedup_lines(docs).drop("text"))
    lines = docs.selectExpr(
        "doc_id", "posexplode(split(text, '\n')) AS (line_no, line)"
    )
    with task_figures(spark) as metrics:
        assert (
            length_blocks.deal_lines(lines, [1], [1]).where("block IS NULL").count()
            == 59_995
        )

    assert [row.n_exact_lines for row in rows] == [0, 1, 1, *[2] * 19_997]
    assert not any(row.n_near_lines for row in rows)
    assert 0 < metrics.shuffled < 3_000_000
