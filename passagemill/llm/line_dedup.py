"""Corpus-wide removal of exact and near-duplicate lines, keeping the first occurrence."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    sequence,
    size,
    transform,
    when,
)

from passagemill.functions.binding import let
from passagemill.llm.corpus import Corpus, temp_column_name
from passagemill.llm.line_join import LineJoin, has_content, split_lines
from passagemill.llm.stored import Stored

_COUNT_COLUMNS = ("n_exact_lines", "n_near_lines")


def dedup_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    **settings: int
) -> DataFrame:
    """Remove the duplicate lines found by ``LineJoin(**settings)`` from each text.

    Adds ``n_exact_lines`` and ``n_near_lines``, the counts of removed lines. All rows are kept,
    even if every line is removed. Null and empty texts, and rows excluded by ``Corpus``, are
    unchanged and have counts of 0.
    """
    corpus = Corpus(docs, id_column, text_column)
    counts = {name: coalesce(corpus.result(name), lit(0)) for name in _COUNT_COLUMNS}
    cleaned_text = _remove_lines(col(text_column), corpus.result("line_nos"))
    return corpus.attach(
        _find_lines_to_remove(corpus.texts, settings),
        {text_column: cleaned_text, **counts},
    )


def drop_repeated_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    **settings: int
) -> DataFrame:
    """Like ``dedup_lines``, but add no columns and drop rows left blank by deduplication."""
    corpus = Corpus(docs, id_column, text_column)
    line_nos = corpus.result("line_nos")
    removed_column = temp_column_name()
    columns = {
        text_column: _remove_lines(col(text_column), line_nos),
        removed_column: line_nos,
    }
    cleaned = corpus.attach(_find_lines_to_remove(corpus.texts, settings), columns)
    return cleaned.where(col(removed_column).isNull() | has_content(text_column)).drop(
        removed_column
    )


def _find_lines_to_remove(texts: DataFrame, settings: dict[str, int]) -> Stored:
    removals = LineJoin(**settings).repeats(texts).groupBy("doc_id")
    removals = removals.agg(
        collect_list("line_no").alias("line_nos"),
        count_if("exact").alias("n_exact_lines"),
        count_if(~col("exact")).alias("n_near_lines"),
    )
    return Stored(removals, "line_nos")


def _remove_lines(text: Column, line_nos: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = array_except(sequence(lit(0), size(lines) - 1), line_nos)
        return array_join(
            transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    return when(line_nos.isNull(), text).otherwise(
        let(split_lines(text), join_remaining_lines)
    )
