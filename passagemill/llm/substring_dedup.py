"""Remove passages that are exact or near duplicates of a passage in an earlier document."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_list, sort_array, struct, when

from passagemill.llm.arrays import (
    blockwise_udf,
    to_code_points,
    to_strings,
    word_bounds,
)
from passagemill.llm.corpus import Corpus, temp_column_name
from passagemill.llm.passage_search import PASSAGE_TYPE, PassageSearch
from passagemill.llm.stored import Stored

_DEDUP_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "passages": pa.list_(PASSAGE_TYPE)}
)
_DEDUP_RESULT_SCHEMA = (
    "struct<text:string,"
    "passages:array<struct<start:int,end:int,source_id:bigint,similarity:double>>>"
)


def dedup_substrings(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    **settings: float,
) -> DataFrame:
    """Remove the duplicate passages found by ``PassageSearch(**settings)`` from each text.

    Adds a ``passages`` column listing each removed passage's ``start`` and ``end`` character offsets
    in the original text, the earlier document's ``source_id`` and the ``similarity``. Passages may
    overlap, and their trailing whitespace is also removed. Null, empty and short texts, and
    excluded rows (see ``Corpus``), are unchanged and have no passages.
    """
    corpus = Corpus(docs, id_column, text_column)
    result_column = temp_column_name()
    text = col(text_column)
    matches = PassageSearch(**settings).passages(corpus.texts).groupBy("doc_id")
    matches = matches.agg(
        sort_array(collect_list(struct(*PASSAGE_TYPE.names))).alias("passages")
    )
    passages = corpus.result("passages")
    dedup_expr = blockwise_udf(_remove_passages, _DEDUP_RESULT_SCHEMA)(
        when(passages.isNotNull(), text), passages
    )
    result_df = corpus.attach(Stored(matches, "passages"), {result_column: dedup_expr})
    columns = {
        text_column: coalesce(f"{result_column}.text", text),
        "passages": col(f"{result_column}.passages"),
    }
    return result_df.withColumns(columns).drop(result_column)


def _remove_passages(texts: pa.Array, passages: pa.Array) -> pa.Array:
    """Remove the passages from each text and convert their word ranges to character offsets."""
    texts = to_strings(texts)
    code_points = to_code_points(texts)
    starts, ends = word_bounds(code_points)
    result = []
    for row, row_passages in enumerate(passages.to_pylist()):
        text = texts[row]
        row_offset = code_points.offsets[row]
        word_starts = starts.row(row)
        segments, cursor = [], 0
        for passage in row_passages or []:
            start_word = passage["start"]
            end_word = passage["end"]
            passage["start"] = word_starts[start_word] - row_offset
            passage["end"] = ends[starts.offsets[row] + end_word - 1] - row_offset
            segments.append(text[cursor : passage["start"]])
            cursor = max(
                cursor,
                (
                    word_starts[end_word] - row_offset
                    if end_word < len(word_starts)
                    else len(text)
                ),
            )
        deduped_text = "".join([*segments, text[cursor:]]) if row_passages else None
        result.append({"text": deduped_text, "passages": row_passages or []})
    return pa.array(result, _DEDUP_RESULT_TYPE)
