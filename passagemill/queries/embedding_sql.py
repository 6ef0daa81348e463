"""DuckDB reference SQL for the embedding queries."""

from passagemill.queries.rules_sql import (
    normalize_whitespace,
    is_finite_vector,
    strip,
    is_valid_vector,
    with_word_counts,
)


def _normalize_chunks_sql(source_sql: str) -> str:
    return f"""
    select coalesce(id, '') as id, coalesce(title, '') as title, coalesce(authors, '') as authors,
        coalesce(year, '') as year, {strip("r.chunk")} as chunk
    from ({source_sql}) r where {strip("r.chunk")} <> ''"""


FIRST_DIMENSION = """
(select arg_min(len(embedding), line_no)::int from embedded_chunks where len(embedding) > 0)"""

EMBEDDED_CHUNKS = with_word_counts(
    _normalize_chunks_sql("from chunks"), "chunk", "embedding"
)

EMBEDDED_QUESTIONS = with_word_counts(
    f"select ask_id, question from question_log where {normalize_whitespace('question')} <> ''",
    "question",
    "embedding",
)

PENDING_CHUNKS = f"""
with wanted as (select *, count(*) as n_wanted from ({_normalize_chunks_sql("from chunks")}) group by all),
done as (
    select *, count(*) as n
    from ({_normalize_chunks_sql(f"from embedded_chunks where {is_valid_vector('embedding')}")}) group by all
)
select wanted.*, coalesce(n, 0) as n_done, n_wanted - n_done as n_pending
from wanted left join done using (id, title, authors, year, chunk)
where n_pending > 0"""

EMBEDDING_ERRORS = f"""
with facts as (
    select line_no, embedding, len(embedding)::int as n_values,
        list_where(
            ['id', 'title', 'authors', 'year', 'chunk', 'embedding'],
            [id is null, title is null, authors is null, year is null, chunk is null,
                embedding is null]
        ) as missing
    from embedded_chunks
)
select line_no,
    case
        when len(missing) > 0 then 'missing_field'
        when n_values is distinct from {FIRST_DIMENSION} then 'wrong_dimension'
        when not {is_finite_vector("embedding")} then 'not_finite'
    end as reason,
    missing, n_values
from facts where reason is not null"""
