"""DuckDB reference SQL for the answering queries, limited to output that is deterministic."""

from passagemill.queries.collection_sql import INDEXED_PASSAGES
from passagemill.queries.contexts_sql import CITATION
from passagemill.queries.rules_sql import (
    BLANK_LINE,
    DISTINCT_ANSWERS,
    JOINED_CHUNKS,
    LOGGED_CONTEXTS,
    MERGED_POINTS,
    normalize_whitespace,
    truncate_context,
    nearest,
    strip,
    with_passage_text,
    with_word_counts,
    tokenize_words,
)
from passagemill.queries.search_sql import QUESTION_HITS

_RETRIEVED = f"""
select question_id, {JOINED_CHUNKS} as joined, list({CITATION} order by rank) as citations
from ({with_passage_text(QUESTION_HITS)}) group by question_id"""

CITED_CONTEXTS = f"""
select question_id, question, {truncate_context("joined", 6000)} as context, coalesce(citations, []) as citations
from questions left join ({_RETRIEVED}) using (question_id)
where {normalize_whitespace("question")} <> ''"""

BATCH_CONTEXTS = f"""
select question_id, coalesce(question, '') as question, {truncate_context("joined", 4000)} as context
from questions left join ({_RETRIEVED}) using (question_id)"""

CORPUS_CONTEXTS = f"""
with indexed as materialized ({INDEXED_PASSAGES}),
asked as materialized (
    {with_word_counts("select question_id, question from questions", "question", "query_vector")}
), found as (
    select question_id, count(*) as n, max(score) as top_score, {JOINED_CHUNKS} as joined
    from ({nearest("from asked", "question_id", "from indexed", ties="chunk")}) group by all
)
select question_id, coalesce(n, 0)::int as n_hits, top_score, {truncate_context("joined", 4000)} as context
from questions left join found using (question_id)"""

ECHOED_ANSWERS = f"""
with prompts as (
    select ask_id, unnest(['no_context', 'with_context']) as arm,
        concat(unnest(['', {truncate_context("joined", 4000)} || {BLANK_LINE}]), question) as prompt
    from question_log left join ({LOGGED_CONTEXTS}) using (ask_id)
)
select ask_id, arm,
    if(length(prompt) > 4000, 'Error: prompt too long', {strip("left(prompt, 512)")}) as answer,
    if(length(prompt) > 4000, 'prompt too long', null) as error
from prompts"""

WORD_OVERLAP_SCORES = f"""
select answer_id,
    (1 + 4 * len(list_intersect(said, known)) // nullif(len(said), 0))::int as overall,
    len(said) = 0 as failed
from (
    select answer_id, list_distinct({tokenize_words("answer")}) as said,
        {tokenize_words(truncate_context("joined", 4000))} as known
    from ({DISTINCT_ANSWERS}) left join ({LOGGED_CONTEXTS}) using (ask_id)
)"""


def _echo_run_sql(points_sql: str) -> str:
    """Build SQL for ``answer`` and ``overall`` per question and arm, searching ``points_sql``."""
    return f"""
    select *, (1 + 4 * len(list_intersect(said, known)) // nullif(len(said), 0))::int as overall
    from (
        select question_id, arm, question, {tokenize_words("context")} as known,
            if(arm = 'no_context', question, context || {BLANK_LINE} || question) as prompt,
            if(length(prompt) > 4000, 'Error: prompt too long', {strip("left(prompt, 512)")})
                as answer,
            list_distinct({tokenize_words("answer")}) as said
        from (
            select question_id, coalesce(question, '') as question,
                {truncate_context("joined", 4000)} as context, unnest(['no_context', 'with_context']) as arm
            from questions left join (
                select question_id, {JOINED_CHUNKS} as joined
                from ({nearest("from questions", "question_id", points_sql)})
                join (select point_id, payload.chunk from ({points_sql})) using (point_id)
                where chunk <> '' group by question_id
            ) using (question_id)
        )
    )"""


RUN_COMPARISON = f"""
select question_id, arm, b.question, a.overall as previous_overall, b.overall,
    coalesce(['worse', 'same', 'better'][sign(b.overall - a.overall) + 2], 'unscored') as outcome,
    a.answer <> b.answer as answer_changed
from ({_echo_run_sql("from points")}) a
join ({_echo_run_sql(MERGED_POINTS)}) b using (question_id, arm)"""
