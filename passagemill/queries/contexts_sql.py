"""DuckDB reference SQL for the queries on logged search hits."""

from passagemill.queries.rules_sql import (
    DISTINCT_ANSWERS,
    LOGGED_CONTEXTS,
    LOGGED_HITS,
    EXPECTED_ANSWERS,
    PAYLOAD_COLUMNS,
    truncate_context,
    with_passage_text,
)

CITATION = """format(
    '- **{}** ({}) — *{}* — `ID: {}`',
    coalesce(title, 'N/A'), coalesce(year, 'N/A'), coalesce(authors, 'N/A'), coalesce(id, 'N/A')
)"""

MERGED_HITS = f"""
select ask_id, rank, h.point_id, score, p.point_id is not null as found, {PAYLOAD_COLUMNS}
from ({LOGGED_HITS}) h left join points p on h.point_id = p.point_id"""

REQUEST_CONTEXTS = f"""
select ask_id, {truncate_context("joined", 4000)} as context, coalesce(n_chunks, 0)::int as n_chunks,
    coalesce(length(joined), 0)::int as full_chars, full_chars > 4000 as truncated
from question_log left join ({LOGGED_CONTEXTS}) using (ask_id)"""

REQUEST_REFERENCES = f"""
select ask_id, coalesce(refs, []) as refs, coalesce(citations, []) as citations
from question_log left join (
    select ask_id,
        list(struct_pack(
            id := coalesce(id, 'N/A'), title := coalesce(title, 'N/A'),
            authors := coalesce(authors, 'N/A'), year := coalesce(year, 'N/A')
        ) order by rank) as refs,
        list({CITATION} order by rank) as citations
    from ({with_passage_text(LOGGED_HITS)}) group by ask_id
) using (ask_id)"""

TRUNCATED_PASSAGES = f"""
select max_chars, ask_id, rank, point_id, chunk_chars,
    greatest(0, max_chars - (ends_at - chunk_chars))::int as shown_chars
from (
    select *, length(chunk)::int as chunk_chars,
        sum(length(chunk) + 2) over (partition by ask_id order by rank) - 2 as ends_at
    from ({with_passage_text(LOGGED_HITS)})
)
join (select unnest([4000, 6000]) as max_chars) on ends_at > max_chars"""

PAPER_HIT_COUNTS = f"""
select coalesce(payload.id, '') as id, count(distinct p.point_id) as n_points,
    count(rank) as n_hits, count(distinct ask_id) as n_asks,
    count(distinct h.point_id) as n_points_hit, min(rank) as best_rank, avg(score) as mean_score
from points p left join ({LOGGED_HITS}) h on h.point_id = p.point_id
group by 1"""

ANSWER_PROMPTS = rf"""
select ask_id, arm,
    if(arm = 'no_context', question, concat(
        e'Context:\n', {truncate_context("joined", 4000)}, e'\n\nQuestion:\n', question, e'\n\nAnswer:'
    )) as prompt
from ({EXPECTED_ANSWERS}) left join ({LOGGED_CONTEXTS}) using (ask_id)"""

JUDGE_PROMPTS = rf"""
select answer_id, ask_id, arm,
    concat(
        'Question: ', question, e'\n\nContext:\n', {truncate_context("joined", 4000)}, e'\n\nAnswer:\n', answer
    ) as prompt
from ({DISTINCT_ANSWERS})
left join question_log using (ask_id) left join ({LOGGED_CONTEXTS}) using (ask_id)"""
