"""Brute-force DuckDB reference SQL for the exact search queries."""

from passagemill.queries.rules_sql import (
    BLANK_LINE,
    MERGED_POINTS,
    PAYLOAD_COLUMNS,
    usable_vector_or_null,
    nearest,
    passages,
    usable,
    with_word_counts,
    tokenize_words,
)

_FIRST_QUESTION = (
    f"from questions where {usable('query_vector')} order by question_id limit 1"
)
_RECENT_POINTS = """
from points where regexp_full_match(payload.year, '[0-9]{4}') and payload.year >= '2022'"""

QUESTION_HITS = nearest("from questions", "question_id")

FIRST_QUESTION_NEIGHBOURS = f"""
select rank, point_id, score, {PAYLOAD_COLUMNS}
from ({nearest(_FIRST_QUESTION, "question_id")}) join points using (point_id)"""

QUESTION_NEIGHBOURS = f"""
select question_id, rank, point_id, score, {PAYLOAD_COLUMNS}
from ({QUESTION_HITS}) join points using (point_id)"""

REPLAYED_SEARCHES = f"""
select ask_id,
    coalesce(list(point_id order by rank) filter (rank is not null), []) as point_ids,
    max(score) as top_score, min(score) as last_score, count(logged)::int as n_logged
from (select ask_id from question_log where {usable("query_vector")})
left join ({nearest("from question_log", "ask_id")}) using (ask_id)
left join (select distinct ask_id, point_id, true as logged from search_hits)
    using (ask_id, point_id)
group by ask_id"""

DOCUMENT_NEIGHBOURS = f"""
with texts as materialized ({passages("select doc_id, text from documents", "text")}),
encoded as materialized ({with_word_counts("from texts", "chunk", "vector")}),
items as materialized ({with_word_counts("from benchmark", "text", "query_vector")})
select item_id, rank, doc_id, chunk_idx, chunk, score
from ({nearest("from items", "item_id", "from encoded", ties="doc_id, chunk_idx")})
join texts using (doc_id, chunk_idx)"""

RECENT_NEIGHBOURS = f"""
select question_id, rank, point_id, score, payload.id, payload.year
from ({nearest("from questions", "question_id", _RECENT_POINTS)}) join points using (point_id)"""

NEAREST_PAPERS = f"""
with best as (
    select question_id, payload.id, point_id, payload.title,
        round(list_cosine_similarity(q.v, p.v), 6) as score
    from (select question_id, {usable_vector_or_null("query_vector")} as v from questions) q,
        (select point_id, payload, {usable_vector_or_null("vector")} as v from points) p
    where payload.id <> '' and score is not null
    qualify row_number() over (
        partition by question_id, payload.id order by score desc, point_id
    ) = 1
)
select question_id,
    row_number() over (partition by question_id order by score desc, point_id)::int as rank,
    id, point_id, score, title
from best qualify rank <= 7"""

RESCORED_HITS = f"""
with scored as (
    select ask_id, point_id, logged_score, round(list_cosine_similarity(q.v, p.v), 6) as similarity
    from (select ask_id, point_id, max(score) as logged_score from search_hits group by all)
    left join (select ask_id, {usable_vector_or_null("query_vector")} as v from question_log) q using (ask_id)
    left join (select point_id, {usable_vector_or_null("vector")} as v from points) p using (point_id)
)
select *, 1 - similarity as distance,
    case when similarity is not null then
        row_number() over (partition by ask_id order by similarity desc, point_id)::int
    end as rank
from scored"""

RETRIEVAL_DRIFT = f"""
with earlier as (
    select question_id, list(point_id order by rank) as ids from ({QUESTION_HITS}) group by all
), later as (
    select question_id, list(point_id order by rank) as ids
    from ({nearest("from questions", "question_id", MERGED_POINTS)}) group by all
)
select question_id, coalesce(earlier.ids, []) as before_ids, coalesce(later.ids, []) as after_ids,
    len(list_intersect(before_ids, after_ids))::int as n_shared, before_ids <> after_ids as changed
from questions left join earlier using (question_id) left join later using (question_id)
where {usable("query_vector")}"""

RETRIEVAL_DEPTH_STATS = f"""
with hits as (
    select question_id, k, rank, score, payload.id, payload.chunk
    from ({nearest("from questions", "question_id", k=30)}) join points using (point_id)
    join (select unnest([1, 3, 7, 15, 30]) as k) on rank <= k
), contexts as (
    select k, count(distinct nullif(id, '')) as n_papers,
        coalesce(length(string_agg(nullif(chunk, ''), {BLANK_LINE})), 0) as chars
    from hits group by question_id, k
)
select k, mean_score, avg(n_papers) as mean_papers, avg(chars) as mean_chars,
    count(*) filter (chars > 4000) as n_over_limit
from contexts join (select k, avg(score) as mean_score from hits group by k) using (k)
group by all"""

FUSED_HITS = f"""
with worded as (
    from (select point_id, {tokenize_words("payload.chunk")} as words from points) where len(words) > 0
),
postings as (
    select *, count(*) over (partition by word) as n
    from (
        select point_id, word, length, count(*) as f
        from (select point_id, unnest(words) as word, len(words) as length from worded) group by all
    )
),
by_keyword as (
    select question_id, point_id, row_number() over (
        partition by question_id
        order by round(sum(ln(1 + (total - n + 0.5) / (n + 0.5))
            * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean))), 6) desc, point_id
    ) as keyword_rank
    from (select question_id, unnest(list_distinct({tokenize_words("question")})) as word from questions)
    join postings using (word), (select count(*) as total, avg(len(words)) as mean from worded)
    group by question_id, point_id
),
fused as (
    select question_id, point_id, keyword_rank, rank::bigint as vector_rank,
        round(coalesce(1 / (60 + keyword_rank), 0) + coalesce(1 / (60 + rank), 0), 12) as score
    from by_keyword
    full join ({nearest("from questions", "question_id", k=2**31 - 1)})
        using (question_id, point_id)
)
select question_id,
    row_number() over (partition by question_id order by score desc, point_id)::int as rank,
    point_id, score, keyword_rank, vector_rank
from fused qualify rank <= 7"""

_PASSAGES = "select point_id, payload.id, payload.title, payload.chunk from points"
_TITLES = (
    "select id, title, count(*) as n_relevant from passages where id <> '' group by all"
)

TITLE_SEARCH_SCORES = f"""
with passages as materialized (
    from ({with_word_counts(_PASSAGES, "chunk", "vector")}) where len({tokenize_words("chunk")}) > 0
),
titles as materialized (
    from ({with_word_counts(_TITLES, "title", "query_vector")}) where len({tokenize_words("title")}) > 0
),
found as (
    select id, title, rank
    from ({nearest("from titles", "id, title", "select point_id, vector from passages")})
    join passages using (id, title, point_id)
)
select id, title, n_relevant, count(rank)::int as n_found, count(rank) / n_relevant as recall,
    coalesce(1 / min(rank), 0) as reciprocal_rank,
    coalesce(sum(1 / log2(rank + 1)), 0)
        / list_sum(list_transform(range(least(7, n_relevant)), lambda r: 1 / log2(r + 2))) as ndcg
from titles left join found using (id, title) group by id, title, n_relevant"""
