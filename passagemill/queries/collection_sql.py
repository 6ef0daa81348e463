"""DuckDB reference SQL for the collection queries."""

from passagemill.queries.corpus_sql import PAPER_CHUNKS
from passagemill.queries.embedding_sql import EMBEDDING_ERRORS, FIRST_DIMENSION
from passagemill.queries.rules_sql import (
    CURRENT_RECORDS,
    IN_CATEGORY,
    MERGED_POINTS,
    PAYLOAD_COLUMNS,
    normalize_whitespace,
    is_finite_vector,
    paper_chunks,
    is_valid_vector,
    with_word_counts,
)

# These three queries each omit an implementation-defined column: the point id or the exported line.
LOADED_RECORDS = f"""
select id, title, authors, year, chunk, embedding as vector, {FIRST_DIMENSION} as dim
from embedded_chunks anti join ({EMBEDDING_ERRORS}) using (line_no)"""

INDEXED_PASSAGES = with_word_counts(
    f"select distinct * from ({PAPER_CHUNKS})", "chunk", "vector"
)

EXPORTED_VALUES = f"""
select point_id, {PAYLOAD_COLUMNS}, vector as embedding from points where {is_finite_vector("vector")}"""

COLLECTION_HEALTH = f"""
with measured as (
    select *, case when {is_finite_vector("vector")} then
        sqrt(coalesce(list_sum(list_transform(vector, lambda x: x::double * x)), 0)) end as norm
    from points
)
select len(vector)::int as dim, count(*) as n_points,
    count(*) filter (norm is null) as n_not_finite,
    count(*) filter (norm = 0) as n_zero,
    count(*) filter (coalesce(payload.chunk, '') = '') as n_no_text,
    count(distinct nullif(payload.id, '')) as n_papers,
    min(nullif(norm, 0)) as min_norm, max(nullif(norm, 0)) as max_norm
from measured group by dim"""

STAGE_RECONCILIATION = """
select coalesce(paper, '') as id,
    count(*) filter (stage = 1) as n_chunks,
    count(*) filter (stage = 2) as n_embedded,
    count(*) filter (stage = 3) as n_points,
    case
        when n_chunks = 0 then 'orphan'
        when n_embedded < n_chunks then 'not_embedded'
        when n_points < n_embedded then 'not_loaded'
        when n_chunks <> n_embedded or n_embedded <> n_points then 'surplus'
        else 'complete'
    end as status
from (
    select id as paper, 1 as stage from chunks
    union all select id, 2 from embedded_chunks
    union all select payload.id, 3 from points
)
group by 1"""

POINTS_AFTER_WRITES = (
    f"select point_id, vector, {PAYLOAD_COLUMNS}, write_id from ({MERGED_POINTS})"
)

UPSERT_ACTIONS = f"""
select *,
    case
        when write_id is null then 'untouched'
        when point_id in (select point_id from points) then 'replaced'
        else 'inserted'
    end as action
from ({POINTS_AFTER_WRITES})"""

RELOAD_ACTIONS = f"""
with offered as (
    select id, title, authors, year, chunk, max(line_no) as line_no, count(*) as n_records
    from embedded_chunks
    where (id || title || authors || year || chunk) is not null and {is_valid_vector("embedding")}
    group by all
),
held as (select {PAYLOAD_COLUMNS}, min(point_id) as existing_point_id from points group by all)
select line_no, n_records, if(existing_point_id is null, 'added', 'present') as action,
    existing_point_id,
    (select count(*) from points) + count(*) filter (existing_point_id is null) over ()
        as n_points_after
from offered left join held using (id, title, authors, year, chunk)"""

DUPLICATE_GROUPS = f"""
select min(point_id) as point_id, count(*) as n_copies,
    list(point_id order by point_id)[2:] as removed_ids
from points group by vector, {PAYLOAD_COLUMNS}"""

CURRENT_CHUNKS = paper_chunks(f"from ({CURRENT_RECORDS}) where {IN_CATEGORY}")

REINDEX_ACTIONS = f"""
with wanted as (select distinct id, chunk, true as is_wanted from ({CURRENT_CHUNKS})),
held as (
    select payload.id, coalesce(payload.chunk, '') as chunk, count(*) as n
    from points where payload.id in (select id from papers where id <> '') group by all
)
select id, chunk,
    case when n is null then 'add' when is_wanted then 'keep' else 'delete' end as action,
    coalesce(n, 0) as n_points
from wanted full join held using (id, chunk)"""

REEMBEDDED_POINTS = with_word_counts(
    f"select point_id, {PAYLOAD_COLUMNS} from points where {normalize_whitespace('payload.chunk')} <> ''",
    "chunk",
    "vector",
)
