"""Brute-force DuckDB reference SQL for the index queries that use predefined centroids."""

from passagemill.queries.rules_sql import (
    LATEST_VALID_WRITES,
    usable_vector_or_null,
    nearest_cells,
    usable,
)
from passagemill.queries.search_sql import QUESTION_HITS

_POINT_CELLS = nearest_cells("from points", "point_id", "vector")

CELL_MEMBERS = f"""
select point_id, cell_id, score as similarity, count(*) over (partition by cell_id) as cell_size
from ({_POINT_CELLS})"""

PROBED_NEIGHBOURS = f"""
with scored as (
    select ask_id, point_id, cell_id, round(list_cosine_similarity(q.v, p.v), 6) as score
    from ({nearest_cells("from question_log", "ask_id", "query_vector", 4)})
    join ({_POINT_CELLS}) using (cell_id)
    join (select ask_id, {usable_vector_or_null("query_vector")} as v from question_log) q using (ask_id)
    join (select point_id, {usable_vector_or_null("vector")} as v from points) p using (point_id)
)
select ask_id, row_number() over (partition by ask_id order by score desc, point_id)::int as rank,
    point_id, cell_id, score
from scored qualify rank <= 7"""

RECALL_BY_PROBES = f"""
with members as materialized (select point_id, cell_id from ({_POINT_CELLS})),
probes as materialized (
    select question_id, cell_id, rank as depth
    from ({nearest_cells("from questions", "question_id", "query_vector", 64)})
),
pairs as (
    select depth, rank is not null as is_neighbour
    from (select question_id from questions where {usable("query_vector")}) join members on true
    left join probes using (question_id, cell_id)
    left join ({QUESTION_HITS}) using (question_id, point_id)
)
select n_probe,
    count(*) filter (is_neighbour and depth <= n_probe) / count(*) filter (is_neighbour) as recall,
    count(*) filter (depth <= n_probe) / count(*) as scanned_share
from (select *, unnest([1, 2, 4, 8, 16, 32, 64]) as n_probe from pairs)
group by n_probe"""

CELL_REASSIGNMENTS = f"""
select point_id, earlier.cell_id as old_cell_id, later.cell_id as new_cell_id,
    case
        when old_cell_id is null and new_cell_id is null then 'skipped'
        when old_cell_id is null then 'added'
        when new_cell_id is null then 'removed'
        when old_cell_id = new_cell_id then 'stayed'
        else 'moved'
    end as action
from ({LATEST_VALID_WRITES})
left join ({_POINT_CELLS}) earlier using (point_id)
left join ({nearest_cells(LATEST_VALID_WRITES, "point_id", "vector")}) later using (point_id)"""

SYNC_ACTIONS = f"""
with compared as (
    select point_id, e.cell_id as old_cell_id,
        case
            when p.point_id is null then 'removed'
            when e.point_id is null then 'added'
            when e.vector = p.vector
                and e.cell_id in (select cell_id from index_cells where {usable("centre")})
                then 'kept'
            else 'reassigned'
        end as action
    from (from points where {usable("vector")}) p full join index_entries e using (point_id)
)
select point_id, old_cell_id, if(action = 'kept', old_cell_id, cell_id) as new_cell_id, action
from compared left join ({_POINT_CELLS}) using (point_id)"""
