"""DuckDB reference SQL that computes the streaming jobs' output tables in a single batch."""

from passagemill.queries.collection_sql import CURRENT_CHUNKS
from passagemill.queries.dump_sql import WELL_TYPED_PAPERS
from passagemill.queries.rules_sql import (
    DISTINCT_ANSWERS,
    IN_CATEGORY,
    JOINED_CHUNKS,
    LATEST_ANSWERS,
    EXPECTED_ANSWERS,
    normalize_whitespace,
    truncate_context,
    nearest,
    paper_chunks,
    scores,
    with_passage_text,
)
from passagemill.queries.search_sql import QUESTION_NEIGHBOURS

CHUNKS_BY_LINE = f"""
select line_no, chunk_idx, id, title, authors, year, chunk
from ({paper_chunks(f"from ({WELL_TYPED_PAPERS}) where {IN_CATEGORY}", "line_no,")})"""

LATEST_PASSAGES = f"select id, chunk_idx, title, year, chunk from ({CURRENT_CHUNKS})"

# The answer text is excluded because it depends on the model.
SERVED_CONTEXTS = f"""
select ask_id, coalesce(ids, []) as point_ids, {truncate_context("joined", 6000)} as context
from question_log left join (
    select ask_id, list(point_id order by rank) as ids, {JOINED_CHUNKS} as joined
    from ({with_passage_text(nearest("from question_log", "ask_id"))}) group by ask_id
) using (ask_id)
where {normalize_whitespace("question")} <> ''"""

TOP_PASSAGES = (
    f"select question_id, rank, point_id, score, id from ({QUESTION_NEIGHBOURS})"
)

VERDICT_PAIRS = f"""
with latest as (
    select ask_id, arm, answer_id, score
    from ({LATEST_ANSWERS}) left join (
        select answer_id, score from ({scores(LATEST_ANSWERS)}) where metric = 'Overall'
    ) using (answer_id)
)
select ask_id, bare.answer_id as no_context_id, grounded.answer_id as with_context_id,
    bare.score as no_context, grounded.score as with_context,
    case sign(with_context - no_context)
        when 1 then 'with_context' when -1 then 'no_context' when 0 then 'tie' else 'undecided'
    end as winner
from (from latest where arm = 'no_context') bare
join (from latest where arm = 'with_context') grounded using (ask_id)"""

DAILY_SCORES = f"""
select make_timestamp(epoch_us(judged_at))::date as day, arm, metric,
    count(*) as n_scores, avg(score) as mean_score
from ({scores(DISTINCT_ANSWERS)}) group by all"""

FAILURE_BURSTS = f"""
with answers as ({DISTINCT_ANSWERS}),
failures as (
    select answer_model, 'answer' as stage, judged_at from answers where answer ^@ 'Error: '
    union all
    select answer_model, 'judge', judged_at from answers where evaluation ^@ 'Evaluation error:'
), gaps as (
    select *, epoch_us(judged_at) - epoch_us(lag(judged_at) over in_time) as gap
    from failures window in_time as (partition by answer_model, stage order by judged_at)
), bursts as (
    select *, count(*) filter (gap > 1800000000) over in_time as burst
    from gaps window in_time as (partition by answer_model, stage order by judged_at)
)
select answer_model, stage, min(judged_at) as first_at, max(judged_at) as last_at,
    count(*) as n_failures
from bursts group by answer_model, stage, burst"""

UNANSWERED_REQUESTS = f"""
select ask_id, arm, asked_at from ({EXPECTED_ANSWERS}) needed
where not exists (
    from judged_answers given
    where given.ask_id = needed.ask_id and given.arm = needed.arm and not answer ^@ 'Error: '
        and epoch_us(judged_at) - epoch_us(asked_at) between 0 and 600000000
)"""
