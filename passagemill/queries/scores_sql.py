"""DuckDB reference SQL for the verdict and report queries."""

from passagemill.queries.rules_sql import (
    DISTINCT_ANSWERS,
    LATEST_ANSWERS,
    LOGGED_HITS,
    EXPECTED_ANSWERS,
    SUCCESSFUL_ANSWERS,
    normalize_whitespace,
    nearest_cells,
    score_pairs,
    scores,
    with_passage_text,
    tokenize_words,
)

_REPORT_VERDICTS = """
with reports as (
    select report_id, saved_at,
        json_extract(case when json_valid(body) then body end, '$[*]') as results
    from report_files
), results as (
    select report_id, saved_at, generate_subscripts(results, 1)::int as position,
        unnest(results) as result
    from reports
)
select report_id, saved_at, position, arm,
    if(json_type(result, '$.question') = 'VARCHAR', result ->> '$.question', null) as question,
    if(json_type(result, path) = 'VARCHAR', result ->> path, null) as evaluation
from results, (
    select arm, '$.' || arm || '.evaluation' as path
    from unnest(['no_context', 'with_context']) arms(arm)
)"""


def _numbered_scores(verdicts_sql: str) -> str:
    return f"""
    select answer_id, metric, ask_id, arm,
        row_number() over (partition by answer_id order by place)::int as metric_pos, score
    from ({scores(verdicts_sql)})"""


PARSED_SCORES = _numbered_scores(DISTINCT_ANSWERS)

SCORE_COMPARISON = f"""
with latest as ({_numbered_scores(LATEST_ANSWERS)})
select ask_id, metric, bare.metric_pos, bare.score as no_context,
    coalesce(grounded.score, 0) as with_context
from (from latest where arm = 'no_context') bare
left join (from latest where arm = 'with_context') grounded using (ask_id, metric)"""

VERDICT_ERRORS = f"""
with summed as (
    select answer_id, evaluation,
        ['Relevance', 'Accuracy', 'Completeness', 'Clarity', 'Overall'] as expected,
        coalesce(list(metric) filter (metric is not null), []) as scored,
        coalesce(list(metric) filter (score not between 1 and 5), []) as outside
    from ({DISTINCT_ANSWERS}) left join ({PARSED_SCORES}) using (answer_id)
    group by answer_id, evaluation
)
select answer_id,
    case
        when coalesce(evaluation, '') = '' then 'absent'
        when starts_with(evaluation, 'Evaluation error:') then 'failed'
        when len(scored) = 0 then 'no_scores'
        when not list_has_all(scored, expected) then 'incomplete'
        when list_has_any(outside, expected) then 'out_of_range'
        when not list_has_all(expected, scored) then 'extra_metric'
    end as fault,
    list_filter(expected, lambda m: not list_contains(scored, m)) as missing
from summed where fault is not null"""

MEAN_SCORES = f"""
select answer_model, metric,
    count(*) filter (arm = 'no_context') as n_no_context,
    count(*) filter (arm = 'with_context') as n_with_context,
    avg(score) filter (arm = 'no_context') as mean_no_context,
    avg(score) filter (arm = 'with_context') as mean_with_context,
    mean_with_context - mean_no_context as lift
from ({scores(LATEST_ANSWERS)}) where arm in ('no_context', 'with_context')
group by answer_model, metric"""

WIN_RATES = f"""
select metric, count(*) as n_pairs, count(*) filter (lift > 0) as wins,
    count(*) filter (lift = 0) as ties, count(*) filter (lift < 0) as losses,
    wins / n_pairs as win_rate, avg(lift) as mean_lift
from ({score_pairs(SUCCESSFUL_ANSWERS)}) group by metric"""

NESTED_RESULTS = f"""
with latest as (
    select ask_id, arm, struct_pack(answer, evaluation) as result from ({LATEST_ANSWERS})
)
select ask_id, question, bare.result as no_context, grounded.result as with_context
from question_log
left join (from latest where arm = 'no_context') bare using (ask_id)
left join (from latest where arm = 'with_context') grounded using (ask_id)"""

PENDING_CALLS = f"""
select ask_id, arm,
    case
        when answer_id is null then 'no_answer'
        when starts_with(answer, 'Error: ') then 'answer_failed'
        when coalesce(evaluation, '') = '' then 'no_verdict'
        when starts_with(evaluation, 'Evaluation error:') then 'verdict_failed'
    end as reason,
    if(reason in ('no_answer', 'answer_failed'), 'answer', 'judge') as next_call, answer_id
from ({EXPECTED_ANSWERS}) left join ({LATEST_ANSWERS}) using (ask_id, arm)
where reason is not null"""

ANSWER_ATTRIBUTION = f"""
with overlaps_by_hit as (
    select ask_id, arm, said, rank, point_id,
        coalesce(list_intersect(said, {tokenize_words("chunk")}), []) as shared
    from (select *, list_distinct({tokenize_words("answer")}) as said {SUCCESSFUL_ANSWERS})
    left join ({with_passage_text(LOGGED_HITS)}) using (ask_id)
)
select ask_id, arm, max(len(said))::int as n_words,
    len(list_distinct(flatten(list(shared))))::int as n_supported,
    first(point_id order by len(shared) desc, rank) filter (len(shared) > 0) as best_point_id,
    max(len(shared))::int as n_best
from overlaps_by_hit group by ask_id, arm"""

REPORT_SCORES = f"""
select *, avg(no_context) over in_report as no_context_mean,
    avg(with_context) over in_report as with_context_mean
from (
    select report_id, position, metric, question,
        max(score) filter (arm = 'no_context') as no_context,
        max(score) filter (arm = 'with_context') as with_context
    from ({scores(_REPORT_VERDICTS)}) group by all
)
window in_report as (partition by report_id, metric)"""

REPORT_REGRESSIONS = f"""
select question, report_id, overall, lag(report_id) over history as previous_report_id,
    lag(overall) over history as previous_overall
from (
    select question, report_id, saved_at, avg(score) as overall
    from ({scores(_REPORT_VERDICTS)})
    where arm = 'with_context' and metric = 'Overall' and question is not null group by all
)
window history as (partition by question order by saved_at, report_id)
qualify overall < previous_overall"""

OVERALL_SCORE_VARIABILITY = f"""
select lower({normalize_whitespace("q.question")}) as question, arm, count(*) as n_scores,
    avg(score) as mean_overall, stddev_samp(score) as stddev_overall,
    min(score) as min_overall, max(score) as max_overall
from question_log q join ({scores(LATEST_ANSWERS)}) using (ask_id)
where metric = 'Overall' and {normalize_whitespace("q.question")} <> ''
group by 1, 2 having n_scores >= 2"""

OVERALL_PAIRS = f"from ({score_pairs()}) where metric = 'Overall'"

TOPIC_LIFTS = f"""
select cell_id, count(*) as n_asks, count(lift) as n_pairs,
    avg(with_context) as mean_with_context, avg(lift) as mean_lift
from ({nearest_cells("from question_log", "ask_id", "query_vector")})
left join ({OVERALL_PAIRS}) using (ask_id)
group by cell_id"""

# Max-min formula for isotonic regression: the fit at i is the maximum over start <= i of the
# minimum over end >= i of the mean from start to end.
BENEFIT_CURVE = f"""
with steps as (
    select top_score, count(*) as n_asks, count(*) filter (lift > 0) as n_wins,
        sum(n_asks) over (order by top_score) as asks_so_far,
        sum(n_wins) over (order by top_score) as wins_so_far
    from (select ask_id, max(score) as top_score from search_hits group by ask_id)
    join ({OVERALL_PAIRS}) using (ask_id)
    group by top_score
), spans as (
    select b.*,
        min((b.wins_so_far - a.wins_so_far + a.n_wins) / (b.asks_so_far - a.asks_so_far + a.n_asks))
            over (partition by a.top_score order by b.top_score desc) as least_mean
    from steps a join steps b on a.top_score <= b.top_score
)
select top_score, n_asks, n_wins, max(least_mean) as win_chance from spans group by all"""
