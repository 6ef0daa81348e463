"""DuckDB reference SQL for the validation queries that do not require a model."""

from passagemill.queries.rules_sql import SUCCESSFUL_ANSWERS, score_pairs

LENGTH_ADJUSTED_LIFTS = f"""
with answers as ({SUCCESSFUL_ANSWERS} and answer <> ''),
ratios as (
    select ask_id,
        log2(
            max(length(answer)) filter (arm = 'with_context')
            / max(length(answer)) filter (arm = 'no_context')
        ) as doublings
    from answers group by ask_id
)
select metric, count(*) as n_pairs, avg(lift) as mean_lift,
    covar_pop(lift, doublings) / nullif(var_pop(doublings), 0) as lift_per_doubling,
    mean_lift - lift_per_doubling * avg(doublings) as adjusted_lift
from ({score_pairs("from answers")}) join ratios using (ask_id)
group by metric"""
