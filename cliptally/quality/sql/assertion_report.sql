-- uses: audit_repeated_keys, audit_gains_reconcile, audit_traffic_buckets, audit_engagement_rate
-- uses: audit_content_types, audit_weighted_retention, audit_traffic_mix
with counted (assertion_name, model_name, failures) as (
    select 'gains_unique', 'daily_gains', count(*) from audit_repeated_keys where model_name = 'daily_gains'
    union all
    select 'gains_non_negative', 'daily_gains', count(*) from daily_gains
    where least(views_gain, likes_gain, comments_gain) < 0
    union all
    select 'gains_reconcile', 'daily_gains', ifnull(sum(mismatches), 0)::bigint from audit_gains_reconcile
    union all
    select 'insights_unique', 'daily_insights', count(*) from audit_repeated_keys where model_name = 'daily_insights'
    union all
    select 'traffic_buckets', 'daily_insights', count(*) from audit_traffic_buckets
    union all
    select 'deltas_unique', 'daily_deltas', count(*) from audit_repeated_keys where model_name = 'daily_deltas'
    union all
    select 'engagement_rate', 'daily_metrics', count(*) from audit_engagement_rate
    union all
    select 'content_types', 'content_type_daily', count(*) from audit_content_types
    union all
    select 'weighted_retention', 'performance_summary', count(*) from audit_weighted_retention where not passed
    union all
    select 'traffic_mix', 'performance_summary', count(*) from audit_traffic_mix where not passed
)
select *, failures = 0 as passed from counted
