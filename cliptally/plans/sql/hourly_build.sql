-- uses: marts_full_refresh, column_test_report, assertion_report
with checked as (
    select model_name, count(*) filter (not passed) as failed_checks
    from (from column_test_report union all by name from assertion_report)
    group by all
),
upstream (model_name, needed) as (
    values
        ('daily_gains', 'video_dimension'),
        ('daily_insights', 'video_dimension'),
        ('daily_deltas', 'daily_metrics'),
        ('performance_summary', 'daily_metrics'),
        ('video_lifecycle', 'daily_metrics'),
        ('video_lifecycle', 'daily_deltas')
),
skipped as (select model_name from upstream where needed in (select model_name from checked where failed_checks > 0))
select model_name, if(failed_checks > 0, 'failed', 'passed') as status, row_count, failed_checks
from checked join marts_full_refresh using (model_name) anti join skipped using (model_name)
union select model_name, 'skipped', null, null from skipped
union select 'video_history', 'passed', count(distinct id), 0 from generated_videos
