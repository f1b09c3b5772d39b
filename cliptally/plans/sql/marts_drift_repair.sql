-- uses: snapshot_source_merge
with video_snapshots as (from snapshot_source_merge),
contents (model_name, mart_date, views) as (
    select 'daily_metrics', snapshot_date, views from {{daily_metrics}}
    union all select 'daily_deltas', snapshot_date, views from {{daily_deltas}}
    union all select 'video_lifecycle', snapshot_date, daily_views from {{video_lifecycle}}
    union all select 'daily_gains', metric_date, views_gain from {{daily_gains}}
    union all select 'performance_summary', null, total_views from {{performance_summary}}
)
select model_name, mart_date, count(*) as row_count, sum(views)::bigint as views_total from contents group by all
