-- uses: daily_deltas, planned_youtube_records, performance_summary
with scores as (
    select distinct
        youtube_video_id as video_id, avg_retention_pct, retention_tier, discovery_label,
        total_views as video_total_views
    from performance_summary
)
select
    video_id, snapshot_date, publish_date, (snapshot_date - publish_date)::int as days_since_publish,
    views as daily_views, brand_id, generated_title, scores.* exclude (video_id)
from daily_deltas join planned_youtube_records using (video_id) left join scores using (video_id)
where channel_type = 'youtube' and snapshot_date >= publish_date
