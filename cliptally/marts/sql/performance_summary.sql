-- uses: lifetime_traffic_mix, weighted_retention
with records as (
    select *, youtube_video_id as video_id, try_cast(raw_plan_entry_json as json) as plan
    from generated_videos
    where publish_status = 'published' and youtube_video_id is not null
),
counted as (
    select video_id, last(views order by snapshot_date) as newest_views, count(*) as readings
    from video_snapshots
    where channel_type = 'youtube'
    group by all
)
select
    youtube_video_id, generated_title, ifnull(youtube_published_at, planned_publish_at) as effective_publish_at,
    brand_id,
    round(
        try_cast(plan ->> 'end' as decimal(37, 20)) - try_cast(plan ->> 'start' as decimal(37, 20)), 1
    )::decimal(18, 1) as video_duration_sec,
    ifnull(newest_views, 0) as total_views,
    coalesce(columns('^(algorithm|search|external|channel|subscriber|other)_views$'), 0),
    algorithm_pct, search_pct, subscriber_pct, ifnull(discovery_label, 'mixed') as discovery_label,
    avg_retention_pct, avg_duration_sec, total_subs_gained, ifnull(ever_looped, false) as ever_looped,
    ifnull(readings, 0) as days_with_data, retention_tier
from records
left join counted using (video_id)
left join lifetime_traffic_mix using (video_id)
left join weighted_retention using (video_id)
