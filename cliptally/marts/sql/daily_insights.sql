-- uses: video_dimension
with reports as (
    select *, 'retention' as feed from video_retention
    union all by name
    select * rename (views as amount, traffic_source_type as kind), 'traffic' as feed from traffic_sources
),
days as (
    select
        snapshot_date as metric_date,
        ifnull(max(generated_video_id) filter (feed = 'retention'), max(generated_video_id)) as generated_video_id,
        ifnull(max(owner_user_id) filter (feed = 'retention'), max(owner_user_id)) as owner_user_id,
        ifnull(max(brand_id) filter (feed = 'retention'), max(brand_id)) as brand_id,
        video_id as youtube_video_id,
        null::varchar as generated_title,
        max(views) as views,
        (sum(amount) filter (kind = 'SHORTS'))::bigint as shorts_feed_views,
        (sum(amount) filter (kind = 'YT_SEARCH'))::bigint as search_views,
        (sum(amount) filter (kind = 'SUBSCRIBER'))::bigint as subscriber_views,
        (sum(amount) filter (kind = 'NOTIFICATION'))::bigint as notification_views,
        (sum(amount) filter (kind = 'YT_CHANNEL'))::bigint as channel_page_views,
        (sum(amount) filter (kind = 'EXT_URL'))::bigint as external_views,
        (sum(amount) filter (
            kind not in ('SHORTS', 'YT_SEARCH', 'SUBSCRIBER', 'NOTIFICATION', 'YT_CHANNEL', 'EXT_URL')
        ))::bigint as other_views,
        sum(amount)::bigint as source_attributed_views,
        max(subscribers_gained) as subscribers_gained,
        max(average_view_percentage) as average_view_percentage,
        max(average_view_duration_seconds) as average_view_duration_seconds,
        if(count(views) = 0, 'pending', if(count(amount) = 0, 'partial', 'complete')) as completeness_status,
        max(fetched_at) as effective_at
    from reports
    group by snapshot_date, video_id
)
select days.* replace (clips.generated_title as generated_title)
from days left join video_dimension as clips using (generated_video_id, brand_id, youtube_video_id)
where days.generated_video_id is not null and days.owner_user_id is not null and days.brand_id is not null
