select distinct on (brand_id, platform, platform_video_id, metric_date)
    brand_id, channel_type as platform, video_id as platform_video_id,
    ifnull(timezone('America/Los_Angeles', timezone('UTC', effective_at))::date, snapshot_date) as metric_date,
    if(views is null and channel_type = 'instagram', impressions, views) as lifetime_views,
    likes as lifetime_likes, comments as lifetime_comments, stats_source, effective_at
from video_snapshots
where brand_id is not null and channel_type in ('youtube', 'instagram', 'facebook')
order by effective_at desc nulls last, snapshot_date desc
