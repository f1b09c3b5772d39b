with readings as (
    select
        snapshot_date, brand_id, channel_type, video_id, impressions,
        if(views is null and channel_type = 'instagram', impressions, views) as views,
        comments, likes, shares, reach, saved, stats_source
    from video_snapshots
)
select
    *,
    views as primary_exposure,
    likes + comments + shares + saved as engagement_count,
    if(views <> 0, engagement_count / views, null) as engagement_rate
from readings
