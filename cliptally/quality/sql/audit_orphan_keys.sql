with used (source_name, column_name, missing_value) as (
    select 'generated_videos', 'brand_id', brand_id from generated_videos
    union all select 'video_snapshots', 'brand_id', brand_id from video_snapshots
    union all select 'channel_subscribers', 'brand_id', brand_id from channel_subscribers
    union all select 'traffic_sources', 'video_id', video_id from traffic_sources
    union all select 'video_retention', 'video_id', video_id from video_retention
    union all select 'video_snapshots', 'video_id', video_id from video_snapshots where channel_type = 'youtube'
),
known (column_name, missing_value) as (
    select 'brand_id', id from brands union all select 'video_id', youtube_video_id from generated_videos
)
select *, count(*) as row_count
from used anti join known using (column_name, missing_value)
where missing_value is not null
group by all
