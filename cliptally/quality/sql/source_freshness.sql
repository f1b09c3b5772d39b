with newest (source_name, newest_load_at) as (
    select 'video_snapshots', max(effective_at) from video_snapshots
    union all select 'channel_subscribers', max(effective_at) from channel_subscribers
    union all select 'traffic_sources', timezone('UTC', max(fetched_at)) from traffic_sources
    union all select 'video_retention', timezone('UTC', max(fetched_at)) from video_retention
    union all select 'channel_content_types', timezone('UTC', max(fetched_at)) from channel_content_types
)
select
    *,
    date_diff('microsecond', newest_load_at, timestamp '2025-03-19 20:00:00') / 3600e6 as age_hours,
    case when age_hours is null or age_hours > 48 then 'error' when age_hours > 25 then 'warn' else 'pass' end as status
from newest
