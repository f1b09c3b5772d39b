with filled as (
    select 'generated_videos' as source_name, count(*) as row_count, count(columns(*)) from generated_videos
    union all by name
    select 'video_snapshots' as source_name, count(*) as row_count, count(columns(*)) from video_snapshots
    union all by name
    select 'channel_subscribers' as source_name, count(*) as row_count, count(columns(*)) from channel_subscribers
    union all by name
    select 'traffic_sources' as source_name, count(*) as row_count, count(columns(*)) from traffic_sources
    union all by name
    select 'video_retention' as source_name, count(*) as row_count, count(columns(*)) from video_retention
    union all by name
    select 'channel_content_types' as source_name, count(*) as row_count, count(columns(*)) from channel_content_types
    union all by name
    select 'comment_cache' as source_name, count(*) as row_count, count(columns(*)) from comment_cache
    union all by name
    select 'instagram_queue' as source_name, count(*) as row_count, count(columns(*)) from instagram_queue
)
select source_name, column_name, row_count, row_count - filled_count as null_count
from (unpivot filled on columns(* exclude (source_name, row_count)) into name column_name value filled_count)
