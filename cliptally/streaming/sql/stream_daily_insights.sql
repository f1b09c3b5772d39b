with watched as (
    select snapshot_date, video_id, max(columns(['views', 'average_view_percentage', 'fetched_at']))
    from video_retention
    group by all
),
attributed as (
    select
        snapshot_date, video_id, sum(views)::bigint as source_attributed_views,
        (sum(views) filter (traffic_source_type = 'SHORTS'))::bigint as shorts_feed_views, max(fetched_at) as fetched_at
    from traffic_sources
    group by all
)
select
    snapshot_date as metric_date, video_id as youtube_video_id,
    views, average_view_percentage, source_attributed_views, shorts_feed_views,
    if(views is null, 'pending', if(source_attributed_views is null, 'partial', 'complete')) as completeness_status,
    greatest(watched.fetched_at, attributed.fetched_at) as effective_at
from watched full join attributed using (snapshot_date, video_id)
