-- uses: performance_summary
with totals as (select video_id, sum(views)::bigint as traffic_total_views from traffic_sources group by all)
select
    video_id, traffic_total_views,
    list_sum([algorithm_views, search_views, external_views, channel_views, subscriber_views, other_views])::bigint
        as bucket_views,
    (
        abs(traffic_total_views - bucket_views) > 1
        or len([p for p in [algorithm_pct, search_pct, subscriber_pct] if p not between 0 and 100.5]) > 0
        or (traffic_total_views = 0 and bucket_views > 0)
    ) is not true as passed
from performance_summary join totals on youtube_video_id = video_id
