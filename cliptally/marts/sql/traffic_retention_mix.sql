-- uses: stage_traffic
with categories as (
    select video_id, snapshot_date, source_category, sum(views)::bigint as views from stage_traffic group by all
),
days as (select video_id, snapshot_date, sum(views)::bigint as day_views from traffic_sources group by all),
watched as (select video_id, snapshot_date, max(columns('^average_view')) from video_retention group by all)
select
    categories.*, views / nullif(day_views, 0) as traffic_share, average_view_percentage, average_view_duration_seconds,
    (views * average_view_duration_seconds)::double as estimated_watch_seconds
from categories join days using (video_id, snapshot_date) left join watched using (video_id, snapshot_date)
