-- uses: daily_metrics
select
    *,
    lag(snapshot_date) over series as previous_date,
    greatest(lifetime_views - lag(lifetime_views, 1, 0) over series, 0) as views_gain
from (
    select distinct channel_type, video_id, snapshot_date, views as lifetime_views
    from daily_metrics
    where views is not null
)
window series as (partition by channel_type, video_id order by snapshot_date)
