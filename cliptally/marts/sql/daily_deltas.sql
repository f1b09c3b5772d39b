-- uses: daily_metrics
select
    snapshot_date, brand_id, channel_type, video_id,
    views - lag(views, 1, 0) over series as views,
    likes - lag(likes, 1, 0) over series as likes,
    comments - lag(comments, 1, 0) over series as comments,
    shares - lag(shares, 1, 0) over series as shares,
    reach - lag(reach, 1, 0) over series as reach,
    saved - lag(saved, 1, 0) over series as saved
from daily_metrics
window series as (partition by brand_id, channel_type, video_id order by snapshot_date)
