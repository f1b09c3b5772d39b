-- uses: performance_summary
with lengths as (
    select youtube_video_id as video_id, max(video_duration_sec) as video_duration_sec
    from performance_summary
    group by all
)
select
    video_id, snapshot_date, video_duration_sec, average_view_duration_seconds, average_view_percentage,
    100 * average_view_duration_seconds::double / video_duration_sec as implied_percentage
from video_retention join lengths using (video_id)
where video_duration_sec > 0
    and 100 * average_view_duration_seconds::decimal(30, 6)
        not between (average_view_percentage::decimal(30, 6) - 5) * video_duration_sec
        and (average_view_percentage::decimal(30, 6) + 5) * video_duration_sec
