-- uses: performance_summary, weighted_retention
select
    youtube_video_id, summary.avg_retention_pct, summary.avg_duration_sec,
    expected.avg_retention_pct as expected_retention_pct, expected.avg_duration_sec as expected_duration_sec,
    [summary.avg_retention_pct, summary.avg_duration_sec]
        is not distinct from [expected_retention_pct, expected_duration_sec] as passed
from performance_summary as summary join weighted_retention as expected on youtube_video_id = video_id
