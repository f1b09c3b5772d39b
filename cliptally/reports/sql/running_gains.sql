-- uses: gains_by_metric
with marked as (
    select *, counter < lag(counter ignore nulls) over in_order as fell
    from gains_by_metric
    window in_order as (partition by generated_video_id, platform, metric order by metric_date)
)
select
    generated_video_id, platform, metric, metric_date, gain,
    (sum(gain) over series)::bigint as cumulative_gain,
    (sum(gain) over (series range interval 6 days preceding))::bigint as gain_7d,
    (sum(gain) over (series range interval 27 days preceding))::bigint as gain_28d,
    count(*) filter (fell) over series as corrections
from marked
window series as (partition by generated_video_id, platform, metric order by metric_date)
