-- uses: gains_by_metric
with readings as (
    select *, counter < lag(counter) over series as fell, (sum(gain) over series)::bigint as gained
    from gains_by_metric
    where counter is not null
    window series as (partition by generated_video_id, platform, metric order by metric_date)
),
falls as (
    select generated_video_id, platform, metric, min(metric_date) filter (fell) as first_fall_date
    from readings
    group by all
)
select
    generated_video_id, platform, metric, count(*) as readings_checked, first_fall_date,
    arg_max(counter, metric_date) as checked_value, sum(gain)::bigint as checked_gain,
    count(*) filter (gained is distinct from counter) as mismatches
from readings join falls using (generated_video_id, platform, metric)
where first_fall_date is null or metric_date < first_fall_date
group by all
