-- uses: platform_times
with delays as (
    select brand_id, platform, date_diff('microsecond', planned_publish_at, platform_time) / 60e6 as minutes
    from platform_times
    where publish_status = 'published' and minutes is not null
)
select
    brand_id, platform, count(*) as publications,
    count(*) filter (minutes < 0) as early_count, count(*) filter (minutes > 60) as late_count,
    median(minutes) as median_delay_minutes, max(minutes) as max_delay_minutes
from delays
group by all
