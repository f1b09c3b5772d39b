-- uses: launch_window_views, platform_times
with timed as (
    select platform, views_7d, timezone('America/Los_Angeles', timezone('UTC', platform_time)) as local_time
    from launch_window_views join platform_times using (generated_video_id, platform)
    where views_7d is not null
)
select
    platform, isodow(local_time)::int as publish_weekday, hour(local_time)::int as publish_hour,
    count(*) as publications, avg(views_7d) as mean_views_7d, median(views_7d) as median_views_7d
from timed
group by all
