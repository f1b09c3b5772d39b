-- uses: daily_gains
with aged as (select *, (metric_date - platform_publish_date)::int as age from daily_gains)
select
    generated_video_id, platform, brand_id, platform_publish_date,
    if(count(*) >= 3, (sum(views_gain) filter (age <= 2))::bigint, null) as views_3d,
    if(count(*) >= 7, (sum(views_gain) filter (age <= 6))::bigint, null) as views_7d,
    if(count(*) >= 28, (sum(views_gain) filter (age <= 27))::bigint, null) as views_28d,
    min(age) filter (lifetime_views >= 1000) as days_to_1000
from aged
group by all
