-- uses: daily_gains
with owned as (
    select daily_gains.*, owner_user_id, unnest(['platform', 'brand', 'owner', 'all']) as level
    from daily_gains left join brands on brand_id = id
)
select
    date_trunc('month', metric_date)::date as month_start,
    level,
    if(level <> 'all', owner_user_id, null) as owner_user_id,
    if(level in ('platform', 'brand'), brand_id, null) as brand_id,
    if(level = 'platform', platform, null) as platform,
    sum(views_gain)::bigint as views_gain, sum(likes_gain)::bigint as likes_gain,
    sum(comments_gain)::bigint as comments_gain,
    count(distinct generated_video_id) filter (views_gain > 0) as active_videos
from owned
group by all
