-- uses: daily_gains
with publications as (
    select generated_video_id, brand_id, canonical_publish_date, platform, arg_max(lifetime_views, metric_date) as views
    from daily_gains
    group by all
)
select
    generated_video_id, brand_id, canonical_publish_date,
    max(views) filter (platform = 'youtube') as youtube_views,
    max(views) filter (platform = 'instagram') as instagram_views,
    max(views) filter (platform = 'facebook') as facebook_views,
    sum(views)::bigint as total_views,
    first(platform order by views desc, list_position(['youtube', 'instagram', 'facebook'], platform))
        filter (views is not null) as best_platform
from publications
group by all
