-- uses: daily_gains
select
    generated_video_id, platform, metric_date,
    arg_max(lifetime_views, metric_date) over so_far as filled_views,
    arg_max(lifetime_likes, metric_date) over so_far as filled_likes,
    arg_max(lifetime_comments, metric_date) over so_far as filled_comments,
    max(metric_date) filter (lifetime_views is not null) over so_far as views_read_on,
    max(metric_date) filter (lifetime_likes is not null) over so_far as likes_read_on,
    max(metric_date) filter (lifetime_comments is not null) over so_far as comments_read_on
from daily_gains
window so_far as (partition by generated_video_id, platform order by metric_date)
