-- uses: daily_gains
select
    generated_video_id, platform, unnest(['views', 'likes', 'comments']) as metric, metric_date,
    unnest([views_gain, likes_gain, comments_gain]) as gain,
    unnest([lifetime_views, lifetime_likes, lifetime_comments]) as counter
from daily_gains
