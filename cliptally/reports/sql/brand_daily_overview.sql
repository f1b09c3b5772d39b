-- uses: daily_gains, content_type_daily, distinct_channel_growth, comment_moderation_daily
with gains as (
    select
        brand_id, metric_date,
        sum(views_gain)::bigint as views_gain,
        (sum(views_gain) filter (platform = 'youtube'))::bigint as youtube_views_gain
    from daily_gains
    group by all
),
growth as (
    select brand_id, snapshot_date as metric_date, sum(daily_subscriber_delta)::bigint as subscriber_delta
    from distinct_channel_growth
    group by all
),
comments as (
    select brand_id, metric_date, sum(comment_count)::bigint as posted from comment_moderation_daily group by all
)
select
    brand_id, metric_date, views_gain, youtube_views_gain, shorts_views, vod_views, live_views, subscriber_delta,
    ifnull(posted, 0) as new_comments
from gains
full join content_type_daily using (brand_id, metric_date)
full join growth using (brand_id, metric_date)
full join comments using (brand_id, metric_date)
where brand_id is not null and metric_date is not null
