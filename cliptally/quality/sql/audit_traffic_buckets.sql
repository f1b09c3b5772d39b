-- uses: daily_insights
select
    metric_date, youtube_video_id, generated_video_id, source_attributed_views,
    list_sum([
        0, shorts_feed_views, search_views, subscriber_views, notification_views, channel_page_views, external_views,
        other_views
    ])::bigint as bucket_views
from daily_insights
where source_attributed_views <> bucket_views
