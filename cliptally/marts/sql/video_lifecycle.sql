-- uses: daily_deltas, planned_youtube_records
select
    video_id, snapshot_date, publish_date, (snapshot_date - publish_date)::int as days_since_publish,
    views as daily_views, brand_id
from daily_deltas join planned_youtube_records using (video_id)
where channel_type = 'youtube' and snapshot_date >= publish_date
