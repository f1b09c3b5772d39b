-- uses: daily_metrics
select snapshot_date, brand_id, channel_type, video_id, engagement_rate
from daily_metrics
where engagement_rate not between 0 and 1
