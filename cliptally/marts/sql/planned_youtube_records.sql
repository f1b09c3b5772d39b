select youtube_video_id as video_id, planned_publish_at::date as publish_date, generated_title
from generated_videos
where publish_status = 'published'
