select distinct on (id)
    id as generated_video_id, brand_id, source_video_id, publish_status, primary_publish_platform,
    youtube_video_id, instagram_media_id, facebook_video_id, tiktok_video_id, planned_publish_at, published_at,
    youtube_published_at, instagram_published_at, facebook_published_at, tiktok_published_at,
    generated_title, created_at, updated_at
from generated_videos
order by id, updated_at desc nulls last, created_at desc nulls last
