-- uses: video_dimension
select
    *,
    unnest(['youtube', 'instagram', 'facebook', 'tiktok']) as platform,
    unnest([youtube_video_id, instagram_media_id, facebook_video_id, tiktok_video_id]) as platform_video_id,
    unnest([youtube_published_at, instagram_published_at, facebook_published_at, tiktok_published_at]) as platform_time
from video_dimension
