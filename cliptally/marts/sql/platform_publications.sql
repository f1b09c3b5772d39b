-- uses: platform_times
select
    generated_video_id, platform, platform_video_id, brand_id, source_video_id, generated_title,
    youtube_video_id, instagram_media_id, facebook_video_id,
    timezone('America/Los_Angeles', timezone('UTC', platform_time))::date as platform_publish_date,
    min(platform_publish_date) over (partition by generated_video_id) as canonical_publish_date
from platform_times
where publish_status = 'published' and brand_id is not null and platform <> 'tiktok' and platform_time is not null
qualify platform_video_id is not null
