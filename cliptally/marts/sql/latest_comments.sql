-- uses: timed_comments
select distinct on (platform, comment_id)
    platform, comment_id, parent_id, thread_id, owner_user_id, author as commenter_name, text as comment_text,
    status as comment_status, moderation_flagged, moderation_reason, like_count, comment_url, comment_published_at,
    updated_at as comment_updated_at, moderation_checked_at, video_id as comment_video_id,
    instagram_media_id as comment_instagram_media_id, queue_id, video_title as source_video_title
from timed_comments
-- DuckDB puts nulls last in either direction.
order by
    updated_at desc, comment_published_at desc, parent_id desc, thread_id desc, video_id desc, instagram_media_id desc,
    queue_id desc, owner_user_id desc, video_title desc, author desc, text desc, status desc, comment_url desc,
    published_at desc, like_count desc, moderation_flagged desc, moderation_reason desc, moderation_checked_at desc
