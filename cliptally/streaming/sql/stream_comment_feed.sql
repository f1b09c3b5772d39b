-- uses: social_comments
select
    platform, comment_id, comment_sk, is_reply, commenter_name, comment_text, comment_status, moderation_flagged,
    like_count, comment_published_at, comment_updated_at, generated_video_id, brand_id, generated_title
from social_comments
