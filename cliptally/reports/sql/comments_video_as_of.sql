-- uses: social_comments, video_history
select
    platform, comment_id, comment_published_at, generated_video_id,
    valid_from, versions.publish_status as status_at_comment, versions.generated_title as title_at_comment
from social_comments
left join video_history as versions
    on generated_video_id = id and valid_from <= comment_published_at and ifnull(valid_to > comment_published_at, true)
