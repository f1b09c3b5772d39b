-- uses: latest_comments, comment_candidates
with best as (
    select distinct on (comment_key) *
    from comment_candidates
    order by match_kind = 'direct' desc, updated_at desc nulls last, generated_video_id desc
)
select
    md5(concat(platform, '|', comment_id)) as comment_sk,
    platform, comment_id, parent_id, thread_id, parent_id is not null as is_reply,
    comments.* exclude (platform, comment_id, parent_id, thread_id),
    generated_video_id, brand_id, source_video_id, youtube_video_id, instagram_media_id, facebook_video_id,
    publish_status, planned_publish_at, published_at as video_published_at, generated_title
from latest_comments as comments left join best on comment_key is not distinct from [platform, comment_id]
