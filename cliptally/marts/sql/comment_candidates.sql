-- uses: latest_comments, video_dimension
select [platform, comment_id] as comment_key, 'direct' as match_kind, clips.*
from latest_comments as comments join video_dimension as clips on comment_video_id = youtube_video_id
where platform = 'youtube'
union all
select [platform, comment_id] as comment_key, 'direct', clips.*
from latest_comments as comments join video_dimension as clips on comment_instagram_media_id = instagram_media_id
where platform = 'instagram'
union all
select [platform, comment_id] as comment_key, 'direct', clips.*
from latest_comments as comments join video_dimension as clips on comment_video_id = facebook_video_id
where platform = 'facebook'
union all
select [platform, comment_id] as comment_key, 'fallback', clips.*
from latest_comments as comments join video_dimension as clips on comment_video_id = source_video_id
where platform in ('instagram', 'facebook')
