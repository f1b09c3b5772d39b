select distinct on (id)
    id as generated_video_id, generated_title, generated_description, generated_excerpt, generated_transcript_full,
    created_at, updated_at
from generated_videos
order by id, updated_at desc nulls last, created_at desc nulls last
