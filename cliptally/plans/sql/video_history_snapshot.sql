select distinct on (id)
    id, brand_id, source_video_id, source_channel_type, generation_status, publish_status,
    planned_publish_at, columns('published_at$'), primary_publish_platform, generated_title, created_at, updated_at,
    md5(concat_ws('|', id, updated_at)) as version_id, updated_at as valid_from, null::timestamp as valid_to
from generated_videos
order by id, updated_at desc nulls last, created_at desc nulls last
