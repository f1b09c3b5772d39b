select distinct on (brand_id, instagram_media_id) brand_id, instagram_media_id, permalink as instagram_permalink
from instagram_queue
where instagram_media_id is not null
order by updated_at desc nulls last, id desc nulls first, permalink desc nulls last
