-- uses: stage_traffic
select distinct on (snapshot_date, video_id, traffic_source_type) *
from stage_traffic
-- DuckDB puts nulls last in either direction.
order by fetched_at desc, views desc, generated_video_id desc, owner_user_id desc, brand_id desc
