-- uses: video_dimension, cross_platform_totals
select
    source_video_id,
    count(*) as clips,
    count(*) filter (publish_status = 'published') as published_clips,
    count(*) filter (publish_status = 'failed') as failed_clips,
    sum(total_views)::bigint as total_views,
    first(generated_video_id order by total_views desc, generated_video_id) filter (total_views is not null)
        as best_video_id,
    max(total_views) as best_video_views
from video_dimension left join cross_platform_totals using (generated_video_id)
where source_video_id is not null
group by all
