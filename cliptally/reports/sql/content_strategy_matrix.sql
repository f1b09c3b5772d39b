-- uses: performance_summary
select
    brand_id, discovery_label, retention_tier, ever_looped,
    count(*) as videos, sum(total_views)::bigint as total_views, sum(total_subs_gained)::bigint as subs_gained,
    1000 * sum(total_subs_gained) / nullif(sum(total_views) filter (total_subs_gained is not null), 0)
        as subs_per_1000_views
from (select distinct on (brand_id, youtube_video_id) * from performance_summary)
group by all
