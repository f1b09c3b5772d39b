-- uses: platform_publications, collection_horizon
with ages as (
    select *, unnest(range(collection_end_date - platform_publish_date + 1))::int as days_since_publish
    from platform_publications join collection_horizon using (brand_id, platform)
)
select
    generated_video_id, platform, platform_publish_date + days_since_publish as metric_date,
    brand_id, platform_video_id, platform_publish_date, days_since_publish
from ages
