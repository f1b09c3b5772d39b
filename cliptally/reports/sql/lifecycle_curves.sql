-- uses: lifecycle_enriched
select
    retention_tier, discovery_label, days_since_publish, count(*) as row_count, count(distinct video_id) as videos,
    avg(daily_views) as mean_views, median(daily_views) as median_views
from lifecycle_enriched
where daily_views is not null
group by all
