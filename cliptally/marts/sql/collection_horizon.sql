-- uses: pacific_day_snapshots
select
    brand_id, platform, max(metric_date) as collection_end_date, count(distinct platform_video_id) as videos_seen,
    (max(max(metric_date)) over () - max(metric_date))::int as days_behind
from pacific_day_snapshots
group by brand_id, platform
