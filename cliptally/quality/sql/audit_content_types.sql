-- uses: content_type_daily
select brand_id, metric_date, count(*) as row_count, min(least(shorts_views, vod_views, live_views)) as lowest_views
from content_type_daily
group by all
having row_count > 1 or lowest_views < 0
