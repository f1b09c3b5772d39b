-- uses: daily_insights
select
    brand_id, metric_date,
    count(*) filter (completeness_status = 'complete') as complete_count,
    count(*) filter (completeness_status = 'partial') as partial_count,
    count(*) filter (completeness_status = 'pending') as pending_count,
    sum(views)::bigint as views,
    (sum(ifnull(source_attributed_views, 0)) filter (views is not null))::bigint as attributed_views,
    attributed_views / nullif(sum(views), 0) as coverage
from daily_insights
group by brand_id, metric_date
