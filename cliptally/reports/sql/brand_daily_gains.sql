-- uses: daily_gains
select
    brand_id, platform, metric_date,
    sum(views_gain)::bigint as views_gain, sum(likes_gain)::bigint as likes_gain,
    sum(comments_gain)::bigint as comments_gain,
    count(*) as publications,
    count(*) filter (completeness_status = 'complete') as complete_count,
    count(*) filter (completeness_status = 'partial') as partial_count,
    count(*) filter (completeness_status = 'pending') as pending_count
from daily_gains
group by all
