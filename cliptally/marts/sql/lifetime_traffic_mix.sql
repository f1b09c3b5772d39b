-- uses: stage_traffic
with sums as (
    select
        video_id,
        sum(views)::bigint as traffic_total_views,
        ifnull((sum(views) filter (source_category = 'feed_algorithm'))::bigint, 0) as algorithm_views,
        ifnull((sum(views) filter (source_category = 'organic_search'))::bigint, 0) as search_views,
        ifnull((sum(views) filter (source_category = 'organic_external'))::bigint, 0) as external_views,
        ifnull((sum(views) filter (source_category = 'organic_channel'))::bigint, 0) as channel_views,
        ifnull((sum(views) filter (source_category = 'subscriber'))::bigint, 0) as subscriber_views,
        ifnull((sum(views) filter (source_category = 'other'))::bigint, 0) as other_views,
        nullif(sum(views), 0) as total
    from stage_traffic
    group by all
)
select
    * exclude (total),
    round((10000 * algorithm_views // total)::bigint * 0.01, 1)::decimal(18, 1) as algorithm_pct,
    round((10000 * search_views // total)::bigint * 0.01, 1)::decimal(18, 1) as search_pct,
    round((10000 * subscriber_views // total)::bigint * 0.01, 1)::decimal(18, 1) as subscriber_pct,
    case
        when (10 * algorithm_views - 7 * total) * total > 0 then 'algorithm_driven'
        when (10 * (search_views + external_views) - 3 * total) * total > 0 then 'demand_driven'
        else 'mixed'
    end as discovery_label
from sums
