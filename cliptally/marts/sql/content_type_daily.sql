with kept as (
    select distinct on (brand_id, metric_date, kind) *, upper(creator_content_type) as kind
    from channel_content_types
    order by
        fetched_at desc nulls first, channel_id desc nulls first, views desc nulls last, owner_user_id desc nulls last
)
select
    brand_id, max(owner_user_id) as owner_user_id, max(channel_id) as channel_id, metric_date,
    ifnull(any_value(if(kind = 'SHORTS', views, null)), 0) as shorts_views,
    ifnull(any_value(if(kind = 'VIDEO_ON_DEMAND', views, null)), 0) as vod_views,
    ifnull(any_value(if(kind = 'LIVE_STREAM', views, null)), 0) as live_views,
    max(fetched_at) as effective_at
from kept
group by all
