-- uses: subscriber_levels
select
    *,
    lag(subscriber_count) over channel as prev_subscriber_count,
    coalesce(subscribers_net, subscriber_count - prev_subscriber_count) as daily_subscriber_delta
from subscriber_levels
window channel as (partition by channel_type, channel_id order by snapshot_date)
