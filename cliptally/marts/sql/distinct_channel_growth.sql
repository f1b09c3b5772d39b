-- uses: subscriber_levels
select *, coalesce(subscribers_net, subscriber_count - lag(subscriber_count) over channel) as daily_subscriber_delta
from (select distinct * from subscriber_levels)
window channel as (partition by channel_type, channel_id order by snapshot_date)
