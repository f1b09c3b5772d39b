select
    snapshot_date, channel_type, channel_id, channel_name, brand_id, stats_source,
    coalesce(subscriber_count_exact, subscriber_count, subscriber_count_api_rounded) as subscriber_count,
    subscribers_gained, subscribers_lost, subscribers_net
from channel_subscribers
