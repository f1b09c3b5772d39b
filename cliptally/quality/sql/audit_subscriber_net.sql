select distinct
    channel_type, channel_id, snapshot_date, brand_id, subscribers_net,
    subscribers_gained - subscribers_lost as expected_net
from channel_subscribers
where subscribers_net <> expected_net
