-- uses: distinct_channel_growth
with weeks as (
    select
        channel_type, channel_id, date_trunc('week', snapshot_date)::date as week_start, count(*) as days_observed,
        sum(daily_subscriber_delta)::bigint as net_change, arg_max(subscriber_count, snapshot_date) as closing_count
    from distinct_channel_growth
    group by all
),
openings as (select channel_type, channel_id, week_start + 7 as week_start, closing_count as opening_count from weeks)
select weeks.*, (closing_count - opening_count) / nullif(opening_count, 0) as growth_rate
from weeks left join openings using (channel_type, channel_id, week_start)
