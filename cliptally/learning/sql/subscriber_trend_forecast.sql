-- uses: subscriber_levels
with dated as (
    select
        *, max(snapshot_date) over (partition by channel_type, channel_id) as last_date, snapshot_date - last_date as x
    from (select distinct * from subscriber_levels where subscriber_count is not null)
)
select
    channel_type, channel_id, last_date, count(*) as points,
    covar_pop(subscriber_count, x) / var_pop(x) as daily_trend,
    greatest(avg(subscriber_count) + daily_trend * (30 - avg(x)), 0) as forecast_count
from dated
where x >= -27
group by channel_type, channel_id, last_date
having points >= 7
