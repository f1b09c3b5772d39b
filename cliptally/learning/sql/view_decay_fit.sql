-- uses: daily_gains
with observed as (
    select generated_video_id, platform, ln(1 + (metric_date - platform_publish_date)) as x, ln(1 + views_gain) as y
    from daily_gains
    where completeness_status = 'complete'
)
select
    generated_video_id, platform, count(*) as points,
    covar_pop(y, x) / var_pop(x) as slope,
    avg(y) - slope * avg(x) as intercept,
    exp(intercept + slope * ln(31)) - 1 as fitted_views_day_30
from observed
group by generated_video_id, platform
having points >= 7
