-- uses: daily_gains
with complete as (from daily_gains where completeness_status = 'complete')
select
    generated_video_id, platform, today.metric_date, today.brand_id, today.views_gain,
    count(*) as baseline_days, avg(earlier.views_gain) as baseline_mean
from complete as today join complete as earlier using (generated_video_id, platform)
where today.metric_date - earlier.metric_date between 1 and 7 and today.views_gain >= 50
group by all
having count(*) >= 4 and today.views_gain * count(*) > 3 * sum(earlier.views_gain)
