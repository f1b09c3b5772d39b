-- uses: daily_gains
with days as (
    select
        *,
        min(metric_date) over publication as first_day,
        max(metric_date) over publication as last_day,
        metric_date
            - (row_number() over (partition by generated_video_id, platform, has_snapshot order by metric_date))::int
            as stretch
    from daily_gains
    window publication as (partition by generated_video_id, platform)
)
select
    generated_video_id, platform, min(metric_date) as gap_start, max(metric_date) as gap_end, count(*) as gap_days,
    case
        when gap_start = first_day and gap_end = last_day then 'never_read'
        when gap_start = first_day then 'leading'
        when gap_end = last_day then 'trailing'
        else 'inner'
    end as gap_kind,
    brand_id
from days
where not has_snapshot
group by generated_video_id, platform, brand_id, first_day, last_day, stretch
