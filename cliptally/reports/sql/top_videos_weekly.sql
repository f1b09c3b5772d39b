-- uses: daily_gains
with weekly as (
    select
        brand_id, date_trunc('week', metric_date)::date as week_start, generated_video_id, generated_title,
        sum(views_gain)::bigint as views_gain
    from daily_gains
    group by all
),
ranked as (
    select
        *, (row_number() over (partition by brand_id, week_start order by views_gain desc,
        generated_video_id))::int as place
    from weekly
    where views_gain > 0
)
select
    now.brand_id, now.week_start, now.place, now.generated_video_id, now.generated_title, now.views_gain,
    earlier.place as previous_place
from ranked as now
left join ranked as earlier
    on earlier.generated_video_id = now.generated_video_id and earlier.week_start = now.week_start - 7
where now.place <= 10
