-- uses: daily_metrics_incremental, metrics_by_run
with rebuilt as (select * exclude (run) from metrics_by_run qualify run = max(run) over ()),
differences as (
    select *, 'stored' as side from (from daily_metrics_incremental except from rebuilt)
    union all
    select *, 'rebuilt' from (from rebuilt except from daily_metrics_incremental)
),
keys as (
    select snapshot_date, if(count(*) = 2, 'both', any_value(side)) as sides
    from differences
    group by snapshot_date, brand_id, channel_type, video_id
)
select
    snapshot_date,
    count(*) filter (sides = 'rebuilt') as missing_rows,
    count(*) filter (sides = 'both') as outdated_rows,
    count(*) filter (sides = 'stored') as leftover_rows
from keys
group by all
