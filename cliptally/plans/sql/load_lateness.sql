-- uses: metrics_by_run
with loaded as (
    select distinct snapshot_date, channel_type, video_id, dense_rank() over (order by loaded_at) as run
    from snapshot_updates
),
before_run as (select * replace (run + 1 as run) from metrics_by_run),
marks as (select run, max(snapshot_date) as newest_before from before_run group by all),
counts as (
    select
        channel_type, greatest(newest_before - snapshot_date, 0)::int as days_late,
        count(*) filter (earlier.run is null) as new_readings,
        count(*) filter (earlier.run is not null and earlier is distinct from later) as revised_readings,
        count(*) filter (earlier is not distinct from later) as unchanged_readings
    from loaded
    left join marks using (run)
    join metrics_by_run as later using (run, snapshot_date, channel_type, video_id)
    left join before_run as earlier using (run, snapshot_date, channel_type, video_id)
    group by all
)
select
    *,
    sum(new_readings + revised_readings) over (partition by channel_type order by days_late)
        / nullif(sum(new_readings + revised_readings) over (partition by channel_type), 0) as share_caught
from counts
