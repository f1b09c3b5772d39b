with arrivals as (
    select *, 0 as arrived_in from video_snapshots
    union all by name
    select * exclude (loaded_at), dense_rank() over (order by loaded_at) as arrived_in from snapshot_updates
)
select distinct on (run, snapshot_date, channel_type, video_id) run, arrivals.* exclude (arrived_in)
from (select distinct arrived_in as run from arrivals) join arrivals on arrived_in <= run
order by arrived_in desc
