-- uses: snapshots_by_run, planned_youtube_records
with deltas as (
    select *, views - lag(views, 1, 0) over (partition by run, brand_id, video_id order by snapshot_date) as daily_views
    from snapshots_by_run
    where channel_type = 'youtube'
),
candidates as (from deltas join planned_youtube_records using (video_id) where snapshot_date >= publish_date),
marks as (select run + 1 as run, max(snapshot_date) - 3 as since from candidates group by all)
select
    video_id, snapshot_date, publish_date, (snapshot_date - publish_date)::int as days_since_publish, daily_views,
    brand_id
from candidates left join marks using (run)
where since is null or snapshot_date >= since
qualify run = max(run) over (partition by video_id, snapshot_date)
