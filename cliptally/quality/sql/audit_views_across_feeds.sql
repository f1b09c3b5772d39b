-- uses: daily_deltas
with traffic as (select video_id, snapshot_date, sum(views)::bigint as traffic_views from traffic_sources group by all),
retention as (select video_id, snapshot_date, max(views)::bigint as retention_views from video_retention group by all),
counters as (
    select video_id, snapshot_date, sum(views)::bigint as snapshot_views
    from daily_deltas
    where channel_type = 'youtube'
    group by all
),
compared as (
    select *, [traffic_views, retention_views, snapshot_views] as figures
    from traffic full join retention using (video_id, snapshot_date) left join counters using (video_id, snapshot_date)
)
select
    * exclude (figures),
    if(list_count(figures) >= 2, list_max(figures) - list_min(figures), null) as spread,
    case
        when spread is null then 'incomplete'
        when spread > 5 and 10 * spread > list_max(figures) then 'mismatch'
        else 'ok'
    end as status
from compared
