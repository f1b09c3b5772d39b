-- uses: metrics_by_run
with marks as (select run + 1 as run, max(snapshot_date) as since from metrics_by_run group by all)
select distinct on (snapshot_date, brand_id, channel_type, video_id) metrics_by_run.* exclude (run)
from metrics_by_run left join marks using (run)
where since is null or snapshot_date >= since
order by run desc
