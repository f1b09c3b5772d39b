-- uses: snapshot_source_merge, daily_gains
with video_snapshots as (from snapshot_source_merge)
select
    generated_video_id, platform, metric_date,
    case when earlier.platform is null then 'added' when later.platform is null then 'removed' else 'changed' end
        as change_kind,
    earlier.views_gain as old_views_gain, later.views_gain as new_views_gain,
    earlier.completeness_status as old_status, later.completeness_status as new_status
from daily_gains as earlier full join {{daily_gains}} as later using (generated_video_id, platform, metric_date)
where earlier is distinct from later
