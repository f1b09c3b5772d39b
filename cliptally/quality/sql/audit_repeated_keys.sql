-- uses: daily_gains, daily_insights, daily_deltas
with keys (model_name, metric_date, brand_id, platform, video_id, generated_video_id) as (
    select 'daily_gains', metric_date, brand_id, platform, null, generated_video_id from daily_gains
    union all select 'daily_insights', metric_date, null, null, null, generated_video_id from daily_insights
    union all select 'daily_deltas', snapshot_date, brand_id, channel_type, video_id, null from daily_deltas
)
select *, count(*) as row_count from keys group by all having row_count > 1
