-- uses: marts_full_refresh
select if(starts_with(model_name, 'stage_'), 'staging', 'marts') as schema_name, * from marts_full_refresh
union all select 'staging', 'stage_videos', 'view', count(*) from generated_videos
union all select 'staging', 'stage_snapshots', 'view', count(*) from video_snapshots
union all select 'staging', 'stage_subscribers', 'view', count(*) from channel_subscribers
union all select 'staging', 'stage_comments', 'view', count(*) from comment_cache
