-- uses: video_lifecycle, channel_growth, daily_gains, daily_insights, performance_summary
-- uses: content_type_daily, social_comments, stage_retention, video_content
select 'video_dimension' as model_name, 'table' as kind, count(*) as row_count from video_dimension
union all select 'daily_metrics', 'table', count(*) from daily_metrics
union all select 'daily_deltas', 'table', count(*) from daily_deltas
union all select 'video_lifecycle', 'table', count(*) from video_lifecycle
union all select 'channel_growth', 'table', count(*) from channel_growth
union all select 'daily_gains', 'table', count(*) from daily_gains
union all select 'daily_insights', 'table', count(*) from daily_insights
union all select 'performance_summary', 'table', count(*) from performance_summary
union all select 'content_type_daily', 'table', count(*) from content_type_daily
union all select 'social_comments', 'table', count(*) from social_comments
union all select 'stage_traffic', 'view', count(*) from stage_traffic
union all select 'stage_retention', 'view', count(*) from stage_retention
union all select 'video_content', 'view', count(*) from video_content
