select model_name, unnest(column_names) as column_name, kind, accepted
from (
    values
        ('content_type_daily', 'not_null', null,
            ['brand_id', 'owner_user_id', 'channel_id', 'metric_date', 'shorts_views', 'vod_views', 'live_views']),
        ('daily_insights', 'not_null', null,
            ['metric_date', 'generated_video_id', 'owner_user_id', 'brand_id', 'youtube_video_id',
            'completeness_status']),
        ('daily_gains', 'not_null', null,
            ['metric_date', 'brand_id', 'generated_video_id', 'platform', 'platform_video_id', 'canonical_publish_date',
             'completeness_status']),
        ('daily_metrics', 'not_null', null, ['snapshot_date', 'brand_id', 'channel_type', 'video_id']),
        ('daily_deltas', 'not_null', null, ['snapshot_date', 'brand_id', 'channel_type', 'video_id']),
        ('channel_growth', 'not_null', null, ['snapshot_date', 'brand_id', 'channel_type']),
        ('social_comments', 'not_null', null, ['comment_sk', 'platform', 'comment_id']),
        ('video_dimension', 'not_null', null, ['generated_video_id', 'brand_id']),
        ('performance_summary', 'not_null', null, ['youtube_video_id', 'effective_publish_at', 'brand_id']),
        ('video_lifecycle', 'not_null', null, ['video_id', 'snapshot_date', 'days_since_publish', 'brand_id']),
        ('social_comments', 'unique', null, ['comment_sk']),
        ('video_dimension', 'unique', null, ['generated_video_id']),
        ('performance_summary', 'unique', null, ['youtube_video_id']),
        ('daily_gains', 'accepted_values', ['complete', 'partial', 'pending'], ['completeness_status']),
        ('daily_insights', 'accepted_values', ['complete', 'partial', 'pending'], ['completeness_status']),
        ('daily_gains', 'accepted_values', ['youtube', 'instagram', 'facebook'], ['platform']),
        ('daily_metrics', 'accepted_values', ['youtube', 'instagram', 'facebook'], ['channel_type']),
        ('social_comments', 'accepted_values', ['youtube', 'instagram', 'facebook'], ['platform']),
        ('performance_summary', 'accepted_values', ['algorithm_driven', 'demand_driven', 'mixed'], ['discovery_label']),
        ('performance_summary', 'accepted_values', ['high', 'mid', 'low'], ['retention_tier'])
) as declared (model_name, kind, accepted, column_names)
