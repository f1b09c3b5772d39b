-- uses: column_tests, video_lifecycle, channel_growth, daily_gains, daily_insights, performance_summary
-- uses: content_type_daily, social_comments
with records as (
    select 'video_dimension' as model_name, to_json(mart) as record from video_dimension as mart
    union all select 'daily_metrics', to_json(mart) from daily_metrics as mart
    union all select 'daily_deltas', to_json(mart) from daily_deltas as mart
    union all select 'video_lifecycle', to_json(mart) from video_lifecycle as mart
    union all select 'channel_growth', to_json(mart) from channel_growth as mart
    union all select 'daily_gains', to_json(mart) from daily_gains as mart
    union all select 'daily_insights', to_json(mart) from daily_insights as mart
    union all select 'performance_summary', to_json(mart) from performance_summary as mart
    union all select 'content_type_daily', to_json(mart) from content_type_daily as mart
    union all select 'social_comments', to_json(mart) from social_comments as mart
),
counted as (
    select model_name, column_name, kind, accepted, record ->> column_name as value, count(*) as row_count
    from column_tests join records using (model_name)
    group by all
)
select * exclude (accepted)
from counted
where case kind
    when 'not_null' then value is null
    when 'unique' then value is not null and row_count > 1
    else not list_contains(accepted, value)
end
