with millionths as (
    select
        *,
        if(views > 5, views, null) as weight,
        (average_view_percentage::decimal(38, 6) * 1000000)::hugeint as percentage,
        (average_view_duration_seconds::decimal(38, 6) * 1000000)::hugeint as duration
    from video_retention
),
hundredths as (
    select
        video_id,
        (sum(weight * percentage) // (10000 * sum(weight) filter (percentage is not null)))::bigint as percentage,
        (sum(weight * duration) // (10000 * sum(weight) filter (duration is not null)))::bigint as duration,
        sum(subscribers_gained)::bigint as total_subs_gained,
        count(*) filter (average_view_percentage > 100) > 0 as ever_looped
    from millionths
    group by all
)
select
    video_id,
    round(percentage * 0.01, 1)::decimal(18, 1) as avg_retention_pct,
    round(duration * 0.01, 1)::decimal(18, 1) as avg_duration_sec,
    total_subs_gained,
    ever_looped,
    ['low', 'mid', 'high'][1 + (avg_retention_pct > 50)::int + (avg_retention_pct > 75)::int] as retention_tier
from hundredths
