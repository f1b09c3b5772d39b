-- uses: publication_calendar, pacific_day_snapshots, platform_publications, instagram_permalinks
with days as (
    select *, readings.metric_date is not null as has_snapshot
    from publication_calendar
    left join pacific_day_snapshots as readings using (brand_id, platform, platform_video_id, metric_date)
),
counters as (
    select
        generated_video_id, platform, metric_date, days_since_publish,
        unnest([1, 2, 3]) as counter, unnest([lifetime_views, lifetime_likes, lifetime_comments]) as value
    from days
),
compared as (
    select
        *,
        lag(value ignore nulls) over series as previous,
        if(value is null, null, greatest(value - ifnull(previous, 0), 0)) as gain,
        days_since_publish - lag(if(value is null, null, days_since_publish), 1, 0 ignore nulls) over series > 1
            as is_stale
    from counters
    window series as (partition by generated_video_id, platform, counter order by metric_date)
),
judged as (
    select
        generated_video_id, platform, metric_date,
        list(gain order by counter) as gains,
        arg_min(if(previous is null, 'zero_at_publication', 'previous_snapshot'), counter)
            filter (value is not null or previous is not null) as baseline,
        if(count(value) < 3, 'pending', if(bool_or(is_stale), 'partial', 'complete')) as completeness_status
    from compared
    group by all
)
select
    metric_date, brand_id, generated_video_id, source_video_id, generated_title, platform, platform_video_id,
    youtube_video_id, instagram_media_id, facebook_video_id, instagram_permalink,
    canonical_publish_date, platform_publish_date, lifetime_views, lifetime_likes, lifetime_comments,
    gains[1] as views_gain, gains[2] as likes_gain, gains[3] as comments_gain,
    if(has_snapshot, ifnull(baseline, 'missing'), null) as baseline_kind,
    completeness_status, has_snapshot, stats_source, effective_at
from days
join judged using (generated_video_id, platform, metric_date)
join platform_publications using (generated_video_id, platform, brand_id, platform_video_id, platform_publish_date)
left join instagram_permalinks using (brand_id, instagram_media_id)
