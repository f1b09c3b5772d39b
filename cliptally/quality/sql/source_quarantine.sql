-- uses: audit_engagement_rate, video_dimension
with firsts (source_name, outcome) as (
    select 'generated_videos', if(brand_id is null, 'missing_value', 'accepted') from video_dimension
    union all
    select 'video_snapshots', case
        when brand_id is null then 'missing_value'
        when channel_type not in ('youtube', 'instagram', 'facebook') then 'unknown_platform'
        when is_implausible then 'out_of_range'
        else 'accepted' end
    from (select distinct * from video_snapshots)
    left join (select distinct snapshot_date, channel_type, video_id, true as is_implausible from audit_engagement_rate)
        using (snapshot_date, channel_type, video_id)
    union all
    select 'channel_subscribers', if(brand_id is null, 'missing_value', 'accepted')
    from (select distinct * from channel_subscribers)
    union all
    select 'traffic_sources', case
        when traffic_source_type is null then 'missing_value' when views < 0 then 'out_of_range' else 'accepted' end
    from (select distinct * from traffic_sources)
    union all
    select 'channel_content_types', case
        when brand_id is null or owner_user_id is null or channel_id is null or metric_date is null then 'missing_value'
        when views < 0 then 'out_of_range'
        else 'accepted' end
    from (select distinct * from channel_content_types)
    union all
    select 'comment_cache', case
        when platform is null or comment_id is null then 'missing_value'
        when platform not in ('youtube', 'instagram', 'facebook') then 'unknown_platform'
        else 'accepted' end
    from (select distinct * from comment_cache)
    union all select 'video_retention', 'accepted' from (select distinct * from video_retention)
    union all select 'instagram_queue', 'accepted' from (select distinct * from instagram_queue)
),
totals (source_name, row_count) as (
    select 'generated_videos', count(*) from generated_videos
    union all select 'video_snapshots', count(*) from video_snapshots
    union all select 'channel_subscribers', count(*) from channel_subscribers
    union all select 'traffic_sources', count(*) from traffic_sources
    union all select 'channel_content_types', count(*) from channel_content_types
    union all select 'comment_cache', count(*) from comment_cache
    union all select 'video_retention', count(*) from video_retention
    union all select 'instagram_queue', count(*) from instagram_queue
)
select source_name, outcome, count(*) as row_count from firsts group by all
union all
select source_name, 'repeat', row_count - count(*) from totals join firsts using (source_name)
group by source_name, row_count
having row_count > count(*)
