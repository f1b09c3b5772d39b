-- uses: video_dimension, platform_times
with recursive links as (
    select distinct one.generated_video_id as clip, other.generated_video_id as neighbour
    from platform_times as one join platform_times as other using (platform, platform_video_id)
),
reachable (generated_video_id, clip) as (
    select generated_video_id, generated_video_id from video_dimension
    union
    select generated_video_id, neighbour from reachable join links using (clip)
)
select generated_video_id, min(clip) as group_id, count(*) as group_size from reachable group by all
