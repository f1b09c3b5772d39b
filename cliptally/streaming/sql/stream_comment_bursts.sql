-- uses: timed_comments
with events as (select distinct platform, video_id, comment_id, comment_published_at as posted_at from timed_comments),
marked as (
    select
        *, posted_at > lag(posted_at) over (partition by platform,
        video_id order by posted_at) + interval 30 minutes as breaks
    from events
    where columns(*) is not null
),
numbered as (
    select *, count(*) filter (breaks) over (partition by platform, video_id order by posted_at) as burst from marked
)
select platform, video_id, min(posted_at) as first_at, max(posted_at) as last_at, count(*) as comment_count
from numbered
group by platform, video_id, burst
having comment_count >= 3
