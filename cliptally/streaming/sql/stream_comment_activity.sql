-- uses: timed_comments
select
    owner_user_id, platform, date_trunc('hour', comment_published_at) as hour_start,
    count(distinct comment_id) as comment_count, count(distinct comment_id) filter (moderation_flagged) as flagged_count
from timed_comments
where comment_published_at is not null and comment_id is not null
group by all
