-- uses: social_comments
select
    brand_id, platform, timezone('America/Los_Angeles', timezone('UTC', comment_published_at))::date as metric_date,
    count(*) as comment_count,
    count(*) filter (is_reply) as reply_count,
    count(*) filter (moderation_flagged) as flagged_count,
    count(*) - count(moderation_flagged) as unchecked_count,
    count(*) filter (moderation_flagged) / nullif(count(moderation_flagged), 0) as flagged_rate,
    avg(date_diff('microsecond', comment_published_at, moderation_checked_at) / 3600e6)
        filter (moderation_checked_at >= comment_published_at) as mean_hours_to_check
from social_comments
group by all
