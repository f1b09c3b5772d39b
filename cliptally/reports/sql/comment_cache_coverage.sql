-- uses: daily_gains, social_comments
with reported as (
    select generated_video_id, platform, brand_id, arg_max(lifetime_comments, metric_date) as reported_comments
    from daily_gains
    group by all
)
select reported.*, count(comment_sk) as cached_comments, count(comment_sk) / nullif(reported_comments, 0) as coverage
from reported left join social_comments using (generated_video_id, platform)
group by generated_video_id, platform, reported.brand_id, reported_comments
