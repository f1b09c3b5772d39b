-- uses: timed_comments
select
    platform, comment_id, published_at, comment_published_at,
    case
        when ifnull(trim(published_at, ' '), '') = '' then 'missing'
        when comment_published_at is null then 'invalid'
        else 'parsed'
    end as parse_status
from timed_comments
