-- uses: latest_comments, comment_candidates
with best_kind as (
    select distinct on (comment_key) comment_key, match_kind as kind, count(*) as candidates
    from comment_candidates
    group by comment_key, match_kind
    order by match_kind = 'direct' desc
)
select
    platform, ifnull(kind, 'unmatched') as match_kind, count(*) as comment_count,
    count(*) filter (candidates > 1) as ambiguous_count, ifnull(max(candidates), 0) as max_candidates
from latest_comments left join best_kind on comment_key is not distinct from [platform, comment_id]
group by all
