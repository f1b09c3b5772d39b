-- uses: latest_comments
with recursive comments as (
    select platform, comment_id, parent_id from latest_comments where platform is not null and comment_id is not null
),
descendants as (
    select
        platform, comment_id, comment_id as root_comment_id, 0 as depth, if(parent_id is null, 'root',
        'orphan') as ending
    from comments as child
    where not exists (
        from comments as parent where parent.platform = child.platform and parent.comment_id = child.parent_id
    )
    union all
    select child.platform, child.comment_id, root_comment_id, depth + 1, ending
    from descendants as parent
    join comments as child on child.platform = parent.platform and child.parent_id = parent.comment_id
),
sized as (select *, count(*) over (partition by platform, root_comment_id) as thread_size from descendants)
select platform, comment_id, root_comment_id, depth, ifnull(ending, 'cycle') as chain_end, thread_size
from comments left join sized using (platform, comment_id)
