with captures as (select distinct * from video_captures),
first_captures as (select distinct on (id) * from captures order by id, captured_at),
openings as (
    from first_captures
    union
    from captures as later
    where updated_at is not null
        and id in (select id from first_captures where updated_at is not null)
        and not exists (
            from captures as earlier
            where earlier.id = later.id and earlier.captured_at < later.captured_at
                and earlier.updated_at >= later.updated_at
        )
)
select
    * exclude (captured_at),
    md5(concat_ws('|', id, updated_at)) as version_id,
    updated_at as valid_from,
    lead(updated_at) over (partition by id order by captured_at) as valid_to
from openings
