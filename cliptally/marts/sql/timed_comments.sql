with trimmed as (select *, trim(published_at, ' ') as time_text from comment_cache)
select
    * exclude (time_text),
    case
        when time_text not like '0000%' and regexp_full_match(
            time_text, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:?\d\d)?)?'
        )
        then try_cast(regexp_extract(time_text, '^.{10}(.[0-9:.]+)?') as timestamp)
    end as comment_published_at
from trimmed
