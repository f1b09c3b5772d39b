-- uses: video_history
with numbered as (
    select
        *,
        row_number() over (partition by id order by valid_from)
            - row_number() over (partition by id, publish_status order by valid_from) as stay
    from video_history
),
stays as (select id, publish_status, stay, min(valid_from) as began from numbered group by all)
select
    earlier.publish_status as from_status, later.publish_status as to_status,
    count(*) as transitions, count(distinct earlier.id) as videos,
    avg(date_diff('microsecond', earlier.began, later.began) / 3600e6) as mean_hours,
    max(date_diff('microsecond', earlier.began, later.began) / 3600e6) as max_hours
from stays as earlier asof join stays as later on earlier.id = later.id and earlier.began < later.began
group by all
