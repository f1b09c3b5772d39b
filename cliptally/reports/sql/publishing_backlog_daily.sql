-- uses: video_history
select midnight::date as as_of_date, brand_id, publish_status, count(*) as videos
from generate_series(timestamp '2024-10-20', timestamp '2025-03-19', interval 1 day) as days (midnight)
join video_history on valid_from <= midnight and (valid_to is null or valid_to > midnight)
group by all
