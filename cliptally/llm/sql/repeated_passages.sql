with encoded as (select doc_id, encode(ifnull(text, '')) as data, octet_length(data) as n_bytes from documents),
bytes as (
    select
        doc_id, place, hex(data[place:place]) as byte,
        if(place + 399 <= n_bytes, md5_number(data[place:place + 399]), null) as window_digest
    from (select *, unnest(range(1, n_bytes + 1)) as place from encoded)
),
counted as (select *, count(window_digest) over (partition by window_digest) > 1 as opens_repeat from bytes),
covered as (
    select
        *,
        ifnull(place - max(if(opens_repeat, place, null)) over (partition by doc_id order by place) < 400, false)
            as is_removed
    from counted
),
runs as (
    select *, is_removed and not lag(is_removed, 1, false) over (partition by doc_id order by place) as opens_span
    from covered
)
select
    doc_id, n_bytes,
    count(*) filter (is_removed) as n_removed,
    count(*) filter (opens_span) as n_spans,
    sha256(unhex(ifnull(string_agg(byte, '' order by place) filter (not is_removed), ''))) as kept_sha256
from (select doc_id, n_bytes from encoded) left join runs using (doc_id)
group by doc_id, n_bytes
