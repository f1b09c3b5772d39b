with recursive worded as (
    select
        doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
        ) as words
    from documents
),
placed as (select doc_id, len(words) as n_words, unnest(words) as word, unnest(range(len(words))) as place from worded),
shingles as (
    select distinct
        doc_id,
        concat_ws(' ', word, lead(word, 1) over own, lead(word, 2) over own, lead(word, 3) over own) as shingle
    from placed
    window own as (partition by doc_id order by place)
    qualify place <= greatest(n_words - 4, 0)
),
sized as (select *, count(*) over (partition by doc_id) as n_shingles from shingles),
links as (
    select one.doc_id, other.doc_id as partner
    from sized as one join sized as other on one.shingle = other.shingle and one.doc_id <> other.doc_id
    group by one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
    having 100 * count(*) >= 85 * (one.n_shingles + other.n_shingles - count(*))
),
reached as (
    select doc_id, doc_id as origin from documents
    union
    select partner, origin from reached join links using (doc_id)
)
select
    doc_id,
    (select count(*) from shingles where shingles.doc_id = reached.doc_id) as n_shingles,
    min(origin) as component_id,
    (select count(*) from links where links.doc_id = reached.doc_id) as n_links
from reached
group by doc_id
