"""DuckDB reference SQL for the corpus queries."""

from passagemill.queries.rules_sql import (
    IN_CATEGORY,
    YEAR,
    normalize_whitespace,
    paper_chunks,
    split_sentences,
    retained_sentences,
)

_RETAINED_SENTENCES = (
    f"select {retained_sentences('abstract')} as kept from papers where {IN_CATEGORY}"
)

NORMALIZED_PAPERS = f"""
select coalesce(id, '') as id, {normalize_whitespace("title")} as title, {normalize_whitespace("abstract")} as abstract,
    {normalize_whitespace("authors")} as authors, {normalize_whitespace("categories")} as categories, {YEAR} as year
from papers"""

SENTENCES = f"""
select *, length(sentence) > 20 as kept
from (
    select id, (generate_subscripts(parts, 1) - 1)::int as sentence_idx, unnest(parts) as sentence
    from (select coalesce(id, '') as id, {split_sentences("abstract")} as parts from papers)
)"""

PAPER_CHUNKS = paper_chunks(f"from papers where {IN_CATEGORY}")

STAGE_COUNTS = f"""
unpivot (
    select (select count(*) from papers) as papers,
        count(*) as filtered,
        count(*) filter (len(kept) >= 2) as chunked_papers,
        coalesce(sum((len(kept) + 1) // 2) filter (len(kept) >= 2), 0)::bigint as chunks,
        (chunks + 63) // 64 as embed_batches,
        (chunks + 99) // 100 as upload_batches
    from ({_RETAINED_SENTENCES})
) on columns(*) into name stage value n_rows"""

CHUNK_SIZE_STATS = f"""
with sizes as (select unnest([1, 2, 3, 4]) as chunk_size),
starts as (
    select *, unnest(range(1, len(kept) + 1, chunk_size)) as start
    from ({_RETAINED_SENTENCES}), sizes where len(kept) >= 2
),
parts as (select chunk_size, kept[start:start + chunk_size - 1] as part from starts)
select chunk_size, count(part) as n_chunks, count(*) filter (len(part) < chunk_size) as n_partial,
    avg(length(array_to_string(part, ' '))) as mean_chars,
    max(length(array_to_string(part, ' ')))::int as max_chars
from sizes left join parts using (chunk_size) group by chunk_size"""

CATEGORY_COUNTS = f"""
with coded as (select *, string_split({normalize_whitespace("categories")}, ' ') as codes from papers)
select category, count(*) filter (list_contains(codes, category)) as n_listed,
    count(*) as n_matched, count(distinct id) as n_ids
from (select distinct unnest(codes) as category from coded)
join coded on contains(categories, category)
where category <> ''
group by category"""
