"""Brute-force DuckDB reference queries for the training-data results that SQL can express."""

from string import ascii_lowercase, ascii_uppercase


def _ascii_lower_sql(expr: str) -> str:
    return f"translate(coalesce({expr}, ''), '{ascii_uppercase}', '{ascii_lowercase}')"


TOP_INNER_PRODUCTS = """
with vectors as (
    select vec_id, list_transform(embedding, lambda x: floor(1024 * x::double)) as vector
    from embeddings where len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored as (
    select q.vec_id as query_id, v.vec_id, list_inner_product(q.vector, v.vector)::bigint as score
    from vectors q, vectors v where q.vec_id % 100 = 0 and q.vec_id <> v.vec_id
)
select query_id, row_number() over (partition by query_id order by score desc, vec_id)::int as rank,
    vec_id, score
from scored qualify rank <= 10"""

NEAR_DUPLICATE_CLASSES = rf"""
with recursive words as (
    select doc_id, regexp_extract_all({_ascii_lower_sql("text")}, '[^\x20\x09-\x0D]+') as w from documents
),
shingles as (
    select distinct doc_id, array_to_string(w[i:i + 3], ' ') as shingle
    from words, unnest(range(1, greatest(len(w) - 3, 1) + 1)) t(i) where len(w) > 0
),
sizes as (
    select doc_id, count(shingle) as n from words left join shingles using (doc_id) group by doc_id
),
links as (
    select a, b
    from (
        select x.doc_id as a, y.doc_id as b, count(*) as common
        from shingles x join shingles y using (shingle) group by all
    )
    join sizes p on p.doc_id = a join sizes q on q.doc_id = b
    where 100 * common >= 80 * (p.n + q.n - common)
),
reach as (
    select doc_id, doc_id as other from sizes
    union
    select doc_id, b from reach join links on other = a
)
select doc_id, n as n_shingles, min(other) as component_id, doc_id = min(other) as kept
from reach join sizes using (doc_id) group by doc_id, n"""

SECRET_COUNTS = r"""
select doc_id,
    len(list_filter(
        regexp_extract_all(
            body,
            '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)',
            2
        ),
        lambda found: length(found) >= 8
    )) as n_assign,
    len(list_filter(regexp_extract_all(body, 'AKIA[A-Z0-9]+'), lambda found: length(found) >= 16))
        as n_access,
    len(list_filter(regexp_extract_all(body, '[0-9a-f]+'), lambda found: length(found) >= 32))
        as n_hex
from (select doc_id, coalesce(text, '') as body from documents)"""

LICENSE_NAME_POSITIONS = rf"""
with words as (
    select doc_id, regexp_extract_all({_ascii_lower_sql("text")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') as w
    from documents
),
names(label, phrase) as (
    values ('gpl', ['gnu', 'general', 'public', 'license']), ('apache', ['apache', 'license']),
        ('cc-by', ['cc', 'by']), ('mit', ['mit', 'license'])
),
places as (
    select doc_id, label, i - 1 as word
    from (select *, unnest(w) as first, generate_subscripts(w, 1) as i from words)
    join names on first = phrase[1] and w[i:i + len(phrase) - 1] = phrase
)
select doc_id, len(w) as n_words, count(word) as n_base, min(word) as first_word,
    max(word) as last_word,
    coalesce(string_agg(distinct label, ',' order by label), '') as base_labels
from words left join places using (doc_id) group by doc_id, n_words"""

URL_RULE_MATCHES = f"""
with parsed as (
    select page_id, {_ascii_lower_sql("regexp_extract(url, '://([^/?#]*)', 1)")} as host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') as path
    from pages
),
rules(domain, prefix) as (
    values ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'), ('net', '/es/'),
        ('net', '/fr/')
)
select page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) as rule
from parsed left join rules on ends_with('.' || host, '.' || domain) and starts_with(path, prefix)
group by all"""
