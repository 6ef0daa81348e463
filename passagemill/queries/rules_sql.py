"""DuckDB SQL fragments shared by several queries."""

WHITESPACE = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]"
LINE_BREAK = r"[\x{0a}-\x{0d}\x{1c}-\x{1e}\x{85}\x{2028}\x{2029}]"
PAYLOAD_COLUMNS = (
    "payload.id, payload.title, payload.authors, payload.year, payload.chunk"
)
IN_CATEGORY = "contains(categories, 'cs.AI')"
BLANK_LINE = "chr(10) || chr(10)"


def normalize_whitespace(text: str) -> str:
    """Return SQL that trims text and collapses internal whitespace."""
    return f"trim(regexp_replace(coalesce({text}, ''), '{WHITESPACE}+', ' ', 'g'), ' ')"


def strip(text: str) -> str:
    """Return SQL that removes leading and trailing whitespace."""
    return f"regexp_replace({text}, '^{WHITESPACE}+|{WHITESPACE}+$', '', 'g')"


def split_sentences(text: str) -> str:
    """Return SQL that splits text into a list of sentences."""
    delimited = rf"regexp_replace({normalize_whitespace(text)}, '([.!?]) ', '\1' || chr(10), 'g')"
    return f"list_filter(string_split({delimited}, chr(10)), lambda s: s <> '')"


def retained_sentences(text: str) -> str:
    """Return SQL that lists the sentences longer than 20 characters."""
    return f"list_filter({split_sentences(text)}, lambda s: length(s) > 20)"


def tokenize_words(text: str) -> str:
    """Return SQL that tokenizes text into a list of lowercase words."""
    return rf"regexp_extract_all(lower({text}), '[\p{{L}}\p{{N}}]+')"


def with_word_counts(source_sql: str, text: str, output_col: str) -> str:
    """Return SQL that adds the stub encoder's hashed word-count vector as ``output_col``."""
    buckets = f"list_transform({tokenize_words(text)}, lambda w: ('0x' || md5(w)[1:8])::bigint % 384)"
    return f"""
    select * exclude (counts),
        list_transform(range(384), lambda i: coalesce(counts[i], 0))::float[] as {output_col}
    from (select *, list_histogram({buckets}) as counts from ({source_sql}))"""


def passages(source_sql: str, text_col: str) -> str:
    """Return SQL that explodes text into one row per two-sentence ``chunk``, with ``chunk_idx``."""
    return f"""
    select * exclude (kept, start), (start // 2)::int as chunk_idx,
        array_to_string(kept[start:start + 1], ' ') as chunk
    from (
        select *, unnest(range(1, len(kept) + 1, 2)) as start
        from (select * exclude ({text_col}), {retained_sentences(text_col)} as kept from ({source_sql}))
        where len(kept) >= 2
    )"""


YEAR = "case when update_date <> '' then split_part(update_date, '-', 1) else 'unknown' end"


def paper_chunks(papers_sql: str, extra_cols: str = "") -> str:
    """Return SQL that chunks the abstracts of raw papers and normalizes their metadata."""
    cleaned_sql = f"""
        select {extra_cols} coalesce(id, '') as id, {normalize_whitespace("title")} as title,
            {normalize_whitespace("authors")} as authors, {YEAR} as year, abstract
        from ({papers_sql})"""
    return passages(cleaned_sql, "abstract")


CURRENT_RECORDS = """
    select * from papers where id <> ''
    qualify row_number() over (
        partition by id
        order by update_date desc, abstract desc, title desc, authors desc, categories desc
    ) = 1"""


def is_finite_vector(vector: str) -> str:
    """Return a SQL predicate that checks a vector is non-null and has only finite values."""
    return f"coalesce(len(list_filter({vector}, lambda x: isfinite(x))) = len({vector}), false)"


def is_valid_vector(vector: str) -> str:
    """Return a SQL predicate that checks a vector has exactly 384 values, all finite."""
    return f"({is_finite_vector(vector)} and len({vector}) = 384)"


def usable(vector: str) -> str:
    """Return a SQL predicate that checks a vector is valid and nonzero."""
    return f"({is_valid_vector(vector)} and len(list_filter({vector}, lambda x: x <> 0)) > 0)"


def usable_vector_or_null(vector: str) -> str:
    """Return SQL that casts a usable vector to double precision and yields null otherwise."""
    return f"(case when {usable(vector)} then {vector} end)::double[]"


def nearest(
    queries_sql: str,
    query_key: str,
    points_sql: str = "from points",
    k: int = 7,
    ties: str = "point_id",
) -> str:
    """Return brute-force k-NN SQL that selects the query key, ``ties`` columns, ``score`` and ``rank``."""
    return f"""
    from (
        select *, row_number() over (partition by {query_key} order by score desc, {ties})::int as rank
        from (
            select {query_key}, {ties}, round(list_cosine_similarity(q.v, p.v), 6) as score
            from (select {query_key}, {usable_vector_or_null("query_vector")} as v from ({queries_sql})) q,
                (select {ties}, {usable_vector_or_null("vector")} as v from ({points_sql})) p
        )
        where score is not null
    )
    where rank <= {k}"""


def nearest_cells(source_sql: str, key: str, vector: str, n_cells: int = 1) -> str:
    """Return SQL for each row's key and the ``cell_id``, ``score`` and ``rank`` of its nearest centroids."""
    queries_sql = f"select {key}, {vector} as query_vector from ({source_sql})"
    centroids_sql = "select cell_id, centre as vector from index_cells"
    return nearest(queries_sql, key, centroids_sql, n_cells, "cell_id")


LATEST_VALID_WRITES = f"""
    select * from point_writes where {is_valid_vector("vector")}
    qualify row_number() over (partition by point_id order by sent_at desc, write_id desc) = 1"""

MERGED_POINTS = f"""
    with winners as ({LATEST_VALID_WRITES})
    select point_id, vector, payload, write_id from winners
    union all
    select point_id, vector, payload, null from points anti join winners using (point_id)"""

LOGGED_HITS = """
    select ask_id, point_id, score,
        row_number() over (partition by ask_id order by score desc, point_id)::int as rank
    from (select ask_id, point_id, max(score) as score from search_hits group by all)
    qualify rank <= 7"""


def with_passage_text(hits_sql: str) -> str:
    """Return SQL that joins hits to their payload fields, dropping points without text."""
    return f"""
    select h.*, {PAYLOAD_COLUMNS} from ({hits_sql}) h join points using (point_id) where payload.chunk <> ''"""


def truncate_context(text: str, max_chars: int) -> str:
    """Return SQL that truncates a long context to ``max_chars`` plus '...' and maps null to ''."""
    return f"if(length({text}) > {max_chars}, left({text}, {max_chars}) || '...', coalesce({text}, ''))"


JOINED_CHUNKS = f"string_agg(chunk, {BLANK_LINE} order by rank)"
LOGGED_CONTEXTS = f"""
    select ask_id, {JOINED_CHUNKS} as joined, count(*) as n_chunks
    from ({with_passage_text(LOGGED_HITS)}) group by ask_id"""

DISTINCT_ANSWERS = "select distinct * from judged_answers"
LATEST_ANSWERS = """
    select * from judged_answers
    qualify row_number() over (partition by ask_id, arm order by answer_id desc) = 1"""
SUCCESSFUL_ANSWERS = f"from ({LATEST_ANSWERS}) where not starts_with(answer, 'Error: ')"


def scores(verdicts_sql: str) -> str:
    """Return SQL that parses each distinct row's ``evaluation`` into ``metric`` and ``score`` rows."""
    pattern = rf"'^{WHITESPACE}*- ([\p{{L}}\p{{N}}_]+): ([0-9])/5'"
    return f"""
    select * exclude (digit, line_at), arg_max(digit, line_at)::int as score, min(line_at) as place
    from (
        select * exclude (line), regexp_extract(line, {pattern}, 1) as metric,
            regexp_extract(line, {pattern}, 2) as digit
        from (
            select * exclude (lines), unnest(lines) as line,
                generate_subscripts(lines, 1) as line_at
            from (
                select *, regexp_split_to_array(evaluation, '{LINE_BREAK}') as lines
                from ({verdicts_sql})
            )
        )
        where regexp_matches(line, {pattern})
    )
    group by all"""


def score_pairs(verdicts_sql: str = LATEST_ANSWERS) -> str:
    """Return SQL that pairs the scores of each request and metric scored in both arms.

    Each row has the ``no_context`` and ``with_context`` scores and their difference, ``lift``.
    """
    return f"""
    select ask_id, metric,
        max(score) filter (arm = 'no_context') as no_context,
        max(score) filter (arm = 'with_context') as with_context,
        with_context - no_context as lift
    from ({scores(verdicts_sql)}) group by ask_id, metric having lift is not null"""


EXPECTED_ANSWERS = f"""
    select ask_id, asked_at, question, unnest(['no_context', 'with_context']) as arm
    from question_log where {normalize_whitespace("question")} <> ''"""
