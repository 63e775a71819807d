"""DuckDB reference queries for the corpus jobs expressible in SQL, covering their full output or its leading columns."""

_WORDS_EXPR = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_EXPR = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_STRIPPED_LINE_EXPR = (
    r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"
)
_NUMBERED_ROWS_CTE = f"""
numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS text, {_WORDS_EXPR.format("text")} AS words
    FROM documents
),
lines AS (
    SELECT row, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT row, doc_id, string_split(text, chr(10)) AS parts FROM numbered)
)"""


def _windows_cte(width: int) -> str:
    ngram_expr = " || ' ' || ".join(
        f"unnest(words[{offset + 1}:])" for offset in range(width)
    )
    return f"""
windows AS (
    FROM (SELECT row, {ngram_expr} AS phrase, generate_subscripts(words, 1) AS place FROM numbered)
    WHERE phrase IS NOT NULL
)"""


LINE_DEDUP = f"""
WITH {_NUMBERED_ROWS_CTE},
keyed AS (
    SELECT *, coalesce(doc_id, 9223372036854775807) AS owner, {_LOWER_EXPR.format(_STRIPPED_LINE_EXPR)} AS key FROM lines
),
judged AS (SELECT *, length(key) >= 10 AND owner > min(owner) OVER (PARTITION BY key) AS is_dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_dropped), '')) AS kept_sha256
FROM judged GROUP BY row, doc_id
"""

SUBSTRING_DEDUP = f"""
WITH {_NUMBERED_ROWS_CTE}, {_windows_cte(35)},
repeated AS (SELECT row, place FROM windows QUALIFY count(*) OVER (PARTITION BY phrase) > 1),
removed AS (SELECT row, unnest(range(place, place + 35)) AS place FROM repeated),
placed AS (SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM numbered),
kept AS (
    SELECT row, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS rest
    FROM placed ANTI JOIN removed USING (row, place) GROUP BY row
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
    sha256(coalesce(rest, '')) AS kept_sha256
FROM numbered LEFT JOIN kept USING (row)
"""

QUALITY_COUNTS = rf"""
WITH {_NUMBERED_ROWS_CTE}, {_windows_cte(3)},
repeated AS (SELECT row, place FROM windows QUALIFY count(*) OVER (PARTITION BY row, phrase) > 1),
repeats AS (
    SELECT row, count(DISTINCT place) AS n
    FROM (SELECT row, unnest(range(place, place + 3)) AS place FROM repeated) GROUP BY row
),
copies AS (
    SELECT row, count(*) - count(DISTINCT line) AS n FROM lines
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY row
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(copies.n, 0) AS n_dup_lines,
    coalesce(repeats.n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM numbered LEFT JOIN repeats USING (row) LEFT JOIN copies USING (row)
"""

WARC_ROUND_TRIP = """
WITH sized AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
        max(page_id) OVER (PARTITION BY payload) AS original,
        payload_bytes >= 1000 AND page_id IS DISTINCT FROM original AS is_revisit
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
SELECT page_id, payload_bytes, payload_digest, IF(is_revisit, 'revisit', 'response') AS record_type,
    IF(is_revisit, original, NULL) AS refers_to
FROM sized
"""
