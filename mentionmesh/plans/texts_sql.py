"""DuckDB SQL equivalents of the :mod:`mentionmesh.plans.texts` jobs."""

from mentionmesh.plans.inputs_sql import (
    LINES,
    NEAR_DUPLICATE_ARTICLES,
    PAIRS,
    SHINGLES,
    fingerprint_ctes,
    to_signed_int32_sql,
    min_reachable_cte,
)

_POSITION_WEIGHTED_VOTE = """list_reduce(
    list((2 * ((hash >> bit) & 1) - 1) * (1::DOUBLE - shingle_no / n) ORDER BY shingle_no),
    lambda total, x: total + x)"""

TEXT_SHINGLES = f"WITH {SHINGLES} SELECT doc_id, shingle_no, {to_signed_int32_sql('hash')} AS shingle_hash FROM shingles"

SIMHASH_FINGERPRINTS = f"""WITH {fingerprint_ctes()}
SELECT doc_id, {to_signed_int32_sql("print")} AS fingerprint, lpad(bin(print), 32, '0') AS bits FROM prints"""

WEIGHTED_SIMHASH_FINGERPRINTS = f"""WITH {fingerprint_ctes(_POSITION_WEIGHTED_VOTE)}
SELECT doc_id, {to_signed_int32_sql("print")} AS fingerprint FROM prints"""

FINGERPRINT_BIT_PROFILE = f"""WITH {fingerprint_ctes()}
SELECT bit_no::INTEGER AS bit_no, (SELECT count(print) FROM prints) AS articles,
       (SELECT count(*) FROM prints WHERE (print >> bit_no) & 1 = 1) AS articles_set
FROM range(32) AS bits(bit_no)"""

NEAR_DUPLICATE_PAIRS = f"WITH {NEAR_DUPLICATE_ARTICLES} FROM near WHERE id_a < id_b"

STORY_CLUSTERS = f"""WITH RECURSIVE {NEAR_DUPLICATE_ARTICLES},
    sets AS (SELECT doc_id, list(DISTINCT hash) AS hashes FROM shingles GROUP BY doc_id),
    copies AS MATERIALIZED (
        SELECT id_a AS src, id_b AS dst FROM near JOIN sets a ON a.doc_id = id_a JOIN sets b ON b.doc_id = id_b
        WHERE 5 * len(list_intersect(a.hashes, b.hashes)) >= 4 * list_unique(a.hashes || b.hashes)),
    {min_reachable_cte("SELECT doc_id FROM article_texts", "copies")}
SELECT vertex AS doc_id, smallest AS story_id, count(*) OVER (PARTITION BY smallest) AS story_size FROM reached"""

EDGE_WEIGHTS_WITHOUT_COPIES = f"""WITH {LINES}, {PAIRS},
    originals AS (
        SELECT min(id) FROM records GROUP BY value
        EXCEPT SELECT doc_id FROM ({STORY_CLUSTERS}) WHERE doc_id <> story_id)
SELECT src, dst, count(*) AS weight, count(*) FILTER (id IN (FROM originals)) AS original_weight
FROM pairs GROUP BY src, dst"""

SOURCE_SYNDICATION = f"""WITH {LINES},
    credited AS (
        SELECT story_id, source, first(source) OVER (PARTITION BY story_id ORDER BY fetched_at, doc_id) AS first_source
        FROM ({STORY_CLUSTERS}) JOIN article_texts USING (doc_id) JOIN records ON id = doc_id WHERE source <> '')
SELECT first_source, source AS copy_source, count(*) AS articles, count(DISTINCT story_id) AS stories
FROM credited WHERE source <> first_source GROUP BY ALL"""
