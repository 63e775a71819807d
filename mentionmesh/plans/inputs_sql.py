"""DuckDB common table expressions (CTEs) shared by the ``*_sql`` modules.

They implement the record format as simply as possible, using a self-join for pairs and a fold for hashes.
"""


def parse_integer_sql(expr: str, data_type: str = "INTEGER") -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS {data_type}) END"


def parse_decimal_sql(expr: str, data_type: str = "FLOAT") -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS {data_type}) END"


def items(number: int, separator: str = "#") -> str:
    """Build a subquery exploding a field of ``records`` into ``(id, item_no, item, p)``; ``p`` holds the subfields."""
    return f"""(
        SELECT id, item_no, item, string_split(rtrim(item, '{separator}'), '{separator}') AS p
        FROM (SELECT id, unnest(items) AS item, (generate_subscripts(items, 1) - 1)::INTEGER AS item_no
              FROM (SELECT id, list_filter(string_split(f[{number + 1}], ';'), lambda x: x <> '') AS items
                    FROM records)))"""


def _decoded_field_ctes(
    name: str, source: str, columns: str, valid_predicate: str
) -> str:
    """Build the CTEs ``<name>`` (items of valid fields) and ``bad_<name>`` (record ids of malformed fields)."""
    return f"""
    raw_{name} AS (SELECT id, item_no, len(p) AS pieces, {columns} FROM {source}),
    bad_{name} AS (SELECT DISTINCT id FROM raw_{name} WHERE NOT ({valid_predicate})),
    {name} AS (SELECT * EXCLUDE (pieces) FROM raw_{name} ANTI JOIN bad_{name} USING (id))"""


def _location_columns_sql(start_index: int, name_alias: str) -> str:
    location_type, location_name, country, adm1, latitude, longitude, feature = (
        f"p[{start_index + offset}]" for offset in range(7)
    )
    return f"""if(len(p) > {start_index}, {parse_integer_sql(location_type)}, NULL) AS location_type,
        {location_name} AS {name_alias}, {country} AS country_code, {adm1} AS adm1_code,
        if({latitude} = '', 0, {parse_decimal_sql(latitude)}) AS latitude,
        if({longitude} = '', 0, {parse_decimal_sql(longitude)}) AS longitude, {feature} AS feature_id"""


def _records_cte(source: str) -> str:
    return f"""
    records AS (
        SELECT *, coalesce(f[4], '') AS source,
               CASE WHEN regexp_full_match(f[2], '[0-9]{{14}}') AND f[2] >= '0001'
                    THEN try_strptime(f[2], '%Y%m%d%H%M%S') END AS written_at
        FROM (SELECT *, string_split(value, chr(9)) AS f FROM ({source})))"""


_HAS_LOCATION = (
    "location_type + latitude + longitude IS NOT NULL AND feature_id IS NOT NULL"
)
_MENTION = f"p[1] AS name, {parse_integer_sql('p[2]')} AS pos"

# Regex patterns for hex-encoded UTF-8, matching complete and truncated byte sequences.
_UTF8_CONTINUATION_BYTE = "[89AB]."
_UTF8_THREE_BYTE_PREFIX = f"(?:E0[AB].|ED[89].|E[1-9A-CEF]{_UTF8_CONTINUATION_BYTE})"
_UTF8_FOUR_BYTE_PREFIX = f"(?:F0[9AB].|F48.|F[1-3]{_UTF8_CONTINUATION_BYTE})"
_UTF8_VALID_SEQUENCE = f"[0-7].|(?:C[2-9A-F]|D.){_UTF8_CONTINUATION_BYTE}|{_UTF8_THREE_BYTE_PREFIX}{_UTF8_CONTINUATION_BYTE}|{_UTF8_FOUR_BYTE_PREFIX}{_UTF8_CONTINUATION_BYTE}{_UTF8_CONTINUATION_BYTE}"
_UTF8_INVALID_SEQUENCE = f"{_UTF8_THREE_BYTE_PREFIX}|{_UTF8_FOUR_BYTE_PREFIX}(?:{_UTF8_CONTINUATION_BYTE})?|.."

LINES = _records_cte("SELECT line_id AS id, value FROM news_lines")

PACKETS = _records_cte(f"""
    SELECT packet_id AS id, make_timestamp(epoch_us(arrived_at)) AS arrived_at, value AS bytes,
           decode(unhex(array_to_string(list_transform(
               regexp_extract_all(hex(value), '{_UTF8_VALID_SEQUENCE}|{_UTF8_INVALID_SEQUENCE}'),
               lambda unit: if(regexp_full_match(unit, '{_UTF8_VALID_SEQUENCE}'), unit, 'EFBFBD')), ''))) AS value
    FROM news_packets""")

PERSONS = _decoded_field_ctes("persons", items(12, ","), _MENTION, "pos IS NOT NULL")
ORGANIZATIONS = _decoded_field_ctes(
    "organizations", items(14, ","), _MENTION, "pos IS NOT NULL"
)
LOCATIONS = _decoded_field_ctes(
    "locations", items(9), _location_columns_sql(1, "name"), _HAS_LOCATION
)
COUNTS = _decoded_field_ctes(
    "counts",
    items(5),
    f"p[1] AS count_type, {parse_integer_sql('p[2]', 'BIGINT')} AS num, p[3] AS object_type, {_location_columns_sql(4, 'location_name')}",
    f"num IS NOT NULL AND (pieces IN (3, 4) OR {_HAS_LOCATION})",
)
TONES = _decoded_field_ctes(
    "tones",
    items(16),
    f"""{parse_decimal_sql("p[1]")} AS score, {parse_decimal_sql("p[2]")} AS positive_score, {parse_decimal_sql("p[3]")} AS negative_score,
        {parse_decimal_sql("p[4]")} AS polarity, {parse_decimal_sql("p[5]")} AS activity_density, {parse_decimal_sql("p[6]")} AS self_density,
        {parse_decimal_sql("p[7]")} AS word_count""",
    """pieces >= 5 AND least(pieces, 7) = list_count(
        [score, positive_score, negative_score, polarity, activity_density, self_density, word_count])""",
)

PAIRS = f"""{PERSONS},
    pairs AS (
        SELECT id, a.name AS src, b.name AS dst FROM persons a JOIN persons b USING (id)
        WHERE a.name < b.name AND abs(a.pos::BIGINT - b.pos) <= 1000)"""

INCREMENTS = """
    increments AS (
        SELECT batch_no, least(w.src, w.dst) AS src, greatest(w.src, w.dst) AS dst, weight::BIGINT AS weight
        FROM relation_writes w WHERE w.src <> w.dst AND weight IS NOT NULL)"""

ARCS = """
    arcs AS (SELECT src, dst, weight FROM edges UNION ALL SELECT dst, src, weight FROM edges),
    degrees AS (SELECT src AS name, count(*) AS degree, sum(weight)::BIGINT AS strength FROM arcs GROUP BY src)"""

UNFILTERED_GRAPH = f"edges AS (FROM relations), {ARCS}"

STRONG_GRAPH = f"""
    edges AS (
        FROM relations
        WHERE weight > 1 AND src IN (SELECT name FROM entities) AND dst IN (SELECT name FROM entities)),
    {ARCS}"""

TRIANGLES = """
    triangles AS (
        SELECT x.src AS a, x.dst AS b, y.dst AS c
        FROM edges x JOIN edges y ON x.dst = y.src JOIN edges z ON z.src = x.src AND z.dst = y.dst)"""

SHINGLES = r"""
    spaced AS (SELECT *, regexp_replace(text, '[ \t\n\x0B\f\r]+', ' ', 'g') AS plain FROM article_texts),
    words AS (SELECT *, if(plain = ' ', [], string_split(rtrim(plain, ' '), ' ')) AS w FROM spaced),
    phrases AS (
        SELECT doc_id, unnest(s) AS phrase, (generate_subscripts(s, 1) - 1)::INTEGER AS shingle_no, len(s) AS n
        FROM (SELECT doc_id,
                     if(len(w) < 2, w, list_transform(list_zip(w, w[2:], true), lambda x: x[1] || ' ' || x[2])) AS s
              FROM words)),
    shingles AS (
        SELECT doc_id, shingle_no, n, list_reduce([0::BIGINT] || flatten(list_transform(
                   [unicode(letter)::BIGINT FOR letter IN string_split(phrase, '') IF letter <> ''],
                   lambda c: if(c < 65536, [c], [55296 + (c - 65536) // 1024, 56320 + c % 1024]))),
               lambda h, unit: (31 * h + unit) % 4294967296) AS hash
        FROM phrases)"""


def to_signed_int32_sql(unsigned_expr: str) -> str:
    return f"(({unsigned_expr} + 2147483648) % 4294967296 - 2147483648)::INTEGER"


def fingerprint_ctes(vote_expr: str = "sum(2 * ((hash >> bit) & 1) - 1)") -> str:
    """Build the ``prints`` CTE, with each article's unsigned SimHash fingerprint in ``print``.

    ``vote_expr`` aggregates one bit position over the article's shingles.
    """
    return f"""{SHINGLES},
    votes AS (
        SELECT doc_id, bit, {vote_expr} AS vote
        FROM (SELECT *, unnest(range(32)) AS bit FROM shingles) GROUP BY doc_id, bit),
    prints AS (
        SELECT doc_id, fetched_at, plain NOT IN ('', ' ') AS has_words,
               if(text IS NULL, NULL, coalesce(print, 0)) AS print
        FROM spaced LEFT JOIN (SELECT doc_id, sum(1::BIGINT << bit)::BIGINT AS print FROM votes WHERE vote > 0
                               GROUP BY doc_id) USING (doc_id))"""


NEAR_DUPLICATE_ARTICLES = f"""{fingerprint_ctes()},
    near AS (
        SELECT a.doc_id AS id_a, b.doc_id AS id_b, bit_count(xor(a.print, b.print))::INTEGER AS distance
        FROM prints a JOIN prints b ON a.doc_id <> b.doc_id AND bit_count(xor(a.print, b.print)) <= 3
        WHERE a.has_words AND b.has_words)"""


def min_reachable_cte(vertices: str, directed_edges: str) -> str:
    """Build the ``reached(vertex, smallest)`` CTE for minimum-label propagation in a ``WITH RECURSIVE`` query."""
    return f"""
    reached(vertex, smallest) USING KEY (vertex) AS (
        SELECT vertex, vertex FROM ({vertices}) AS start(vertex)
        UNION ALL
        SELECT a.dst, min(r.smallest)
        FROM reached r JOIN {directed_edges} a ON a.src = r.vertex JOIN recurring.reached known ON known.vertex = a.dst
        WHERE r.smallest < known.smallest GROUP BY a.dst)"""


def graph_rows_sql(attributes: str) -> str:
    """Build a query for the ``vertex`` and ``edge`` rows of ``vertices(name, id, ...)`` and name-keyed ``links``."""
    return f"""
SELECT 'edge' AS kind, src, dst, a.id AS src_id, b.id AS dst_id, weight
FROM links JOIN vertices a ON a.name = src JOIN vertices b ON b.name = dst
UNION ALL BY NAME
SELECT 'vertex' AS kind, name AS src, name AS dst, id AS src_id, id AS dst_id, {attributes} FROM vertices"""


def merged_edges_cte(edges: str) -> str:
    """Build the ``links`` CTE, which merges ``pairs`` into ``edges``, adding a weight of 1 per pair."""
    return f"""
    links AS (
        SELECT src, dst, sum(weight)::BIGINT AS weight
        FROM (SELECT src, dst, weight FROM {edges} UNION ALL SELECT src, dst, 1 FROM pairs) GROUP BY src, dst)"""


def merged_vertices_cte(base_vertices: str) -> str:
    """Build the ``vertices`` CTE: ``base_vertices`` plus new names from ``persons`` with the next sequential ids."""
    return f"""
    vertices AS (
        FROM {base_vertices}
        UNION ALL BY NAME
        SELECT name, (SELECT coalesce(max(id), -1) FROM {base_vertices}) + row_number() OVER (ORDER BY name) AS id
        FROM (SELECT name FROM persons EXCEPT SELECT name FROM {base_vertices}))"""


def sampled_graph_ctes(entities: str, edges: str) -> str:
    """Build the CTEs ``joined`` (``edges`` with both endpoints in ``entities``) and ``ends`` (endpoints with ids)."""
    return f"""
    joined AS (FROM {edges} WHERE src IN (SELECT name FROM {entities}) AND dst IN (SELECT name FROM {entities})),
    ends AS (
        FROM (SELECT name, name AS community, fullrun, row_number() OVER (ORDER BY name) - 1 AS id FROM {entities})
        WHERE name IN (SELECT unnest([src, dst]) FROM joined))"""
