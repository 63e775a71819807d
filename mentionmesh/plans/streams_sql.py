"""DuckDB SQL for the final results of the :mod:`mentionmesh.plans.streams` jobs once all input is processed."""

from mentionmesh.plans.inputs_sql import (
    ARCS,
    INCREMENTS,
    NEAR_DUPLICATE_ARTICLES,
    PACKETS,
    PAIRS,
    PERSONS,
    graph_rows_sql,
    sampled_graph_ctes,
    min_reachable_cte,
    merged_vertices_cte,
    merged_edges_cte,
)

STREAM_RECORDS = f"""WITH {PACKETS}
SELECT id AS packet_id, arrived_at, value, coalesce(encode(value) <> bytes, false) AS repaired FROM records"""

STREAM_PERSIST = f"""WITH {PACKETS}, {PAIRS}, {merged_edges_cte("relations")},
    vertices AS (
        FROM entities ANTI JOIN persons USING (name)
        UNION SELECT name, community, name, false FROM persons LEFT JOIN entities USING (name))
SELECT 'edge' AS kind, * FROM links
UNION ALL BY NAME SELECT 'vertex' AS kind, name AS src, name AS dst, community, comm2, fullrun FROM vertices"""

STREAM_INCREMENT_GRAPH = f"""WITH {PACKETS}, {PAIRS},
    {sampled_graph_ctes("entities", "(FROM relations ORDER BY src, dst LIMIT 87500000)")},
    {merged_vertices_cte("ends")}, {merged_edges_cte("joined")}
{graph_rows_sql("community")}"""

STREAM_STORE_AND_RELOAD = f"""WITH {PACKETS}, {PAIRS},
    people AS (SELECT name, fullrun FROM entities ANTI JOIN persons USING (name) UNION SELECT name, false FROM persons),
    sampled AS (FROM relations ORDER BY src, dst LIMIT 78500000), {merged_edges_cte("sampled")},
    first_ids AS (WITH {sampled_graph_ctes("entities", "sampled")} SELECT name, id FROM ends),
    {sampled_graph_ctes("people", "links")},
    vertices AS (
        SELECT name, community, fullrun, coalesce(
            f.id, coalesce(max(f.id) OVER (), -1) + row_number() OVER (PARTITION BY f.id ORDER BY name)) AS id
        FROM ends LEFT JOIN first_ids f USING (name))
{graph_rows_sql("community, fullrun")}"""

STREAM_SLIDING_WINDOW = f"""WITH {PACKETS}, {PAIRS}
SELECT date_trunc('second', arrived_at) - to_seconds(age) AS window_start,
       date_trunc('second', arrived_at) + to_seconds(10 - age) AS window_end, src, dst, count(*) AS weight
FROM (SELECT arrived_at, src, dst, unnest(range(10)) AS age FROM pairs JOIN records USING (id)) GROUP BY ALL"""

STREAM_BATCH_COUNTS = f"""WITH {PACKETS}, {PAIRS},
    events AS (
        SELECT id, true AS is_packet FROM records
        UNION ALL BY NAME SELECT id, true AS is_rejected FROM bad_persons
        UNION ALL BY NAME SELECT id, name FROM persons
        UNION ALL BY NAME SELECT id, [src, dst] AS edge FROM pairs)
SELECT date_trunc('second', arrived_at) AS arrival_second, count(is_packet) AS packets, count(is_rejected) AS rejected,
       count(name) AS mentions, count(DISTINCT name) AS vertices, count(edge) AS pairs, count(DISTINCT edge) AS edges
FROM events JOIN records USING (id) GROUP BY ALL"""

STREAM_HOURLY_MENTIONS = f"""WITH {PACKETS}, {PERSONS}
SELECT date_trunc('hour', written_at) AS hour_start, name, count(*) AS mentions, count(DISTINCT id) AS records,
       count(DISTINCT id) FILTER (arrived_at > written_at + INTERVAL 1 HOUR) AS late_records
FROM persons JOIN records USING (id) WHERE written_at IS NOT NULL GROUP BY ALL"""

STREAM_UNIQUE_EDGES = f"""WITH {PACKETS}, {PAIRS},
    latest AS (
        SELECT id FROM records WHERE value IS NOT NULL AND id NOT IN (FROM bad_persons)
        QUALIFY f[1] = '' OR row_number() OVER (PARTITION BY f[1] ORDER BY arrived_at DESC, id DESC) = 1)
SELECT src, dst, count(*) AS weight FROM pairs JOIN latest USING (id) GROUP BY ALL"""

STREAM_NEW_LINKS = f"""WITH {PACKETS}, {PAIRS}
SELECT src, dst, min(arrived_at) AS first_seen, first(id ORDER BY arrived_at, id) AS packet_id, count(*) AS weight,
       coalesce(src IN (FROM watchlist) OR dst IN (FROM watchlist), false) AS watched
FROM pairs JOIN records USING (id) ANTI JOIN relations USING (src, dst) GROUP BY src, dst"""

STREAM_DEGREES = f"""WITH {PACKETS}, {PAIRS}, {merged_edges_cte("relations")},
    ends AS (
        SELECT unnest([src, dst]) AS name, l.weight, r.weight IS NULL AS is_new
        FROM links l LEFT JOIN relations r USING (src, dst))
SELECT name, count(*) AS degree, sum(weight)::BIGINT AS strength, count(*) FILTER (is_new) AS new_neighbors
FROM ends WHERE name IN (SELECT unnest([src, dst]) FROM pairs) GROUP BY name"""

STREAM_COMPONENTS = f"""WITH RECURSIVE {INCREMENTS},
    edges AS (FROM relations UNION ALL BY NAME FROM increments), {ARCS},
    {min_reachable_cte("SELECT name FROM entities UNION SELECT name FROM degrees", "arcs")}
SELECT vertex AS name, smallest AS component, count(*) OVER (PARTITION BY smallest) AS component_size FROM reached"""

STREAM_NEAR_DUPLICATES = f"""WITH {NEAR_DUPLICATE_ARTICLES},
    earlier AS (
        SELECT id_a AS doc_id, id_b AS earlier_id, distance
        FROM near JOIN prints a ON a.doc_id = id_a JOIN prints b ON b.doc_id = id_b
        WHERE (b.fetched_at, id_b) < (a.fetched_at, id_a)
        QUALIFY row_number() OVER (PARTITION BY id_a ORDER BY b.fetched_at, id_b) = 1)
SELECT doc_id, earlier_id, distance FROM prints LEFT JOIN earlier USING (doc_id) WHERE has_words"""
