"""DuckDB SQL equivalents of the jobs in :mod:`mentionmesh.plans.loading`."""

from mentionmesh.plans.inputs_sql import (
    ARCS,
    INCREMENTS,
    LINES,
    PAIRS,
    PERSONS,
    STRONG_GRAPH,
    TRIANGLES,
    graph_rows_sql,
    sampled_graph_ctes,
    min_reachable_cte,
    merged_vertices_cte,
    merged_edges_cte,
)

_NUMBERED_VERTICES = """
    numbered AS (SELECT *, row_number() OVER (ORDER BY name) - 1 AS id FROM entities),
    loaded AS (SELECT name, name AS community, fullrun, id FROM numbered)"""

SAMPLE_EDGES = "FROM relations QUALIFY row_number() OVER (ORDER BY src, dst) <= count(*) OVER () * 7 // 8"

LOAD_GRAPH = f"""WITH {STRONG_GRAPH}, {_NUMBERED_VERTICES}, vertices AS (FROM loaded), links AS (FROM edges)
{graph_rows_sql("community, fullrun")}"""

LOAD_SAMPLE_GRAPH = f"""WITH {sampled_graph_ctes("entities", f"({SAMPLE_EDGES})")},
    vertices AS (FROM ends), links AS (FROM joined)
{graph_rows_sql("community, fullrun")}"""

APPEND_GRAPH = f"""WITH {LINES}, {PAIRS}, {STRONG_GRAPH}, {_NUMBERED_VERTICES}, {merged_vertices_cte("loaded")}, {merged_edges_cte("edges")}
{graph_rows_sql("community")}"""

MERGE_VERTICES = f"""WITH {LINES}, {PERSONS}, {_NUMBERED_VERTICES}, {merged_vertices_cte("numbered")}
SELECT name, community, id FROM vertices"""

VERTEX_ID_DICTIONARY = f"SELECT name, id, name NOT IN (SELECT name FROM entities) AS is_new FROM ({MERGE_VERTICES})"

RESET_COMMUNITIES = "SELECT name, name AS community, fullrun FROM entities"

STRONG_EDGES = "FROM relations WHERE weight > 1"

RESOLVE_EDGE_IDS = f"""WITH {_NUMBERED_VERTICES}
SELECT a.id AS src, b.id AS dst, weight
FROM relations r JOIN numbered a ON a.name = r.src JOIN numbered b ON b.name = r.dst"""

INDUCED_VERTICES = f"""WITH {_NUMBERED_VERTICES}, {sampled_graph_ctes("entities", "relations")}
FROM numbered SEMI JOIN ends USING (name)"""

ANALYZE_GROWN_GRAPH = f"""WITH RECURSIVE {LINES}, {PAIRS},
    base AS (WITH {STRONG_GRAPH} FROM edges), {merged_edges_cte("base")}, edges AS (FROM links), {ARCS}, {TRIANGLES},
    people AS (SELECT name FROM entities UNION SELECT name FROM persons), {min_reachable_cte("FROM people", "arcs")},
    parts AS (
        SELECT src, dst, count(*) AS found
        FROM (SELECT unnest([a, a, b, a, b, c]) AS src, unnest([b, c, c, a, b, c]) AS dst FROM triangles) GROUP BY ALL),
    listed AS (
        SELECT 'vertex' AS kind, name AS src, name AS dst, name NOT IN (SELECT name FROM entities) AS is_new FROM people
        UNION ALL SELECT 'edge', src, dst, base.weight IS NULL FROM edges LEFT JOIN base USING (src, dst))
SELECT kind, src, dst, is_new, smallest AS component, coalesce(found, 0) AS triangles,
       coalesce(found / if(src = dst, x.degree * (x.degree - 1) / 2, x.degree + y.degree - 2 - found), 0) AS tightness
FROM listed LEFT JOIN parts USING (src, dst) JOIN reached ON vertex = src
LEFT JOIN degrees x ON x.name = src LEFT JOIN degrees y ON y.name = dst"""

TIMED_GRAPH_UPDATES = f"""WITH {INCREMENTS},
    steps AS (SELECT DISTINCT unnest(['append', 'reload']) AS mode, batch_no FROM relation_writes),
    written AS (SELECT s.*, src, dst, weight FROM steps s JOIN increments i ON i.batch_no <= s.batch_no),
    people AS (
        SELECT mode, batch_no, name FROM steps, entities
        UNION SELECT mode, batch_no, unnest([src, dst]) FROM written WHERE mode = 'reload'),
    edges AS (
        FROM written
        UNION ALL SELECT a.mode, a.batch_no, src, dst, weight FROM relations JOIN people a ON a.name = src
        JOIN people b ON b.name = dst AND b.mode = a.mode AND b.batch_no = a.batch_no)
SELECT mode, batch_no, (SELECT count(*) FROM increments i WHERE i.batch_no = s.batch_no) AS writes,
       len(list_distinct(list(src) || list(dst))) AS vertices,
       count(DISTINCT [src, dst]) FILTER (src IS NOT NULL) AS edges, coalesce(sum(weight), 0)::BIGINT AS total_weight
FROM steps s LEFT JOIN edges USING (mode, batch_no) GROUP BY mode, batch_no"""
