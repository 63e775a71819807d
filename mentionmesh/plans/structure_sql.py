"""DuckDB SQL equivalents of the :mod:`mentionmesh.plans.structure` jobs."""

from mentionmesh.plans.inputs_sql import (
    INCREMENTS,
    STRONG_GRAPH,
    TRIANGLES,
    UNFILTERED_GRAPH,
    min_reachable_cte,
)


def _pagerank_sql(source_predicate: str) -> str:
    return f"""WITH RECURSIVE {STRONG_GRAPH},
    homes AS (
        SELECT name, coalesce({source_predicate}, false)::INTEGER AS home, strength
        FROM entities LEFT JOIN degrees USING (name)),
    bases AS MATERIALIZED (SELECT name, strength, home / greatest(sum(home) OVER (), 1) AS base FROM homes),
    walk(step, name, strength, score) AS (
        SELECT 0, name, strength, base FROM bases
        UNION ALL
        SELECT step + 1, name, w.strength,
               0.85 * coalesce(inflow, 0) + base * (0.15 + 0.85 * sum(if(w.strength IS NULL, score, 0)) OVER ())
        FROM walk w JOIN bases USING (name)
        LEFT JOIN (SELECT dst AS name, sum(score * weight / strength) AS inflow
                   FROM walk JOIN arcs ON src = walk.name GROUP BY dst) USING (name)
        WHERE step < 20)
SELECT name, score FROM walk WHERE step = 20"""


VERTEX_DEGREES = f"""WITH {UNFILTERED_GRAPH}
SELECT name, count(dst) AS degree, coalesce(sum(weight), 0)::BIGINT AS strength,
       count(*) FILTER (weight > 1) AS strong_degree
FROM entities LEFT JOIN arcs ON src = name GROUP BY name"""

TOP_NEIGHBORS = f"""WITH {UNFILTERED_GRAPH}
SELECT src AS name, row_number() OVER (PARTITION BY src ORDER BY weight DESC, dst)::INTEGER AS place, dst AS neighbor,
       weight, weight / sum(weight) OVER (PARTITION BY src) AS share
FROM arcs QUALIFY place <= 5"""

EDGE_ASSOCIATION = f"""WITH {UNFILTERED_GRAPH}
SELECT *, weight / expected AS lift
FROM (SELECT src, dst, weight, a.strength::DOUBLE * b.strength / (SELECT 2 * sum(weight) FROM edges) AS expected
      FROM edges JOIN degrees a ON a.name = src JOIN degrees b ON b.name = dst WHERE weight > 1)"""

TRIANGLE_COUNTS = f"""WITH {STRONG_GRAPH}, {TRIANGLES},
    corners AS (SELECT name, count(*) AS found FROM (SELECT unnest([a, b, c]) AS name FROM triangles) GROUP BY name)
SELECT name, coalesce(d.degree, 0) AS degree, coalesce(found, 0) AS triangles,
       coalesce(2 * found / (d.degree * (d.degree - 1)), 0) AS clustering
FROM entities LEFT JOIN degrees d USING (name) LEFT JOIN corners USING (name)"""

EDGE_OVERLAP = f"""WITH {STRONG_GRAPH}, {TRIANGLES},
    sides AS (
        SELECT src, dst, count(*) AS found
        FROM (SELECT unnest([a, a, b]) AS src, unnest([b, c, c]) AS dst FROM triangles) GROUP BY ALL)
SELECT src, dst, weight, coalesce(found, 0) AS shared, coalesce(found / (x.degree + y.degree - 2 - found), 0) AS overlap
FROM edges LEFT JOIN sides USING (src, dst) JOIN degrees x ON x.name = src JOIN degrees y ON y.name = dst"""

INCREMENTAL_TRIANGLES = f"""WITH {INCREMENTS},
    edges AS (
        SELECT src, dst, NULL::INTEGER AS batch_no FROM relations
        UNION ALL SELECT src, dst, min(batch_no) FROM increments ANTI JOIN relations USING (src, dst) GROUP BY ALL),
    corners AS (
        SELECT greatest(x.batch_no, y.batch_no, z.batch_no) AS batch_no, unnest([x.src, x.dst, y.dst]) AS name
        FROM edges x JOIN edges y ON x.dst = y.src JOIN edges z ON z.src = x.src AND z.dst = y.dst)
SELECT batch_no, name, count(*) AS new_triangles FROM corners WHERE batch_no IS NOT NULL GROUP BY ALL"""

EXACT_TRIANGLE_TOTAL = f"""WITH {UNFILTERED_GRAPH}, {TRIANGLES}
SELECT (SELECT count(*) FROM edges) AS edges,
       (SELECT coalesce(sum(degree * (degree - 1) // 2), 0)::BIGINT FROM degrees) AS wedges,
       (SELECT count(*) FROM triangles) AS triangles"""

EGO_NETWORKS = f"""WITH {STRONG_GRAPH},
    members AS (SELECT DISTINCT src AS ego, unnest([src, dst]) AS name FROM arcs WHERE src IN (FROM watchlist))
SELECT a.ego, src, dst, weight FROM edges JOIN members a ON a.name = src
SEMI JOIN members b ON b.ego = a.ego AND b.name = dst"""

LINK_SUGGESTIONS = f"""WITH {STRONG_GRAPH},
    candidates AS (
        SELECT x.src, y.dst, count(*) AS shared, min(x.dst) AS via FROM arcs x JOIN arcs y ON x.dst = y.src
        WHERE x.src IN (FROM watchlist) AND x.src <> y.dst GROUP BY x.src, y.dst)
SELECT src AS name, row_number() OVER (PARTITION BY src ORDER BY shared DESC, dst)::INTEGER AS place,
       dst AS candidate, shared, via
FROM candidates ANTI JOIN arcs USING (src, dst) QUALIFY place <= 20"""

SIMILAR_NEIGHBORHOODS = f"""WITH {UNFILTERED_GRAPH},
    common AS (
        SELECT x.dst AS name_a, y.dst AS name_b, count(*) AS shared
        FROM arcs x JOIN arcs y ON x.src = y.src AND x.dst < y.dst GROUP BY ALL HAVING count(*) >= 5)
SELECT name_a, name_b, shared, shared / (a.degree + b.degree - shared) AS similarity
FROM common JOIN degrees a ON a.name = name_a JOIN degrees b ON b.name = name_b
WHERE 10 * shared >= 7 * (a.degree + b.degree - shared)"""

CONNECTED_COMPONENTS = f"""WITH RECURSIVE {STRONG_GRAPH}, {min_reachable_cte("SELECT name FROM entities", "arcs")}
SELECT vertex AS name, smallest AS component, count(*) OVER (PARTITION BY smallest) AS component_size FROM reached"""

PAGERANK = _pagerank_sql("true")

PERSONALIZED_PAGERANK = _pagerank_sql("name IN (FROM watchlist)")

SHORTEST_PATHS = f"""WITH RECURSIVE {STRONG_GRAPH},
    paths(origin, name, hops, via) USING KEY (origin, name) AS (
        SELECT name, name, 0, NULL::VARCHAR FROM entities SEMI JOIN watchlist USING (name)
        UNION ALL
        SELECT p.origin, dst, min(p.hops) + 1, min(src)
        FROM paths p JOIN arcs ON src = p.name
        ANTI JOIN recurring.paths known ON known.origin = p.origin AND known.name = dst
        GROUP BY p.origin, dst)
FROM paths"""
