"""DuckDB SQL equivalents of the jobs in :mod:`mentionmesh.plans.storage`."""

from mentionmesh.plans.inputs_sql import INCREMENTS, PACKETS, PAIRS, UNFILTERED_GRAPH
from mentionmesh.plans.loading_sql import SAMPLE_EDGES
from mentionmesh.plans.storage import DEFAULT_PERSON

CREATE_GRAPH_TABLES = """
SELECT 'vertices' AS table_name, count(*) AS total FROM entities
UNION ALL SELECT 'edges', count(*) FROM relations
UNION ALL SELECT 'sample', 0"""

SCAN_GRAPH_TABLES = """
SELECT 'edge' AS kind, * FROM relations
UNION ALL BY NAME SELECT 'vertex' AS kind, name AS src, name AS dst, community, comm2, fullrun FROM entities"""

UPSERT_VERTICES = """WITH
    log AS (
        SELECT *, 0 AS step, 'stored' AS writer FROM entities
        UNION ALL BY NAME
        SELECT *, row_number() OVER (ORDER BY written_at, write_id) AS step FROM entity_writes
        WHERE name IS NOT NULL AND writer IN ('bulk', 'label', 'stream'))
SELECT name,
       last(community ORDER BY step) FILTER (writer <> 'stream') AS community,
       last(comm2 ORDER BY step) FILTER (writer IN ('stored', 'stream')) AS comm2,
       last(fullrun ORDER BY step) AS fullrun
FROM log GROUP BY name"""

CANONICAL_EDGES = f"WITH {INCREMENTS} FROM increments"

UNION_EDGES = f"WITH {INCREMENTS} FROM relations UNION ALL BY NAME FROM increments"

ACCUMULATE_EDGES = (
    f"SELECT src, dst, sum(weight)::BIGINT AS weight FROM ({UNION_EDGES}) GROUP BY ALL"
)

LABEL_COMMUNITIES = """
SELECT name, l.community FROM community_members m LEFT JOIN community_labels l ON m.community = l.id"""

PERSIST_COMMUNITIES = f"""
SELECT name, l.community, comm2, true AS fullrun FROM ({LABEL_COMMUNITIES}) l LEFT JOIN entities USING (name)
UNION ALL FROM entities ANTI JOIN community_members USING (name)"""

VERTEX_LOOKUP = f"FROM entities WHERE name = '{DEFAULT_PERSON}'"

NEIGHBOR_LOOKUP = f"FROM relations WHERE src = '{DEFAULT_PERSON}'"

GRAPH_LOOKUPS = f"""
SELECT 'vertex' AS kind, name AS src, name AS dst, NULL::BIGINT AS amount, name AS community, fullrun
FROM ({VERTEX_LOOKUP})
UNION ALL SELECT 'edge', src, dst, weight, NULL, NULL FROM ({NEIGHBOR_LOOKUP})
UNION ALL SELECT 'vertex_count', '', '', count(*), NULL, NULL FROM entities
UNION ALL SELECT 'edge_count', '', '', count(*), NULL, NULL FROM relations"""

WATCHLIST_NEIGHBORS = f"""WITH {UNFILTERED_GRAPH}
SELECT src AS name, dst AS neighbor, weight, if(src < dst, 'out', 'in') AS direction, community AS neighbor_community
FROM arcs LEFT JOIN entities e ON e.name = dst WHERE src IN (FROM watchlist)"""

STORE_AUDIT = f"""WITH {UNFILTERED_GRAPH}, names AS (SELECT name FROM entities)
SELECT 'vertices' AS measure, count(*) AS total FROM entities
UNION ALL SELECT 'edges', count(*) FROM relations
UNION ALL SELECT 'strong_edges', count(*) FROM relations WHERE weight > 1
UNION ALL SELECT 'dangling_edges', count(*) FROM relations WHERE src NOT IN (FROM names) OR dst NOT IN (FROM names)
UNION ALL SELECT 'missing_vertices', count(*) FROM degrees ANTI JOIN entities USING (name)
UNION ALL SELECT 'isolated_vertices', count(*) FROM entities ANTI JOIN degrees USING (name)
UNION ALL SELECT 'unlabelled_vertices', count(*) FROM entities WHERE community IS NULL
UNION ALL SELECT 'stale_vertices', count(*) FROM entities WHERE fullrun IS NOT TRUE"""

MAINTAIN_KEYED_STORE = f"""WITH
    asked AS (SELECT DISTINCT batch_no, name FROM relation_writes, watchlist WHERE name IS NOT NULL),
    outgoing AS (
        SELECT a.batch_no, name, dst, sum(weight) AS weight
        FROM asked a JOIN ({UNION_EDGES}) e ON src = name WHERE coalesce(e.batch_no <= a.batch_no, true) GROUP BY ALL)
SELECT batch_no, a.name, v.name IS NOT NULL AS known, community, fullrun, count(dst) AS out_edges,
       coalesce(sum(weight), 0)::BIGINT AS out_weight, first(dst ORDER BY weight DESC, dst) AS top_dst
FROM asked a LEFT JOIN outgoing USING (batch_no, name) LEFT JOIN ({UPSERT_VERTICES}) v ON v.name = a.name
GROUP BY ALL"""

RECONCILE_SAMPLE_TABLE = f"""WITH {PACKETS}, {PAIRS}
SELECT src, dst, sum(main)::BIGINT AS main_weight, sum(sampled)::BIGINT AS sample_weight, sum(kept)::BIGINT AS weight
FROM (SELECT src, dst, weight AS main, NULL AS sampled, weight AS kept FROM ({UNION_EDGES})
      UNION ALL SELECT src, dst, NULL, weight, NULL FROM ({SAMPLE_EDGES})
      UNION ALL SELECT src, dst, NULL, 1, 1 FROM pairs)
GROUP BY ALL"""

ERASE_PEOPLE = """WITH
    erased AS (FROM watchlist WHERE name IS NOT NULL),
    lost AS (FROM relations WHERE src IN (FROM erased) OR dst IN (FROM erased))
SELECT 'edge' AS kind, * FROM relations ANTI JOIN lost USING (src, dst)
UNION ALL BY NAME
SELECT 'vertex' AS kind, name AS src, name AS dst, if(e.community IN (FROM erased), NULL, e.community) AS community,
       if(e.comm2 IN (FROM erased), NULL, e.comm2) AS comm2,
       if(e.community IN (FROM erased) OR name IN (SELECT unnest([src, dst]) FROM lost), false, e.fullrun) AS fullrun
FROM entities e ANTI JOIN erased USING (name)"""
