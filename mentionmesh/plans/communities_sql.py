"""DuckDB SQL reference implementations of the jobs in :mod:`mentionmesh.plans.communities`."""

from mentionmesh.plans.inputs_sql import LINES, PERSONS, STRONG_GRAPH, TRIANGLES, items

LABEL_PROPAGATION = f"""WITH RECURSIVE {STRONG_GRAPH},
    ballots AS MATERIALIZED (
        FROM arcs
        UNION ALL SELECT name, name, coalesce(max(weight), 1) FROM entities LEFT JOIN arcs ON src = name GROUP BY name),
    labels(step, name, community) AS (
        SELECT 0, name, name FROM entities
        UNION ALL
        SELECT step + 1, dst, first(community ORDER BY votes DESC, community)
        FROM (SELECT step, dst, community, sum(weight) AS votes FROM labels JOIN ballots ON src = name
              WHERE step < 10 GROUP BY ALL)
        GROUP BY step, dst)
SELECT name, community FROM labels WHERE step = 10"""

LABEL_NEW_VERTICES = f"""WITH RECURSIVE {STRONG_GRAPH},
    labels(name, community, wave) USING KEY (name) AS (
        SELECT name, community, 0 FROM entities WHERE fullrun AND community IS NOT NULL
        UNION ALL
        SELECT dst, first(community ORDER BY votes DESC, community), max(wave) + 1
        FROM (SELECT dst, known.community, max(known.wave) AS wave, sum(weight) AS votes
              FROM recurring.labels known JOIN arcs ON src = known.name
              ANTI JOIN recurring.labels taken ON taken.name = dst GROUP BY ALL)
        GROUP BY dst)
SELECT name, coalesce(l.community, name) AS community, wave FROM entities LEFT JOIN labels l USING (name)"""

COMMUNITY_COHESION = f"""WITH {STRONG_GRAPH}, {TRIANGLES},
    people AS (
        SELECT name, community, greatest(count(community) OVER (PARTITION BY community), 1) AS size FROM entities),
    views AS (
        SELECT unnest([a, a, b, b, c, c]) AS name, unnest([b, c, a, c, a, b]) AS partner,
               unnest([c, b, c, a, b, a]) AS third
        FROM triangles),
    totals AS (
        SELECT v.name, count(*) // 2 AS every,
               count(*) FILTER (x.community = y.community AND x.community = z.community) // 2 AS within,
               count(DISTINCT partner) AS partners,
               count(DISTINCT partner) FILTER ((x.community = y.community) IS NOT TRUE) AS outside
        FROM views v JOIN people x ON x.name = v.name JOIN people y ON y.name = partner JOIN people z ON z.name = third
        GROUP BY v.name)
SELECT name, coalesce(every, 0) AS triangles, coalesce(within, 0) AS inner_triangles,
       coalesce(within / every * partners / (size - 1 + outside), 0) AS cohesion
FROM people LEFT JOIN totals USING (name)"""

COMMUNITY_SUMMARY = f"""WITH {STRONG_GRAPH},
    members AS (FROM community_members SEMI JOIN entities USING (name) WHERE community IS NOT NULL),
    weights AS (
        SELECT a.community, sum(weight) FILTER (a.community = b.community AND src < dst) AS inside,
               sum(weight) FILTER (a.community IS DISTINCT FROM b.community) AS cut
        FROM arcs JOIN members a ON a.name = src LEFT JOIN members b ON b.name = dst GROUP BY a.community),
    sizes AS (
        SELECT community, count(*) AS members, first(name ORDER BY coalesce(strength, 0) DESC, name) AS leader
        FROM members LEFT JOIN degrees USING (name) GROUP BY community)
SELECT s.community AS community_id, l.community AS label, s.members,
       coalesce(inside, 0)::BIGINT AS inner_weight, coalesce(cut, 0)::BIGINT AS cut_weight,
       cut_weight / nullif(2 * inner_weight + cut_weight, 0) AS cut_share, leader
FROM sizes s LEFT JOIN weights USING (community) LEFT JOIN community_labels l ON l.id = s.community"""

COMMUNITY_GRAPH = f"""WITH {STRONG_GRAPH},
    people AS (SELECT name, coalesce(community, comm2, name) AS label FROM entities)
SELECT least(a.label, b.label) AS community_a, greatest(a.label, b.label) AS community_b,
       count(*) AS edges, sum(weight)::BIGINT AS weight
FROM edges JOIN people a ON a.name = src JOIN people b ON b.name = dst GROUP BY ALL"""

COMMUNITY_CHANGES = """WITH
    flows AS (
        SELECT e.community, m.community AS successor_id, count(*) AS kept
        FROM entities e JOIN community_members m USING (name)
        WHERE e.community IS NOT NULL AND m.community IS NOT NULL GROUP BY ALL)
SELECT community, (sum(kept) OVER (PARTITION BY community))::BIGINT AS old_size,
       count(*) OVER (PARTITION BY community) AS fragments, successor_id, kept,
       (sum(kept) OVER (PARTITION BY successor_id))::BIGINT AS new_size,
       kept / (old_size + new_size - kept) AS similarity
FROM flows QUALIFY row_number() OVER (PARTITION BY community ORDER BY kept DESC, successor_id) = 1"""

COMMUNITY_THEMES = f"""WITH {LINES}, {PERSONS},
    counted AS (
        SELECT community, item AS theme, count(DISTINCT id) AS records
        FROM persons JOIN entities USING (name) JOIN {items(7)} USING (id) WHERE community IS NOT NULL GROUP BY ALL)
SELECT community, row_number() OVER (PARTITION BY community ORDER BY records DESC, theme)::INTEGER AS place,
       theme, records
FROM counted QUALIFY place <= 3"""
