"""DuckDB SQL equivalents of the jobs in :mod:`mentionmesh.plans.news`."""

from mentionmesh.plans.inputs_sql import (
    COUNTS,
    LINES,
    ORGANIZATIONS,
    PAIRS,
    PERSONS,
    TONES,
    items,
)

_DAYS = "days AS (SELECT id, written_at::DATE AS day FROM records WHERE written_at IS NOT NULL)"
_DAILY = f"""{LINES}, {PAIRS}, {_DAYS},
    daily AS (SELECT src, dst, day, count(*) AS weight FROM pairs JOIN days USING (id) GROUP BY ALL)"""

EXTRACT_GRAPH = f"""WITH {LINES}, {PAIRS}
SELECT id AS line_id,
       coalesce((SELECT list(struct_pack(name, pos) ORDER BY pos, item_no) FROM persons m WHERE m.id = r.id), [])
           AS mentions,
       coalesce((SELECT list(struct_pack(src, dst) ORDER BY src, dst) FROM pairs p WHERE p.id = r.id), []) AS pairs
FROM records r WHERE value IS NOT NULL AND id NOT IN (FROM bad_persons)"""

PROXIMITY_PAIRS = f"WITH {LINES}, {PAIRS} SELECT id AS line_id, src, dst FROM pairs"

SEED_VERTICES = f"WITH {LINES}, {PERSONS} SELECT DISTINCT name, name AS community, false AS fullrun FROM persons"

EDGE_WEIGHTS = f"""WITH {LINES}, {PAIRS}
SELECT src, dst, count(*) AS weight, count(DISTINCT id) AS records FROM pairs GROUP BY ALL"""

PERSON_ORGANIZATION_EDGES = f"""WITH {LINES}, {PERSONS}, {ORGANIZATIONS}
SELECT p.name AS person, o.name AS organization, count(*) AS weight, count(DISTINCT id) AS records
FROM persons p JOIN organizations o USING (id) WHERE abs(p.pos::BIGINT - o.pos) <= 1000 GROUP BY ALL"""

EDGE_HISTORY = f"""WITH {_DAILY}
SELECT *, (sum(weight) OVER edge)::BIGINT AS total_weight, lead(day) OVER edge AS next_day
FROM daily WINDOW edge AS (PARTITION BY src, dst ORDER BY day)"""

GRAPH_GROWTH = f"""WITH {_DAILY},
    new_names AS (
        SELECT min(day) AS day FROM persons JOIN days USING (id) ANTI JOIN entities USING (name) GROUP BY name),
    new_links AS (SELECT min(day) AS day FROM daily ANTI JOIN relations USING (src, dst) GROUP BY src, dst)
SELECT day, records,
       (SELECT count(*) FROM new_names n WHERE n.day = d.day) AS new_vertices,
       (SELECT count(*) FROM new_links n WHERE n.day = d.day) AS new_edges,
       (SELECT count(*) FROM entities) + (SELECT count(*) FROM new_names n WHERE n.day <= d.day) AS vertices,
       (SELECT count(*) FROM relations) + (SELECT count(*) FROM new_links n WHERE n.day <= d.day) AS edges
FROM (SELECT day, count(*) AS records FROM days ANTI JOIN bad_persons USING (id) GROUP BY day) d"""

TRENDING_PAIRS = f"""WITH {_DAILY},
    compared AS (
        SELECT *, (SELECT coalesce(sum(weight), 0)::BIGINT FROM daily b
                   WHERE b.src = d.src AND b.dst = d.dst AND d.day - b.day BETWEEN 1 AND 7) AS prior_weight
        FROM daily d)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY 7 * weight - prior_weight DESC, src, dst)::INTEGER AS place,
       src, dst, weight, prior_weight
FROM compared WHERE 7 * weight > prior_weight QUALIFY place <= 10"""

PERSON_TONE = f"""WITH {LINES}, {PERSONS}, {TONES}
SELECT name, count(*) AS records, count(DISTINCT nullif(source, '')) AS sources,
       count(*) FILTER (TRY_CAST(p[1] AS DOUBLE) < 0) AS negative_records,
       avg(TRY_CAST(p[2] AS DOUBLE)) AS mean_positive, avg(TRY_CAST(p[3] AS DOUBLE)) AS mean_negative
FROM (SELECT DISTINCT id, name FROM persons) JOIN records USING (id) JOIN {items(16)} USING (id)
WHERE item_no = 0 AND id NOT IN (FROM bad_tones) GROUP BY name"""

COUNTRY_EVENT_TOTALS = f"""WITH {LINES}, {COUNTS}, {_DAYS}
SELECT day, coalesce(country_code, '') AS country_code, count_type,
       count(*) AS reports, sum(num)::DECIMAL(38, 0) AS total, max(num) AS largest
FROM counts JOIN days USING (id) GROUP BY ALL"""

EXACT_CONTACTS = f"""WITH {LINES}, {PAIRS},
    contacts AS (SELECT unnest([src, dst]) AS name FROM (SELECT DISTINCT src, dst FROM pairs))
SELECT name, count(*) AS mentions, (SELECT count(*) FROM contacts c WHERE c.name = m.name) AS contacts,
       count(DISTINCT nullif(source, '')) AS sources
FROM persons m JOIN records USING (id) GROUP BY name"""
