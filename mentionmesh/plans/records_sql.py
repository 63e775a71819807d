"""DuckDB SQL equivalents of the jobs in :mod:`mentionmesh.plans.records`."""

from mentionmesh.plans.inputs_sql import (
    COUNTS,
    LINES,
    LOCATIONS,
    ORGANIZATIONS,
    PERSONS,
    TONES,
    parse_integer_sql,
    items,
)

_REJECT_REASONS = f"""{LINES}, {COUNTS}, {LOCATIONS}, {PERSONS}, {ORGANIZATIONS}, {TONES},
    judged AS (
        SELECT *, CASE WHEN value IS NULL THEN 'null'
                       WHEN len(f) < 23 THEN 'short'
                       WHEN {parse_integer_sql("f[3]")} IS NULL THEN 'collection'
                       WHEN id IN (FROM bad_counts) THEN 'counts'
                       WHEN id IN (FROM bad_locations) THEN 'locations'
                       WHEN id IN (FROM bad_persons) THEN 'persons'
                       WHEN id IN (FROM bad_organizations) THEN 'organizations'
                       WHEN id IN (FROM bad_tones) THEN 'tone' END AS reason
        FROM records)"""


def _split_list_sql(expr: str) -> str:
    return f"if({expr} <> '' AND rtrim({expr}, ';') = '', [], string_split(rtrim({expr}, ';'), ';'))"


def _struct_list_sql(table: str, fields: str) -> str:
    return f"coalesce((SELECT list(struct_pack({fields}) ORDER BY item_no) FROM {table} i WHERE i.id = r.id), [])"


def _mentions_sql(table: str) -> str:
    return f"""
SELECT id AS line_id, item_no, name, pos,
       (row_number() OVER (PARTITION BY id ORDER BY pos, item_no) - 1)::INTEGER AS reading_no
FROM {table}"""


_LOCATION_COLUMNS = "country_code, adm1_code, latitude, longitude, feature_id"
_COUNT_COLUMNS = f"""count_type, num, object_type,
    location := if(location_type IS NULL, NULL, struct_pack(location_type, name := location_name, {_LOCATION_COLUMNS}))"""
_TONE_COLUMNS = "score, positive_score, negative_score, polarity, activity_density, self_density, word_count"

DECODE_RECORDS = f"""WITH {_REJECT_REASONS}
SELECT id AS line_id, f[1] AS record_id, f[2] AS record_date, {parse_integer_sql("f[3]")} AS collection, source, f[5] AS document,
       {_struct_list_sql("counts", _COUNT_COLUMNS)} AS counts,
       {_split_list_sql("f[8]")} AS themes,
       {_struct_list_sql("locations", f"location_type, name, {_LOCATION_COLUMNS}")} AS locations,
       {_split_list_sql("f[12]")} AS persons,
       {_struct_list_sql("persons", "name, pos")} AS person_mentions,
       {_split_list_sql("f[14]")} AS organizations,
       {_struct_list_sql("organizations", "name, pos")} AS organization_mentions,
       {_struct_list_sql("tones", _TONE_COLUMNS)} AS tones,
       [string_split(x, '|')[-1] FOR x IN string_split(f[23], ';') IF x <> ''] AS all_names
FROM judged r WHERE reason IS NULL"""

RECORD_REJECTS = f"""WITH {_REJECT_REASONS}
SELECT id AS line_id, reason, id IN (FROM bad_persons) AS breaks_graph, value FROM judged WHERE reason IS NOT NULL"""

RECORD_FIELD = f"WITH {LINES} SELECT id AS line_id, if(value IS NULL, NULL, source) AS field FROM records"

FIELD_PROFILE = f"""WITH {LINES}
SELECT source, field_no::INTEGER AS field_no, count(*) AS records, count(*) FILTER (size > 0) AS filled,
       max(size)::INTEGER AS max_length, sum(size)::BIGINT AS total_length
FROM (SELECT source, field_no, coalesce(length(f[field_no + 1]), 0) AS size
      FROM (SELECT *, unnest(range(27)) AS field_no FROM records WHERE value IS NOT NULL))
GROUP BY ALL"""

PERSON_MENTIONS = f"WITH {LINES}, {PERSONS} {_mentions_sql('persons')}"

ORGANIZATION_MENTIONS = (
    f"WITH {LINES}, {ORGANIZATIONS} {_mentions_sql('organizations')}"
)

RECORD_LISTS = f"""WITH {LINES},
    texts AS (
        SELECT id, unnest(['themes', 'persons', 'organizations']) AS list_name, unnest([f[8], f[12], f[14]]) AS text
        FROM records WHERE value IS NOT NULL)
SELECT id AS line_id, list_name, (generate_subscripts(parts, 1) - 1)::INTEGER AS item_no, unnest(parts) AS item
FROM (SELECT *, {_split_list_sql("coalesce(text, '')")} AS parts FROM texts)"""

RECORD_LOCATIONS = (
    f"WITH {LINES}, {LOCATIONS} SELECT id AS line_id, * EXCLUDE (id) FROM locations"
)

RECORD_COUNTS = (
    f"WITH {LINES}, {COUNTS} SELECT id AS line_id, * EXCLUDE (id) FROM counts"
)

RECORD_TONES = f"WITH {LINES}, {TONES} SELECT id AS line_id, * EXCLUDE (id) FROM tones"

RECORD_ALL_NAMES = f"WITH {LINES} SELECT id AS line_id, item_no, string_split(item, '|')[-1] AS name FROM {items(22)}"
