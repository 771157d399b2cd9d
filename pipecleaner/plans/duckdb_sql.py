"""The same results written as DuckDB SQL over the parquet tables.

Each constant is a query over views named after the tables.  Tests run it
in DuckDB and compare with the Spark job, so two engines with different
regex engines (Java's backtracking one and RE2) must agree.  DuckDB's RE2
is linear, so the direct patterns are used here.
"""

from __future__ import annotations

from pipecleaner.functions.text import (
    ASCII_EDGE_WHITESPACE,
    ENTITY_REPLACEMENTS,
    PUNCTUATION_REPLACEMENTS,
    UNICODE_WHITE_SPACE_CHARS,
)

# Unicode White_Space in RE2 syntax.
_RE2_WHITE_SPACE = (
    "\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)
_LF = "chr(10)"


def _lit(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _chars(text: str) -> str:
    return " || ".join(f"chr({ord(c)})" for c in text)


def _fill(s: str) -> str:
    return f"coalesce({s}, '')"


def _entities(s: str) -> str:
    for entity, text in ENTITY_REPLACEMENTS:
        s = f"replace({s}, {_lit(entity)}, {_lit(text)})"
    return s


def _br(s: str) -> str:
    return f"regexp_replace({s}, '<[bB][rR][{_RE2_WHITE_SPACE}]*/?>', {_LF}, 'g')"


def _tags(s: str) -> str:
    return f"regexp_replace({s}, '<[^>]+>', '', 'g')"


def _punct(s: str) -> str:
    for src, dst in PUNCTUATION_REPLACEMENTS:
        s = f"replace({s}, {_lit(src)}, {_lit(dst)})"
    return s


def _ascii(s: str) -> str:
    return f"regexp_replace({s}, '[^\\x00-\\x7F]+', '', 'g')"


def _newlines(s: str) -> str:
    return f"regexp_replace({s}, '\\r\\n|\\r', {_LF}, 'g')"


def _line_edges(s: str) -> str:
    s = f"regexp_replace({s}, '[ \\t]+\\n', {_LF}, 'g')"
    return f"regexp_replace({s}, '\\n[ \\t]+', {_LF}, 'g')"


def _blank_lines(s: str) -> str:
    return f"regexp_replace({s}, '\\n{{3,}}', {_LF} || {_LF}, 'g')"


def _edges(s: str) -> str:
    return f"trim({s}, {_chars(UNICODE_WHITE_SPACE_CHARS)})"


def scrub_sql(x: str) -> str:
    """The ten scrub steps as one nested DuckDB expression over ``x``."""
    s = x
    for step in (_fill, _entities, _br, _tags, _punct, _ascii, _newlines, _line_edges, _blank_lines):
        s = step(s)
    return f"trim({s}, {_chars(ASCII_EDGE_WHITESPACE)})"


_S = scrub_sql

SCRUBBED_RULE_TEXT_SQL = f"""
WITH v AS (
  SELECT name AS raw FROM abilities UNION SELECT description FROM abilities
  UNION SELECT name FROM unit_abilities UNION SELECT description FROM unit_abilities
)
SELECT raw, {_S('raw')} AS cleaned FROM v
"""

SCRUBBED_PAGES_SQL = f"SELECT page_id, {_S('html')} AS cleaned FROM pages"

SCRUBBED_DOCUMENTS_SQL = f"""
SELECT doc_id, {_S('text')} AS cleaned,
       CAST(coalesce(length(text), 0) - length({_S('text')}) AS BIGINT) AS removed_chars
FROM documents
"""

_CLEAN_DEFINITIONS = f"""
  SELECT dataset, {_S('id')} AS id, {_S('name')} AS name, {_S('description')} AS description,
         {_S('faction_id')} AS faction_id
  FROM abilities
"""

_CLEAN_LINKS = f"""
  SELECT dataset, {_S('datasheet_id')} AS datasheet_id, {_S('ability_id')} AS ability_id,
         {_S('name')} AS name, {_S('description')} AS description, {_S('type')} AS type
  FROM unit_abilities
"""


def _catalog_sql(blank_key_is_null: bool) -> str:
    key_filter = "WHERE l.ability_id <> ''" if blank_key_is_null else ""
    generated = """
  UNION ALL
  SELECT dataset,
         CAST(111000000 + row_number() OVER (PARTITION BY dataset ORDER BY name, description, type) AS VARCHAR),
         name, description, type, CAST([] AS VARCHAR[])
  FROM (SELECT DISTINCT dataset, name, description, type FROM l WHERE ability_id = '')
""" if blank_key_is_null else ""
    return f"""
WITH d AS ({_CLEAN_DEFINITIONS}),
l AS ({_CLEAN_LINKS}),
g AS (SELECT dataset, id, name, description, list(faction_id ORDER BY faction_id) AS faction_ids
      FROM d GROUP BY dataset, id, name, description),
u AS (
  SELECT g.dataset, g.id, g.name, g.description, l.type, g.faction_ids
  FROM g JOIN l ON g.dataset = l.dataset AND g.id = l.ability_id {key_filter}
  {generated}
)
SELECT dataset, id, name, description, type, faction_ids FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset, id ORDER BY type, name, description) AS rn FROM u
) WHERE rn = 1
"""


ABILITY_CATALOG_SQL = _catalog_sql(True)
ABILITY_CATALOG_AS_WRITTEN_SQL = _catalog_sql(False)

NESTED_DEFINITIONS_SQL = f"""
WITH d AS ({_CLEAN_DEFINITIONS})
SELECT dataset, id, name, description, list(faction_id ORDER BY faction_id) AS faction_ids,
       count(*) AS member_rows
FROM d GROUP BY dataset, id, name, description
"""

DEDUPLICATED_DEFINITIONS_SQL = f"""
WITH d AS ({_CLEAN_DEFINITIONS})
SELECT dataset, id, name, description, faction_id, rows FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset, id ORDER BY name, description, faction_id) AS rn,
         count(*) OVER (PARTITION BY dataset, id) AS rows
  FROM d
) WHERE rn = 1
"""

INLINE_GROUPS_SQL = f"""
WITH l AS ({_CLEAN_LINKS})
SELECT dataset, name, description, type, list(datasheet_id ORDER BY datasheet_id) AS datasheet_ids,
       count(*) AS links
FROM l WHERE ability_id = '' GROUP BY dataset, name, description, type
"""

GENERATED_ENTITIES_SQL = f"""
WITH l AS ({_CLEAN_LINKS})
SELECT dataset,
       CAST(111000000 + row_number() OVER (PARTITION BY dataset ORDER BY name, description, type) AS VARCHAR) AS id,
       name, description, type, CAST([] AS VARCHAR[]) AS faction_ids
FROM (SELECT DISTINCT dataset, name, description, type FROM l WHERE ability_id = '')
"""

ORPHAN_LINKS_SQL = f"""
WITH d AS ({_CLEAN_DEFINITIONS}), l AS ({_CLEAN_LINKS})
SELECT dataset, ability_id, count(*) AS links, count(DISTINCT datasheet_id) AS datasheets
FROM l
WHERE ability_id <> '' AND NOT EXISTS (SELECT 1 FROM d WHERE d.dataset = l.dataset AND d.id = l.ability_id)
GROUP BY dataset, ability_id
"""

TYPE_CONFLICTS_SQL = f"""
WITH d AS ({_CLEAN_DEFINITIONS}), l AS ({_CLEAN_LINKS})
SELECT dataset, ability_id AS id, list(DISTINCT type ORDER BY type) AS types, min(type) AS kept_type
FROM l
WHERE ability_id <> '' AND EXISTS (SELECT 1 FROM d WHERE d.dataset = l.dataset AND d.id = l.ability_id)
GROUP BY dataset, ability_id
HAVING count(DISTINCT type) > 1
"""

CATALOG_COUNTS_SQL = f"""
WITH c AS ({ABILITY_CATALOG_SQL}),
l AS ({_CLEAN_LINKS}),
ds AS (SELECT dataset FROM abilities UNION SELECT dataset FROM unit_abilities)
SELECT ds.dataset,
  (SELECT count(*) FROM abilities a WHERE a.dataset = ds.dataset) AS definition_rows,
  (SELECT count(*) FROM unit_abilities u WHERE u.dataset = ds.dataset) AS link_rows,
  (SELECT count(*) FROM (SELECT DISTINCT dataset, name, description, type FROM l
                         WHERE ability_id = '' AND l.dataset = ds.dataset)) AS inline_groups,
  (SELECT count(*) FROM c WHERE c.dataset = ds.dataset) AS catalog_rows
FROM ds
"""

KEYED_LINKS_SQL = f"""
SELECT dataset, datasheet_id, line, ability_id, model, name, description, type, parameter
FROM unit_abilities WHERE {_S('ability_id')} <> ''
"""

UNKEYED_LINKS_SQL = f"""
SELECT dataset, datasheet_id, line, ability_id, model, name, description, type, parameter
FROM unit_abilities WHERE {_S('ability_id')} = ''
"""

CLEANED_DEFINITIONS_SQL = _CLEAN_DEFINITIONS

KEYED_LINK_TYPES_SQL = f"""
SELECT dataset, ability_id, type FROM ({_CLEAN_LINKS}) WHERE ability_id <> ''
"""


_RULE_TEXT = """
  SELECT name AS raw FROM abilities UNION SELECT description FROM abilities
  UNION SELECT name FROM unit_abilities UNION SELECT description FROM unit_abilities
"""


def _step_report(step) -> str:
    return f"SELECT raw, {step('raw')} AS result FROM ({_RULE_TEXT})"


FILLED_RULE_TEXT_SQL = _step_report(_fill)
DECODED_ENTITIES_SQL = _step_report(_entities)
BREAKS_AS_NEWLINES_SQL = _step_report(_br)
TAGS_STRIPPED_SQL = _step_report(_tags)
PUNCTUATION_NORMALIZED_SQL = _step_report(_punct)
NON_ASCII_STRIPPED_SQL = _step_report(_ascii)
NEWLINES_NORMALIZED_SQL = _step_report(_newlines)
LINE_EDGES_TRIMMED_SQL = _step_report(_line_edges)
BLANK_LINES_COLLAPSED_SQL = _step_report(_blank_lines)
EDGES_TRIMMED_SQL = _step_report(_edges)

CURRENT_DELIVERIES_SQL = """
WITH a AS (SELECT dataset, batch_id, timezone('UTC', min(received_at)) AS arrived_at
           FROM export_lines GROUP BY dataset, batch_id)
SELECT dataset, arg_max(batch_id, (arrived_at, batch_id)) AS batch_id, max(arrived_at) AS arrived_at,
       count(*) AS deliveries
FROM a GROUP BY dataset
"""

MANIFEST_RUN_TIMES_SQL = """
SELECT run_id, strftime(timezone('UTC', written_at), '%Y-%m-%d %H:%M:%S') AS run_time FROM sync_manifests
"""

STORED_SYNC_STATE_SQL = """
WITH r AS (
  SELECT dataset, written_at, run_id,
         CASE WHEN json_type(manifest, '$.source_version') = 'VARCHAR'
              THEN json_extract_string(manifest, '$.source_version') END AS sv,
         CASE WHEN json_type(manifest, '$.last_sync_run') = 'VARCHAR'
              THEN json_extract_string(manifest, '$.last_sync_run') END AS lr
  FROM sync_manifests WHERE json_valid(manifest) AND json_type(manifest) = 'OBJECT'
),
n AS (SELECT dataset, arg_max(sv, (written_at, run_id)) AS sv, arg_max(lr, (written_at, run_id)) AS lr,
             true AS has FROM r GROUP BY dataset),
d AS (SELECT dataset FROM export_lines UNION SELECT dataset FROM sync_manifests)
SELECT d.dataset,
       CASE WHEN n.has THEN coalesce(n.sv, '0000-00-00 00:00:00') ELSE '0000-00-00 00:00:00' END AS source_version,
       CASE WHEN n.has THEN coalesce(n.lr, '') ELSE '' END AS last_sync_run
FROM d LEFT JOIN n USING (dataset)
"""

GENERATED_ID_TEXT_SQL = f"""
SELECT dataset, rank, CAST(111000000 + rank AS VARCHAR) AS id FROM (
  SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY name, description, type) AS rank
  FROM (SELECT DISTINCT dataset, name, description, type FROM ({_CLEAN_LINKS}) WHERE ability_id = '')
)
"""

INLINE_GROUPS_WITH_EMPTY_FACTIONS_SQL = f"""
SELECT DISTINCT dataset, name, description, type, CAST([] AS VARCHAR[]) AS faction_ids
FROM ({_CLEAN_LINKS}) WHERE ability_id = ''
"""

DEFINITION_LINK_PAIRS_SQL = f"""
WITH g AS ({NESTED_DEFINITIONS_SQL}), l AS ({_CLEAN_LINKS})
SELECT g.dataset, g.id, g.name, g.description, g.faction_ids, l.type
FROM g JOIN l ON g.dataset = l.dataset AND g.id = l.ability_id WHERE l.ability_id <> ''
"""

CATALOG_CANDIDATES_SQL = f"""
SELECT dataset, id, name, description, type, faction_ids FROM ({DEFINITION_LINK_PAIRS_SQL})
UNION ALL
SELECT dataset, id, name, description, type, faction_ids FROM ({GENERATED_ENTITIES_SQL})
"""

ID_COLLISIONS_SQL = f"""
WITH g AS ({GENERATED_ENTITIES_SQL}), d AS ({_CLEAN_DEFINITIONS})
SELECT dataset, id, name AS generated_name FROM g
WHERE EXISTS (SELECT 1 FROM d WHERE d.dataset = g.dataset AND d.id = g.id)
"""

LINE_NUMBER_GAPS_SQL = """
WITH p AS (SELECT batch_id, file_name, line_no, count(*) AS n FROM export_lines GROUP BY ALL)
SELECT batch_id, file_name, count(*) AS distinct_lines, CAST(max(line_no) AS INTEGER) AS max_line_no,
       max(line_no) + 1 - count(*) AS missing_lines, sum(n - 1) AS copies
FROM p GROUP BY batch_id, file_name
"""
