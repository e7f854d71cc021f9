"""Reference SQL (DuckDB) for the troubleshooting jobs, used as their tests.

Each constant computes one job's output straight from the Parquet tables,
registered as views under their names. The insert rule is written the
brute-force way: a row is dropped when an earlier row of the same table, or
a stored row, equals it on every column it supplies (pairwise comparison),
independently of the mask aggregation the Spark jobs use.
"""

from stokehold.functions.text import WHITESPACE

_WS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)
_UP = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ'"
_LO = "'abcdefghijklmnopqrstuvwxyz'"


def _lower(x: str) -> str:
    return f"translate({x}, {_UP}, {_LO})"


def _strip(x: str) -> str:
    return f"trim({x}, {_WS})"


# Tables, titles, unique headers and table-level reasons (catalog-free part).
_SHAPES = f"""
g AS (SELECT DISTINCT file_id, table_idx, row_idx, cells FROM word_grids),
t0 AS (
  SELECT file_id, table_idx, count(*) AS n_rows,
         {_strip("coalesce(first(cells[1]) FILTER (WHERE row_idx = 0), '')")} AS title,
         first(list_transform(cells, lambda c: {_strip("c")})) FILTER (WHERE row_idx = 1) AS sh
  FROM g GROUP BY file_id, table_idx),
t AS (
  SELECT file_id, table_idx, n_rows, title, {_lower("title")} AS title_key,
         CASE WHEN sh IS NULL THEN NULL ELSE list_transform(sh, lambda x, i:
           CASE WHEN len(list_filter(sh[1:i], lambda y: y = x)) <= 1 THEN x
                ELSE x || '_' || CAST(len(list_filter(sh[1:i], lambda y: y = x)) AS VARCHAR) END) END
           AS headers
  FROM t0),
tr AS (
  SELECT *, CASE WHEN n_rows = 1 THEN 'one_row'
                 WHEN headers IS NOT NULL AND (
                   len(list_distinct(list_transform(headers, lambda x: {_lower("x")})))
                     < len(headers)
                   OR list_contains(list_transform(headers, lambda x: {_lower("x")}), 'id'))
                 THEN 'header_collision' END AS reason1
  FROM t)"""

# Schemas per title key, the catalog after the load, reasons and incoming rows.
_LOAD = _SHAPES + f""",
cat AS (SELECT table_name, table_ord, headers, {_lower("table_name")} AS title_key FROM table_catalog),
fv AS (
  SELECT title_key, arg_min(title, file_id * 1000000 + table_idx) AS title,
         arg_min(headers, file_id * 1000000 + table_idx) AS headers,
         min(file_id * 1000000 + table_idx) AS first_pos
  FROM tr WHERE n_rows >= 3 AND reason1 IS NULL GROUP BY title_key),
newt AS (
  SELECT title_key, title AS table_name, headers,
         (SELECT coalesce(max(table_ord), 0) FROM cat) + row_number() OVER (ORDER BY first_pos) AS table_ord
  FROM fv WHERE title_key NOT IN (SELECT title_key FROM cat)),
sch AS (
  SELECT title_key, table_name, headers AS schema_headers, table_ord, false AS is_new FROM cat
  UNION ALL
  SELECT title_key, table_name, headers, table_ord, true FROM newt),
tc AS (
  SELECT tr.*, sch.table_name, sch.schema_headers, sch.is_new,
         coalesce(reason1, CASE WHEN n_rows >= 3 AND len(list_filter(tr.headers, lambda h:
             NOT list_contains(list_transform(sch.schema_headers, lambda s: {_lower("s")}), {_lower("h")})))
             > 0 THEN 'unknown_header' END) AS reason
  FROM tr LEFT JOIN sch USING (title_key)),
dr AS (
  SELECT g.file_id, g.table_idx, g.row_idx, tc.table_name, tc.headers, tc.schema_headers, tc.title,
         list_transform(g.cells, lambda c: {_strip("c")}) AS cells,
         len(g.cells) <> len(tc.headers) AS ragged
  FROM g JOIN tc USING (file_id, table_idx)
  WHERE g.row_idx >= 2 AND tc.n_rows >= 3 AND tc.reason IS NULL),
inc AS (
  SELECT file_id, table_idx, row_idx, table_name,
         list_transform(schema_headers, lambda s:
           CASE WHEN list_contains(list_transform(headers, lambda h: {_lower("h")}), {_lower("s")})
                THEN cells[list_position(list_transform(headers, lambda h: {_lower("h")}), {_lower("s")})]
           END) AS aligned
  FROM dr WHERE NOT ragged),
earlier_cover AS (
  SELECT DISTINCT r.file_id, r.table_idx, r.row_idx
  FROM inc r JOIN inc e ON e.table_name = r.table_name
   AND (e.file_id < r.file_id OR (e.file_id = r.file_id AND (e.table_idx < r.table_idx
        OR (e.table_idx = r.table_idx AND e.row_idx < r.row_idx))))
   AND list_transform(r.aligned, lambda x, i: CASE WHEN x IS NULL THEN NULL ELSE e.aligned[i] END)
       IS NOT DISTINCT FROM r.aligned),
counters AS (SELECT table_name, max(id) AS last_id FROM table_rows GROUP BY table_name)"""

_STORED_COVER = """,
known AS (SELECT * FROM table_rows WHERE table_name IN (SELECT table_name FROM table_catalog)),
stored_cover AS (
  SELECT r.file_id, r.table_idx, r.row_idx, count(*) AS matches
  FROM inc r JOIN known s ON s.table_name = r.table_name
   AND list_transform(r.aligned, lambda x, i: CASE WHEN x IS NULL THEN NULL ELSE s.cells[i] END)
       IS NOT DISTINCT FROM r.aligned
  GROUP BY ALL)"""

STRIPPED_WORD_ROWS = f"""
SELECT DISTINCT file_id, table_idx, row_idx, list_transform(cells, lambda c: {_strip("c")}) AS cells
FROM word_grids"""

UNIQUE_WORD_HEADERS = f"""
WITH {_SHAPES}
SELECT file_id, table_idx, headers FROM t WHERE headers IS NOT NULL"""

SHAPED_WORD_ROWS = f"""
WITH {_SHAPES}
SELECT g.file_id, g.table_idx, g.row_idx, t.title, t.headers,
       list_transform(g.cells, lambda c: {_strip("c")}) AS cells
FROM g JOIN t USING (file_id, table_idx) WHERE t.n_rows >= 3 AND g.row_idx >= 2"""

WORD_TABLE_REJECTS = f"""
WITH {_LOAD}
SELECT file_id, table_idx, CAST(NULL AS INTEGER) AS row_idx, reason FROM tc WHERE reason IS NOT NULL
UNION ALL
SELECT file_id, table_idx, row_idx, 'ragged_row' FROM dr WHERE ragged"""

CATALOG_AFTER_LOAD = f"""
WITH {_LOAD}
SELECT table_name, CAST(table_ord AS BIGINT) AS table_ord, schema_headers AS headers FROM sch"""

DISTINCT_INCOMING_ROWS = f"""
WITH {_LOAD}
SELECT table_name, aligned AS cells,
       arg_min(file_id, file_id * 1000000000 + table_idx * 100000 + row_idx) AS file_id,
       arg_min(table_idx, file_id * 1000000000 + table_idx * 100000 + row_idx) AS table_idx,
       arg_min(row_idx, file_id * 1000000000 + table_idx * 100000 + row_idx) AS row_idx
FROM inc GROUP BY table_name, aligned"""

STORED_MATCH_COUNTS = f"""
WITH {_LOAD}{_STORED_COVER}
SELECT i.file_id, i.table_idx, i.row_idx, i.table_name, coalesce(s.matches, 0) AS matches
FROM inc i LEFT JOIN stored_cover s USING (file_id, table_idx, row_idx)"""

INCOMING_ROW_IDS = f"""
WITH {_LOAD}
SELECT file_id, table_idx, row_idx, table_name,
       CAST(coalesce(c.last_id, 0) + row_number() OVER (
         PARTITION BY table_name ORDER BY file_id, table_idx, row_idx) AS BIGINT) AS id
FROM inc LEFT JOIN counters c USING (table_name)"""

INSERTED_NEW_ROWS = f"""
WITH {_LOAD}{_STORED_COVER}
SELECT table_name,
       CAST(coalesce(c.last_id, 0) + row_number() OVER (
         PARTITION BY table_name ORDER BY file_id, table_idx, row_idx) AS BIGINT) AS id,
       aligned AS cells
FROM inc LEFT JOIN counters c USING (table_name)
WHERE (file_id, table_idx, row_idx) NOT IN (SELECT (file_id, table_idx, row_idx) FROM earlier_cover)
  AND (file_id, table_idx, row_idx) NOT IN (SELECT (file_id, table_idx, row_idx) FROM stored_cover)"""

FULL_REFRESH_ROWS = f"""
WITH {_LOAD}
SELECT table_name,
       CAST(coalesce(c.last_id, 0) + row_number() OVER (
         PARTITION BY table_name ORDER BY file_id, table_idx, row_idx) AS BIGINT) AS id,
       aligned AS cells
FROM inc LEFT JOIN counters c USING (table_name)
WHERE (file_id, table_idx, row_idx) NOT IN (SELECT (file_id, table_idx, row_idx) FROM earlier_cover)"""

DISTINCT_ENTRIES_EMPTY_STATE = FULL_REFRESH_ROWS.replace(
    "FROM table_catalog)", "FROM table_catalog WHERE false)").replace(
    "FROM table_catalog),", "FROM table_catalog WHERE false),").replace(
    "FROM table_rows GROUP BY table_name)", "FROM table_rows WHERE false GROUP BY table_name)")

LOAD_SUMMARY = f"""
WITH {_LOAD},
kept AS (
  SELECT table_name, count(*) AS stored FROM inc
  WHERE (file_id, table_idx, row_idx) NOT IN (SELECT (file_id, table_idx, row_idx) FROM earlier_cover)
  GROUP BY table_name),
offered AS (
  SELECT tc.table_name, count(*) AS offered,
         count(*) FILTER (WHERE tc.reason IS NOT NULL OR len(g.cells) <> len(tc.headers)) AS rejected
  FROM g JOIN tc USING (file_id, table_idx)
  WHERE g.row_idx >= 2 AND tc.n_rows >= 3 AND tc.table_name IS NOT NULL GROUP BY tc.table_name)
SELECT sch.table_name, CAST(coalesce(offered, 0) AS BIGINT) AS offered,
       CAST(coalesce(rejected, 0) AS BIGINT) AS rejected, CAST(coalesce(stored, 0) AS BIGINT) AS stored,
       CAST(coalesce(offered, 0) - coalesce(rejected, 0) - coalesce(stored, 0) AS BIGINT) AS duplicates,
       sch.is_new AS new_table
FROM sch LEFT JOIN offered USING (table_name) LEFT JOIN kept USING (table_name)"""

TITLE_KEY_CONFLICTS = f"""
WITH {_SHAPES},
sp AS (SELECT title_key, title AS spelling, count(*) AS tables,
              min(file_id * 1000000 + table_idx) AS first_pos FROM t GROUP BY ALL),
cs AS (SELECT {_lower("table_name")} AS title_key, table_name AS spelling FROM table_catalog),
allsp AS (
  SELECT coalesce(sp.title_key, cs.title_key) AS title_key, coalesce(sp.spelling, cs.spelling) AS spelling,
         CAST(coalesce(sp.tables, 0) AS BIGINT) AS tables, sp.first_pos, cs.spelling IS NOT NULL AS in_cat
  FROM sp FULL JOIN cs ON sp.title_key = cs.title_key AND sp.spelling = cs.spelling),
pick AS (
  SELECT title_key, coalesce(max(spelling) FILTER (WHERE in_cat), arg_min(spelling, first_pos)) AS chosen_spelling,
         count(*) AS n
  FROM allsp GROUP BY title_key)
SELECT a.title_key, a.spelling, a.tables, a.spelling = p.chosen_spelling AS chosen
FROM allsp a JOIN pick p USING (title_key) WHERE p.n >= 2"""

HEADER_CONFLICTS = f"""
WITH {_LOAD}
SELECT file_id, table_idx, table_name, headers, schema_headers,
       CASE WHEN reason = 'unknown_header' THEN 'unknown_header'
            WHEN len(headers) < len(schema_headers) THEN 'subset' ELSE 'reordered' END AS outcome
FROM tc
WHERE n_rows >= 3 AND (reason IS NULL OR reason = 'unknown_header')
  AND headers IS DISTINCT FROM schema_headers"""

NAMED_TABLE_LIST = "SELECT table_name, table_ord FROM table_catalog"

NAMED_TABLE_COLUMNS = """
SELECT table_name, CAST(i - 1 AS INTEGER) AS position, headers[i] AS column_name
FROM table_catalog, range(1, len(headers) + 1) r(i)"""

NAMED_TABLE_CELLS = """
SELECT r.table_name, r.id, CAST(i - 1 AS INTEGER) AS position, c.headers[i] AS column_name,
       r.cells[i] AS value
FROM table_rows r JOIN table_catalog c USING (table_name), range(1, len(c.headers) + 1) x(i)"""

NAMED_TABLE_ROW_COUNTS = """
SELECT c.table_name, CAST(count(r.id) AS BIGINT) AS row_count, max(r.id) AS max_id
FROM table_catalog c LEFT JOIN table_rows r USING (table_name) GROUP BY c.table_name"""

ROWS_AFTER_UPDATES = """
WITH u AS (
  SELECT u.*, count(*) OVER (PARTITION BY u.table_name, u.id) AS n FROM row_updates u),
ok AS (
  SELECT u.table_name, u.id, u.cells FROM u
  JOIN table_catalog c USING (table_name)
  JOIN table_rows r USING (table_name, id)
  WHERE u.n = 1 AND len(u.cells) = len(c.headers))
SELECT r.table_name, r.id, CASE WHEN ok.id IS NOT NULL THEN ok.cells ELSE r.cells END AS cells
FROM table_rows r LEFT JOIN ok USING (table_name, id)"""

ROWS_AFTER_CLEAR_ALL = """
SELECT table_name, id, cells FROM table_rows
WHERE table_name NOT IN (SELECT table_name FROM table_catalog)"""

CATALOG_AFTER_DROPPING_EMPTY = f"""
WITH dropped AS (
  SELECT DISTINCT {_lower("c.table_name")} AS k FROM table_catalog c
  WHERE c.table_name NOT IN (SELECT table_name FROM table_rows))
SELECT table_name, table_ord, headers FROM table_catalog
WHERE {_lower("table_name")} NOT IN (SELECT k FROM dropped)"""

NAMED_ROW_PROBLEMS = """
SELECT r.table_name, r.id,
       CASE WHEN c.table_name IS NULL THEN 'orphan' ELSE 'arity' END AS reason
FROM table_rows r LEFT JOIN table_catalog c USING (table_name)
WHERE c.table_name IS NULL OR len(r.cells) <> len(c.headers)"""

ID_COUNTERS = """
SELECT 'table' AS kind, c.table_name AS scope, CAST(coalesce(max(r.id), 0) AS BIGINT) AS last_id
FROM table_catalog c LEFT JOIN table_rows r USING (table_name) GROUP BY c.table_name
UNION ALL
SELECT 'collection', collection, max(id) FROM file_store GROUP BY collection"""

NAMED_TABLE_EXPORT_COUNTS = """
SELECT c.table_name, CAST(count(r.id) AS BIGINT) AS row_count
FROM table_catalog c LEFT JOIN table_rows r USING (table_name) GROUP BY c.table_name"""

DUPLICATE_STORED_ROWS = """
WITH g AS (
  SELECT table_name, cells, min(id) AS kept_id, count(*) AS copies
  FROM table_rows GROUP BY table_name, cells HAVING count(*) > 1)
SELECT r.table_name, r.id, g.kept_id, CAST(g.copies AS BIGINT) AS copies
FROM table_rows r JOIN g ON r.table_name = g.table_name AND r.cells IS NOT DISTINCT FROM g.cells
WHERE r.id <> g.kept_id"""

RELOAD_CHANGES = f"""
WITH loaded AS ({FULL_REFRESH_ROWS}),
schemas AS ({CATALOG_AFTER_LOAD}),
sides AS (
  SELECT 'removed' AS change, table_name, id, cells FROM table_rows
  WHERE table_name IN (SELECT table_name FROM table_catalog)
  UNION ALL SELECT 'added', table_name, id, cells FROM loaded),
contents AS (
  SELECT change, table_name, min(id) AS id, count(*) AS copies,
         list_transform(range(1, len(headers) + 1), lambda i: cells[i]) AS cells
  FROM sides JOIN schemas USING (table_name) GROUP BY ALL)
SELECT table_name, id, change, cells, copies FROM contents c
WHERE NOT EXISTS (SELECT 1 FROM contents o WHERE o.change <> c.change AND o.table_name = c.table_name
                  AND o.cells IS NOT DISTINCT FROM c.cells)"""

FAULT_PLAYBOOK = f"""
WITH texts AS (
  SELECT r.table_name, r.id, r.rowid AS entry, regexp_replace(headers[i], '_([2-9]|[1-9][0-9]+)$', '') AS kind,
         {_strip("r.cells[i]")} AS text
  FROM (SELECT *, row_number() OVER () AS rowid FROM table_rows) r JOIN table_catalog c USING (table_name),
       unnest(range(1, len(c.headers) + 1)) AS u(i)),
pairs AS (
  SELECT DISTINCT s.entry, s.table_name, s.text AS symptom, a.text AS action
  FROM texts s JOIN texts a ON a.entry = s.entry
  WHERE s.kind IN ('증상', 'Symptom') AND a.kind IN ('조치', 'Action') AND s.text <> '' AND a.text <> ''),
counts AS (
  SELECT symptom, action, count(*) AS entries, count(DISTINCT table_name) AS tables FROM pairs GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY symptom ORDER BY entries DESC, action) AS rank FROM counts)
SELECT symptom, CAST(rank AS INTEGER) AS rank, action, entries, tables FROM ranked WHERE rank <= 3"""

# Query name -> reference SQL, for the queries whose result SQL can state.
ORACLES = {
    "strip_cells": STRIPPED_WORD_ROWS,
    "unique_headers": UNIQUE_WORD_HEADERS,
    "shape_word_tables": SHAPED_WORD_ROWS,
    "reject_bad_word_tables": WORD_TABLE_REJECTS,
    "register_tables": CATALOG_AFTER_LOAD,
    "distinct_incoming_rows": DISTINCT_INCOMING_ROWS,
    "count_matches": STORED_MATCH_COUNTS,
    "assign_row_ids": INCOMING_ROW_IDS,
    "insert_new_rows": INSERTED_NEW_ROWS,
    "load_word_grids": FULL_REFRESH_ROWS,
    "distinct_word_table_entries": DISTINCT_ENTRIES_EMPTY_STATE,
    "load_summary_per_table": LOAD_SUMMARY,
    "title_key_conflicts": TITLE_KEY_CONFLICTS,
    "header_conflicts": HEADER_CONFLICTS,
    "list_tables": NAMED_TABLE_LIST,
    "describe_tables": NAMED_TABLE_COLUMNS,
    "view_table": NAMED_TABLE_CELLS,
    "table_row_counts": NAMED_TABLE_ROW_COUNTS,
    "update_table_rows": ROWS_AFTER_UPDATES,
    "clear_tables": ROWS_AFTER_CLEAR_ALL,
    "drop_tables": CATALOG_AFTER_DROPPING_EMPTY,
    "validate_named_tables": NAMED_ROW_PROBLEMS,
    "export_named_tables": NAMED_TABLE_EXPORT_COUNTS,
    "duplicate_stored_rows": DUPLICATE_STORED_ROWS,
    "reload_changes": RELOAD_CHANGES,
    "fault_playbook": FAULT_PLAYBOOK,
}
