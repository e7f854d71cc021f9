"""Reference SQL (DuckDB) for the file-collection jobs, used as their tests."""

_BASE = "regexp_extract(path, '[^/]*$')"

# The markup around a base64 payload; the SQL states it independently.
_FRAME = "'<iframe src=\"data:application/pdf;base64,' || to_base64(file_data) || '\" width=\"700\" height=\"1000\"'"

STORED_COLLECTIONS = "SELECT collection, id, file_name, file_data FROM file_store"

PAYLOADS_AS_BASE64 = "SELECT collection, id, to_base64(file_data) AS b64 FROM file_store"

MANUAL_VIEWER_MARKUP = f"""
SELECT id, {_FRAME} || '></iframe>' AS html
FROM file_store
WHERE collection = 'pdf_files' AND file_data IS NOT NULL AND octet_length(file_data) > 0"""

INSPECTION_PAGE = f"""
SELECT id, file_name, {_FRAME} || ' type=\"application/pdf\"></iframe>' AS html,
       CAST(octet_length(file_data) AS BIGINT) AS payload_bytes
FROM file_store WHERE collection = 'inspection_items' AND file_data IS NOT NULL"""

FIRST_MANUAL_PAGE = f"""
SELECT id, file_name, {_FRAME} || '></iframe>' AS html
FROM file_store
WHERE collection = 'pdf_files' AND id = 1 AND file_data IS NOT NULL AND octet_length(file_data) > 0"""

UPLOADS_BY_FILE = """
SELECT path, sha256(content) AS content_sha256, CAST(max(length) AS BIGINT) AS length,
       min(landed_at) AS first_landed_at, CAST(count(DISTINCT landed_at) AS BIGINT) AS landings
FROM uploads GROUP BY path, sha256(content)"""

REPEATED_STORED_FILES = """
SELECT collection, file_name, sha256(file_data) AS content_sha256,
       CAST(count(*) AS BIGINT) AS copies, list_sort(list(id)) AS ids
FROM file_store WHERE file_data IS NOT NULL
GROUP BY collection, file_name, sha256(file_data) HAVING count(*) >= 2"""

COLLECTION_SIZES = """
SELECT collection, CAST(count(*) AS BIGINT) AS files,
       CAST(count(*) FILTER (WHERE file_data IS NULL) AS BIGINT) AS null_payloads,
       CAST(count(*) FILTER (WHERE octet_length(file_data) = 0) AS BIGINT) AS empty_payloads,
       CAST(coalesce(sum(octet_length(file_data)), 0) AS BIGINT) AS total_bytes,
       max(id) AS max_id
FROM file_store GROUP BY collection"""

LANDED_PDF_FILES = f"""
SELECT DISTINCT path, {_BASE} AS file_name, landed_at, length, content
FROM uploads WHERE lower({_BASE}) LIKE '%.pdf'"""

INGESTED_UPLOADS = f"""
WITH u AS (SELECT DISTINCT path, landed_at, content FROM uploads),
r AS (
  SELECT *, CASE
      WHEN lower(string_split(path, '/')[-4]) = 'manuals' AND lower({_BASE}) LIKE '%.pdf' THEN 'pdf_files'
      WHEN lower(string_split(path, '/')[-4]) = 'inspection' AND lower({_BASE}) LIKE '%.pdf' THEN 'inspection_items'
      WHEN lower(string_split(path, '/')[-4]) = 'inventory' AND lower({_BASE}) LIKE '%.xlsx' THEN 'inventory'
      WHEN lower(string_split(path, '/')[-4]) = 'checklists' AND lower({_BASE}) LIKE '%.xlsx' THEN 'inspection_notes'
    END AS collection
  FROM u),
m AS (SELECT collection, max(id) AS last_id FROM file_store GROUP BY collection)
SELECT collection,
       CAST(coalesce(m.last_id, 0) + row_number() OVER (PARTITION BY collection ORDER BY landed_at, path)
            AS BIGINT) AS id,
       {_BASE} AS file_name, content AS file_data
FROM r LEFT JOIN m USING (collection) WHERE collection IS NOT NULL"""

MANUALS_LISTING = "SELECT id, file_name FROM file_store WHERE collection = 'pdf_files'"

FIRST_MANUAL_PAYLOAD = "SELECT id, file_data FROM file_store WHERE collection = 'pdf_files' AND id = 1"

USABLE_PAYLOADS = """
SELECT collection, id, file_name, CAST(octet_length(file_data) AS BIGINT) AS length
FROM file_store
WHERE file_data IS NOT NULL AND (collection <> 'pdf_files' OR octet_length(file_data) > 0)"""

MANUALS_WITH_PAYLOADS = """
SELECT 'pdf_files' AS collection, k.id, f.file_data
FROM (SELECT DISTINCT id FROM file_store WHERE collection = 'pdf_files') k
LEFT JOIN file_store f ON f.collection = 'pdf_files' AND f.id = k.id"""

STORE_WITHOUT_EMPTY_FILES = """
SELECT collection, id, file_name, file_data FROM file_store
WHERE file_data IS NOT NULL AND octet_length(file_data) > 0"""

STORE_WITHOUT_MANUALS = """
SELECT collection, id, file_name, file_data FROM file_store WHERE collection <> 'pdf_files'"""

EXPORTED_FILES = """
SELECT collection, id, collection || '/' || CAST(id AS VARCHAR) || '/' || regexp_extract(file_name, '[^/]*$')
       AS out_path, CAST(octet_length(file_data) AS BIGINT) AS bytes_written
FROM file_store WHERE file_data IS NOT NULL"""

ID_COUNTERS = """
SELECT 'table' AS kind, c.table_name AS scope, CAST(coalesce(max(r.id), 0) AS BIGINT) AS last_id
FROM table_catalog c LEFT JOIN table_rows r USING (table_name) GROUP BY c.table_name
UNION ALL
SELECT 'collection', collection, max(id) FROM file_store GROUP BY collection"""

LANDING_ISSUES = f"""
WITH u AS (SELECT DISTINCT path, landed_at, modification_time, length FROM uploads),
r AS (SELECT *, lower(string_split(path, '/')[-4]) AS folder, {_BASE} AS file_name FROM u),
f AS (
  SELECT *, (folder IN ('manuals', 'inspection') AND lower(file_name) LIKE '%.pdf')
            OR (folder IN ('inventory', 'checklists') AND lower(file_name) LIKE '%.xlsx') AS stored,
            folder = 'troubleshooting' AND lower(file_name) LIKE '%.docx' AS word_guide,
            folder IN ('manuals', 'inspection', 'inventory', 'checklists') AS known
  FROM r),
i AS (
  SELECT *, unnest([
    CASE WHEN NOT stored AND NOT word_guide AND NOT known THEN 'unknown_folder' END,
    CASE WHEN NOT stored AND known THEN 'wrong_extension' END,
    CASE WHEN starts_with(file_name, '.~lock.') THEN 'lock_file_name' END,
    CASE WHEN NOT starts_with(file_name, '.~lock.')
              AND (starts_with(file_name, '_') OR starts_with(file_name, '.')) THEN 'hidden_name' END,
    CASE WHEN length = 0 THEN 'empty_file' END,
    CASE WHEN epoch(landed_at) - epoch(modification_time) > 86400 THEN 'late' END]) AS issue
  FROM f)
SELECT path, landed_at, folder, file_name, length, stored, issue FROM i WHERE issue IS NOT NULL"""

# Query name -> reference SQL, for the queries whose result SQL can state.
ORACLES = {
    "open_collection": STORED_COLLECTIONS,
    "payload_base64": PAYLOADS_AS_BASE64,
    "pdf_embed_html": MANUAL_VIEWER_MARKUP,
    "render_inspection_pdfs": INSPECTION_PAGE,
    "render_manual_pdf": FIRST_MANUAL_PAGE,
    "dedupe_uploads": UPLOADS_BY_FILE,
    "duplicate_stored_files": REPEATED_STORED_FILES,
    "collection_sizes": COLLECTION_SIZES,
    "read_files": LANDED_PDF_FILES,
    "ingest_uploads": INGESTED_UPLOADS,
    "list_files": MANUALS_LISTING,
    "get_file": FIRST_MANUAL_PAYLOAD,
    "valid_payloads": USABLE_PAYLOADS,
    "fetch_payloads": MANUALS_WITH_PAYLOADS,
    "delete_files": STORE_WITHOUT_EMPTY_FILES,
    "reset_collection": STORE_WITHOUT_MANUALS,
    "export_files": EXPORTED_FILES,
    "derive_id_counters": ID_COUNTERS,
    "landing_issues": LANDING_ISSUES,
}
