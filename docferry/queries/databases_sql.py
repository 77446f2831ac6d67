"""DuckDB SQL equivalents of the queries in `databases`."""

from docferry.queries.sql_fragments import (
    date_at,
    has_tag,
    is_json,
    latest_changes,
    money_at,
    with_parsed_json,
    snapshot,
    string_at,
    tags_text,
    valid_imports,
)

PUBLISH_DATABASE_BY_COLLECTION = f"""
SELECT collection, uri, content, {tags_text()} AS tags
FROM {snapshot()}
JOIN (VALUES ('disputed'), ('NorthVale'), ('northvale'), ('Île-Varenne'), ('archive')) t(collection)
    ON list_contains(collections, collection)
"""

SELECT_FROM_PUBLISHED_DATABASE = f"""
SELECT uri, content, {tags_text()} AS tags
FROM {snapshot()}
WHERE {has_tag("invoice")} AND ({has_tag("NorthVale")} OR {has_tag("Île-Varenne")})
  AND NOT {has_tag("disputed")}
"""

RESTORE_DATABASE_TO_INSTANT = f"""
SELECT uri, s.content, {tags_text("s.collections")} AS tags, s.seq,
       CASE WHEN later.deleted THEN 'deleted' WHEN NOT later.deleted THEN 'rewritten'
            ELSE 'untouched' END AS afterwards
FROM {snapshot("ts <= TIMESTAMP '2025-02-15'")} s
LEFT JOIN {latest_changes("ts > TIMESTAMP '2025-02-15'")} later USING (uri)
"""

LOAD_SOURCES_WITH_LEDGER = f"""
WITH feed AS (SELECT {is_json("payload")} AS is_valid FROM json_feed),
viewed AS (SELECT DISTINCT employee_id::VARCHAR AS uri FROM employees WHERE employee_id NOTNULL),
imported AS (SELECT uri, count(*) AS n_rows FROM {valid_imports()} GROUP BY uri),
loads(load_no, load_name, n_written, n_replaced, n_rejected) AS (
    SELECT 1, 'feed', count(*) FILTER (is_valid), 0, count(*) FILTER (NOT is_valid) FROM feed
    UNION ALL
    SELECT 2, 'view', count(*), count(*) FILTER (uri IN (SELECT uri FROM doc_store)),
           (SELECT count(*) FROM employees WHERE employee_id IS NULL)
    FROM viewed
    UNION ALL
    SELECT 3, 'imports', count(*),
           count(*) FILTER (uri IN (SELECT uri FROM doc_store UNION SELECT uri FROM viewed)),
           (SELECT count(*) FROM doc_imports) - coalesce(sum(n_rows), 0)::BIGINT
    FROM imported
)
SELECT load_no, load_name, n_written - n_replaced AS n_inserted, n_replaced, n_rejected,
       (SELECT count(*) FROM doc_store)
           + (sum(n_written - n_replaced) OVER (ORDER BY load_no))::BIGINT AS n_docs
FROM loads
"""

QUERY_DATABASE_BY_MEMBERS = f"""
SELECT * FROM (
    SELECT uri, {string_at("vendor")} AS vendor, {date_at("issued")} AS issued,
           {money_at("total")} AS total
    FROM {with_parsed_json(snapshot())}
    WHERE {has_tag("invoice")} AND ({has_tag("disputed")} OR (doc -> '$.paid')::VARCHAR = 'true')
)
WHERE issued BETWEEN DATE '2024-10-01' AND DATE '2025-01-31' AND total >= 500
"""
