"""DuckDB reference SQL for the queries in `versions`."""

from docferry.queries.sql_fragments import (
    has_tag,
    latest_changes,
    snapshot,
    normalized_tags,
    tags_text,
)

COUNT_COLLECTION_AT_SNAPSHOT = f"""
SELECT 'NorthVale' AS collection, TIMESTAMP '2025-02-15' AS as_of, count(*) AS n_docs
FROM {snapshot("ts <= TIMESTAMP '2025-02-15'")}
WHERE {has_tag("NorthVale")}
"""

READ_COLLECTION_AT_SNAPSHOT = f"""
SELECT uri, content, {tags_text()} AS tags, seq
FROM {snapshot("ts <= TIMESTAMP '2025-02-15'")}
WHERE {has_tag("NorthVale")}
"""

SNAPSHOT_READ = f"""
SELECT uri, content, ts, seq
FROM {latest_changes("ts <= TIMESTAMP '2025-02-15'")}
WHERE NOT deleted AND {has_tag("open")}
"""

APPLY_CHANGE_LOG = f"SELECT uri, content, {tags_text()} AS tags, seq FROM {snapshot()}"

SNAPSHOT_DIFF = f"""
SELECT * FROM (
    SELECT coalesce(a.uri, b.uri) AS uri,
           CASE WHEN a.uri IS NULL THEN 'added' WHEN b.uri IS NULL THEN 'removed'
                ELSE 'modified' END AS change_kind,
           CASE WHEN a.uri = b.uri THEN a.content IS DISTINCT FROM b.content END AS body_changed,
           CASE WHEN a.uri = b.uri
                THEN {normalized_tags("a.collections")} <> {normalized_tags("b.collections")} END AS tags_changed,
           b.content
    FROM {snapshot("ts <= TIMESTAMP '2025-02-01'")} a
    FULL JOIN {snapshot("ts <= TIMESTAMP '2025-03-01'")} b ON a.uri = b.uri
)
WHERE change_kind <> 'modified' OR body_changed OR tags_changed
"""

FETCH_AS_OF = """
SELECT request_id,
       CASE WHEN c.deleted THEN 'deleted' WHEN c.uri IS NOT NULL OR s.uri IS NOT NULL THEN 'found'
            ELSE 'unknown' END AS status,
       c.seq,
       CASE WHEN c.uri IS NULL THEN s.content WHEN NOT c.deleted THEN c.content END AS content
FROM fetch_requests r
LEFT JOIN doc_changes c ON c.uri = r.uri AND c.ts <= coalesce(r.as_of, TIMESTAMP 'infinity')
LEFT JOIN doc_store s ON s.uri = r.uri
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY c.ts DESC, c.seq DESC) = 1
"""

DOCUMENT_VERSION_HISTORY = """
SELECT seq, uri, row_number() OVER changes AS version_no,
       ts AS valid_from, lead(ts) OVER changes AS valid_to,
       CASE WHEN deleted THEN 'delete'
            WHEN lag(deleted, 1, true) OVER changes THEN 'create'
            WHEN lag(content) OVER changes IS NOT DISTINCT FROM content THEN 'rewrite'
            ELSE 'update' END AS operation
FROM (SELECT DISTINCT uri, ts, seq, deleted, content FROM doc_changes)
WINDOW changes AS (PARTITION BY uri ORDER BY ts, seq)
"""

COMPACT_CHANGE_LOG = f"""
SELECT seq, uri, ts, deleted, content FROM doc_changes WHERE ts > TIMESTAMP '2025-03-01'
UNION
SELECT seq, uri, ts, deleted, content FROM {latest_changes("ts <= TIMESTAMP '2025-03-01'")}
"""

DAILY_COLLECTION_SIZES = f"""
WITH states AS (
    SELECT uri, collections, deleted, ts,
           lead(ts, 1, TIMESTAMP 'infinity') OVER (PARTITION BY uri ORDER BY ts, seq) AS until
    FROM (
        SELECT uri, collections, deleted, ts, seq FROM doc_changes
        UNION ALL
        SELECT uri, collections, false, TIMESTAMP '-infinity', 0 FROM doc_store
    )
),
midnights AS (
    SELECT unnest(generate_series(TIMESTAMP '2025-01-02', TIMESTAMP '2025-04-01', INTERVAL 1 DAY))
        AS midnight
)
SELECT midnight::DATE - 1 AS as_of_day, collection, count(*) AS n_docs
FROM (SELECT ts, until, unnest({normalized_tags()}) AS collection FROM states WHERE NOT deleted)
JOIN midnights ON ts < midnight AND midnight <= until
GROUP BY ALL
"""
