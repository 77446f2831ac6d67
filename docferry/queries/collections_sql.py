"""DuckDB SQL equivalents of the queries in `collections`."""

from docferry.queries.sql_fragments import (
    has_tag,
    with_parsed_json,
    string_at,
    normalized_tags,
    tags_text,
)

_MEMBERSHIPS = f"(SELECT *, unnest({normalized_tags()}) AS collection FROM doc_store)"

COLLECTION_SCAN = f"""
SELECT uri, content, {tags_text()} AS tags FROM doc_store WHERE {has_tag("NorthVale")}
"""

COLLECTION_URIS = f"SELECT uri, host, shard FROM doc_store WHERE {has_tag('open')}"

COLLECTION_COUNT = (
    f"SELECT count(*) AS n_docs FROM doc_store WHERE {has_tag('invoice')}"
)

COLLECTION_FILTER = f"""
SELECT uri, content, len({normalized_tags()})::INTEGER AS n_tags
FROM doc_store
WHERE {has_tag("invoice")}
  AND ({has_tag("open")} OR {has_tag("disputed")})
  AND NOT ({has_tag("NorthVale")} OR {has_tag("SouthMere")})
"""

FETCH_BY_URI = (
    "SELECT uri, content FROM doc_store WHERE uri IN (SELECT uri FROM fetch_requests)"
)

TAG_COLLECTIONS = f"""
SELECT uri, collection, bool_and(added) AS added
FROM (
    SELECT uri, collection, false AS added FROM {_MEMBERSHIPS}
    UNION ALL
    SELECT uri, 'export-2025', true FROM doc_store
    UNION ALL
    SELECT uri, {string_at("type")}, true FROM {with_parsed_json()} WHERE {string_at("type")} <> ''
)
GROUP BY uri, collection
"""

COLLECTION_COUNTS = f"""
SELECT collection, count(uri) AS n_docs, coalesce(sum(strlen(content)), 0)::BIGINT AS n_bytes
FROM (SELECT collection, uri, content FROM {_MEMBERSHIPS} UNION ALL SELECT 'archive', NULL, NULL)
GROUP BY collection
"""

COLLECTION_OVERLAP = f"""
WITH sized AS (
    SELECT uri, collection, count(*) OVER (PARTITION BY collection) AS n FROM {_MEMBERSHIPS}
)
SELECT a.collection AS collection_a, b.collection AS collection_b,
       count(*) AS n_both, a.n AS n_a, b.n AS n_b
FROM sized a JOIN sized b ON a.uri = b.uri AND a.collection < b.collection
GROUP BY a.collection, b.collection, a.n, b.n
"""

SHARD_BALANCE = f"""
WITH cells AS (
    SELECT collection, host, shard,
           count(uri) AS n_docs, coalesce(sum(strlen(content)), 0)::BIGINT AS n_bytes
    FROM (SELECT DISTINCT collection FROM {_MEMBERSHIPS}) names
    CROSS JOIN (SELECT DISTINCT host, shard FROM doc_store) shards
    LEFT JOIN {_MEMBERSHIPS} docs USING (collection, host, shard)
    GROUP BY collection, host, shard
)
SELECT *, (n_docs + 19999) // 20000 AS n_batches,
       n_docs / (sum(n_docs) OVER shards / count(*) OVER shards) AS load_ratio
FROM cells
WINDOW shards AS (PARTITION BY collection)
"""

EXPORT_COLLECTION_FILES = f"""
SELECT uri, host, content, {tags_text()} AS tags FROM doc_store WHERE {has_tag("NorthVale")}
"""
