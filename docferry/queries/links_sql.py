"""DuckDB SQL equivalents of the queries in `links`."""

from docferry.queries.sql_fragments import has_tag, with_parsed_json, string_at

_LINKS = f"""
links AS MATERIALIZED (
    SELECT * FROM (
        SELECT uri, unnest(['vendor', 'parent']) AS link_name,
               unnest([{string_at("vendor")}, {string_at("parent")}]) AS target_uri
        FROM {with_parsed_json()}
    )
    WHERE target_uri IS NOT NULL
)"""

DANGLING_REFERENCES = f"""
WITH {_LINKS}
SELECT *, count(*) OVER (PARTITION BY target_uri) AS n_links
FROM links WHERE target_uri NOT IN (SELECT uri FROM doc_store)
"""

RESOLVE_LINK_CHAINS = f"""
WITH RECURSIVE {_LINKS},
parents AS (
    SELECT uri, target_uri, target_uri IN (SELECT uri FROM doc_store) AS resolves
    FROM links WHERE link_name = 'parent'
),
walks(start, path) AS (
    SELECT uri, [uri] FROM doc_store WHERE {has_tag("vendor")}
    UNION ALL
    SELECT start, list_append(path, target_uri)
    FROM walks JOIN parents ON uri = path[-1]
    WHERE resolves AND NOT list_contains(path, target_uri)
),
longest AS (SELECT start, arg_max(path, len(path)) AS path FROM walks GROUP BY start)
SELECT start AS uri,
       CASE WHEN resolves THEN 'loop' WHEN NOT resolves THEN 'broken'
            ELSE 'root' END AS chain_status,
       CASE WHEN resolves IS NOT true THEN path[-1] END AS top_uri,
       CASE WHEN resolves IS NOT true THEN len(path) - 1 END::INTEGER AS n_steps
FROM longest LEFT JOIN parents ON parents.uri = path[-1]
"""

FETCH_LINKED_DOCUMENTS = f"""
WITH RECURSIVE {_LINKS},
reached(uri, n_hops) USING KEY (uri) AS (
    SELECT uri, 0 FROM doc_store WHERE {has_tag("disputed")}
    UNION ALL
    SELECT DISTINCT target_uri, n_hops + 1
    FROM reached JOIN links USING (uri)
    WHERE target_uri NOT IN (SELECT uri FROM recurring.reached)
)
SELECT uri, n_hops, content FROM reached JOIN doc_store USING (uri)
"""
