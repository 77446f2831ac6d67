"""DuckDB reference SQL for the queries in `upkeep`."""

from docferry.queries.sql_fragments import (
    date_at,
    has_tag,
    money_at,
    with_parsed_json,
    snapshot,
    normalized_tags,
    tags_text,
)

_JANUARY = snapshot("ts < TIMESTAMP '2025-02-01'")
_MID_FEBRUARY = snapshot("ts <= TIMESTAMP '2025-02-15'")
_FEBRUARY = snapshot("ts < TIMESTAMP '2025-03-01'")


def _diff_sql(before: str, after: str) -> str:
    return f"""(
        SELECT coalesce(a.uri, b.uri) AS uri, b.content, b.collections,
               CASE WHEN a.uri IS NULL THEN 'added' WHEN b.uri IS NULL THEN 'removed'
                    ELSE 'modified' END AS change
        FROM {before} a FULL JOIN {after} b ON a.uri = b.uri
        WHERE a.uri IS NULL OR b.uri IS NULL OR a.content IS DISTINCT FROM b.content
            OR {normalized_tags("a.collections")} <> {normalized_tags("b.collections")}
    )"""


REORGANIZE_DATABASE_IN_PLACE = f"""
SELECT uri, content, {tags_text()} AS tags, {date_at("issued")} AS issued,
       {money_at("total")} AS total
FROM {with_parsed_json(snapshot())}
WHERE {has_tag("invoice")}
"""

REBALANCE_SHARDS = """
WITH sizes AS (
    SELECT host, shard, count(*) AS n, host <> min(host) OVER () AS stays
    FROM doc_store GROUP BY host, shard
    UNION ALL
    SELECT 'spare', unnest(['1', '2', '3']), 0, true
),
totals AS (SELECT sum(n)::BIGINT AS n_docs, count(*) FILTER (stays) AS n_shards FROM sizes),
excesses AS (
    SELECT host, shard, row_number() OVER (ORDER BY stays DESC, n DESC, host, shard) AS fullest,
           n - if(stays, n_docs // n_shards + (fullest <= n_docs % n_shards)::INT, 0) AS excess
    FROM sizes, totals
),
leaving AS (
    SELECT uri, row_number() OVER (ORDER BY host, shard, md5(uri), uri) AS number
    FROM (
        SELECT * FROM doc_store JOIN excesses USING (host, shard)
        QUALIFY row_number() OVER (PARTITION BY host, shard ORDER BY md5(uri), uri) <= excess
    )
),
room AS (
    SELECT host, shard, row_number() OVER (ORDER BY host, shard) AS number
    FROM (SELECT host, shard, unnest(range(-excess)) FROM excesses)
)
SELECT uri, d.host AS old_host, d.shard AS old_shard,
       coalesce(room.host, d.host) AS host, coalesce(room.shard, d.shard) AS shard
FROM doc_store d LEFT JOIN leaving USING (uri) LEFT JOIN room USING (number)
"""

EXPORT_CHANGES_SINCE_LOAD = f"""
SELECT uri, change, content, {tags_text()} AS tags FROM {_diff_sql(_JANUARY, snapshot())}
"""

UNDO_ONE_LOAD = f"""
WITH undone AS (
    SELECT uri FROM {_diff_sql(_JANUARY, _FEBRUARY)}
    EXCEPT
    SELECT uri FROM {_diff_sql(_FEBRUARY, snapshot())}
)
SELECT uri, content, {tags_text()} AS tags, true AS restored
FROM {_JANUARY} WHERE uri IN (SELECT uri FROM undone)
UNION ALL
SELECT uri, content, {tags_text()}, false
FROM {snapshot()} WHERE uri NOT IN (SELECT uri FROM undone)
"""

REWIND_ONE_COLLECTION = f"""
SELECT uri, content, {tags_text()} AS tags
FROM (
    SELECT *, true AS is_past FROM {_MID_FEBRUARY} UNION ALL SELECT *, false FROM {snapshot()}
)
QUALIFY is_past = bool_or({has_tag("invoice")}) OVER (PARTITION BY uri)
"""
