"""DuckDB SQL equivalents of the queries in `batches`."""

from docferry.queries.sql_fragments import has_tag, is_json


def _batched_sql(size: int, condition: str = "true") -> str:
    return f"""(
        SELECT *, (place // {size} + 1)::INTEGER AS batch_no,
               (place % {size} + 1)::INTEGER AS batch_offset
        FROM (SELECT *, row_number() OVER (PARTITION BY host, shard ORDER BY uri) - 1 AS place
              FROM doc_store WHERE {condition})
    )"""


def _manifest_sql(size: int, condition: str = "true") -> str:
    return f"""(
        SELECT host, shard, batch_no, count(*) AS n_docs,
               min(uri) AS first_uri, max(uri) AS last_uri
        FROM {_batched_sql(size, condition)} GROUP BY ALL
    )"""


def _interleave_by_host_sql(manifest: str) -> str:
    return f"""(
        SELECT * EXCLUDE (turn), row_number() OVER (ORDER BY turn, host) AS batch_position
        FROM (SELECT *, row_number() OVER (PARTITION BY host ORDER BY batch_no, shard) AS turn
              FROM {manifest})
    )"""


ASSIGN_BATCHES = (
    f"SELECT uri, host, shard, batch_no, batch_offset FROM {_batched_sql(20000)}"
)

BATCH_MANIFEST = f"SELECT * FROM {_manifest_sql(20000, has_tag('invoice'))}"

INTERLEAVE_BATCHES = f"""
SELECT 20000 AS batch_size, * FROM {_interleave_by_host_sql(_manifest_sql(20000))}
UNION ALL
SELECT 50, * FROM {_interleave_by_host_sql(_manifest_sql(50))}
"""

_FETCHED_BATCHES = f"""(
    SELECT host, shard, batch_no, count(*) AS n_docs,
           count(*) FILTER ({is_json("content")}) AS n_json
    FROM {_batched_sql(20000, has_tag("invoice"))} GROUP BY ALL
)"""

BATCHED_COLLECTION_READ = f"""
SELECT host, shard, batch_no, batch_position, n_docs, n_json FROM {_interleave_by_host_sql(_FETCHED_BATCHES)}
"""
