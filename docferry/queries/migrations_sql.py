"""DuckDB reference SQL for the queries in `migrations`."""

from docferry.queries.sql_fragments import (
    date_at,
    has_tag,
    json_value,
    build_json_object,
    with_parsed_json,
    normalized_tags,
    valid_imports,
)


def _cast_money_sql(column: str) -> str:
    return f"TRY_CAST({column}::VARCHAR AS DECIMAL(18, 2))"


def _json_number_sql(value: str) -> str:
    return f"coalesce(({value})::VARCHAR, 'null')"


def _json_kind_sql(value: str) -> str:
    return f"""CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE replace(lower(json_type({value})), 'varchar', 'string') END"""


_LINE = build_json_object(
    {name: _json_number_sql(name) for name in ("no", "part", "price")}
)
_CUSTOMER = build_json_object(
    {"name": json_value("c_name"), "nation": json_value("n_name")}
)
_ORDER = build_json_object(
    {
        "id": _json_number_sql("o_orderkey"),
        "placed": json_value("o_orderdate::DATE"),
        "total": _json_number_sql(_cast_money_sql("o_totalprice")),
        "customer": f"if(c_custkey IS NULL, 'null', {_CUSTOMER})",
        "lines": "'[' || coalesce(lines, '') || ']'",
        "schemaVersion": "'2'",
    }
)

MIGRATE_BY_MAPPING = f"""
SELECT '/orders/' || o_orderkey || '.json' AS uri, {_ORDER} AS content,
       coalesce(n_lines, 0)::INTEGER AS n_lines
FROM orders
LEFT JOIN customer ON c_custkey = o_custkey
LEFT JOIN nation ON n_nationkey = c_nationkey
LEFT JOIN (
    SELECT l_orderkey, count(*) AS n_lines,
           string_agg({_LINE}, ',' ORDER BY no NULLS FIRST, part NULLS FIRST, price NULLS FIRST)
               AS lines
    FROM (SELECT l_orderkey, l_linenumber AS no, l_partkey AS part,
                 {_cast_money_sql("l_extendedprice")} AS price FROM lineitem)
    GROUP BY l_orderkey
) ON l_orderkey = o_orderkey
"""

_NAMES = {name: json_value(name) for name in ("last_name", "job_title")}
_ID = json_value("employee_id::VARCHAR")
_SALARY = json_value("salary::VARCHAR")
_EMPLOYEE = build_json_object({"employee_id": _ID, **_NAMES, "salary": _SALARY})
_TYPED_ROW = build_json_object({**_NAMES, "salary": _json_number_sql("salary")})

SYNC_COLLECTION_BY_MAPPING = f"""
WITH mapped AS (
    SELECT employee_id::VARCHAR AS uri, {_EMPLOYEE} AS content
    FROM employees WHERE employee_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY employee_id ORDER BY modified_at DESC NULLS LAST, {_TYPED_ROW} DESC
    ) = 1
)
SELECT m.uri, if(d.uri IS NULL, 'added', 'modified') AS change, m.content
FROM mapped m LEFT JOIN doc_store d ON d.uri = m.uri
WHERE d.content IS DISTINCT FROM m.content OR {normalized_tags()} <> ['employee']
UNION ALL
SELECT uri, 'removed', NULL FROM doc_store ANTI JOIN mapped USING (uri) WHERE {has_tag("employee")}
"""

VALIDATE_DOCUMENTS = f"""
WITH invoices AS (SELECT uri, doc FROM {with_parsed_json()} WHERE {has_tag("invoice")}),
objects AS (SELECT * FROM invoices WHERE json_type(doc) = 'OBJECT'),
lines AS (
    SELECT uri, doc, '/lines/' || unnest(range(json_array_length(doc, '$.lines')::BIGINT)) AS line
    FROM objects
),
wanted(uri, doc, json_pointer, kind) AS (
    SELECT uri, doc, unnest(['/invoiceId', '/total', '/vendor', '/issued', '/paid', '/lines']),
           unnest(['number', 'number', 'string', 'string', 'boolean', 'array'])
    FROM objects
    UNION ALL
    SELECT uri, doc, line, 'object' FROM lines
    UNION ALL
    SELECT uri, doc, line || unnest(['/sku', '/qty', '/price']),
           unnest(['string', 'number', 'number'])
    FROM lines WHERE json_type(doc, line) = 'OBJECT'
)
SELECT uri, json_pointer,
       CASE WHEN coalesce(json_type(doc, json_pointer), 'NULL') = 'NULL' THEN 'missing'
            WHEN {_json_kind_sql("doc, json_pointer")} <> kind THEN 'wrong_kind'
            WHEN json_pointer = '/lines' AND json_array_length(doc, '$.lines') = 0 THEN 'bad_value'
            WHEN json_pointer = '/issued' AND ({date_at("issued")}) IS NULL THEN 'bad_value'
       END AS problem
FROM wanted WHERE problem IS NOT NULL
UNION ALL
SELECT uri, '', 'not_object' FROM invoices ANTI JOIN objects USING (uri)
"""

ENFORCE_RULES_ON_CHANGES = f"""
WITH versions AS (
    SELECT uri, content, collections, NULL AS ts, NULL AS seq, false AS deleted FROM doc_store
    UNION
    SELECT uri, content, collections, ts, seq, deleted FROM doc_changes
),
judged AS (
    SELECT *, NOT deleted AND (
        {has_tag("invoice")} AND {_json_kind_sql("doc, '/total'")} IS DISTINCT FROM 'number'
        OR {has_tag("invoice")} AND {_json_kind_sql("doc, '/paid'")} IS DISTINCT FROM 'boolean'
        OR {has_tag("vendor")} AND {_json_kind_sql("doc, '/name'")} IS DISTINCT FROM 'string'
    ) AS is_refused
    FROM {with_parsed_json("versions")}
),
newest AS (
    SELECT uri, content, NOT is_refused AND NOT deleted AS is_stored,
           count(*) FILTER (is_refused) OVER (PARTITION BY uri) AS n_refused
    FROM judged
    QUALIFY row_number() OVER (
        PARTITION BY uri ORDER BY is_refused, ts DESC NULLS LAST, seq DESC
    ) = 1
)
SELECT uri, is_stored, if(is_stored, content, NULL) AS content, n_refused
FROM newest WHERE is_stored OR n_refused > 0
"""

SCREEN_AND_REPAIR_IMPORTS = f"""
WITH last_exports AS (
    SELECT uri, collection IS NOT DISTINCT FROM 'invoice' AS is_ruled, {_json_kind_sql("content")} AS body,
           coalesce({_json_kind_sql("content, '/total'")}, '') AS total,
           coalesce({_json_kind_sql("content, '/vendor'")}, '') AS vendor,
           coalesce({_json_kind_sql("content, '/paid'")}, '') AS paid
    FROM {valid_imports()}
    QUALIFY row_number() OVER (
        PARTITION BY uri
        ORDER BY exported_at DESC NULLS LAST, content DESC, collection DESC NULLS LAST
    ) = 1
),
checked AS (
    SELECT uri, NOT is_ruled OR [total, vendor, paid] = ['number', 'string', 'boolean'] AS passes,
           CASE WHEN NOT is_ruled THEN 0 WHEN body <> 'object' THEN 1
                ELSE (total NOT IN ('number', 'string'))::INT + (vendor <> 'string')::INT
           END::BIGINT AS n_violations
    FROM last_exports
)
SELECT uri, CASE WHEN passes THEN 'accepted' WHEN n_violations = 0 THEN 'repaired'
                 ELSE 'quarantined' END AS fate, n_violations
FROM checked
"""

# DuckDB parses fractional JSON numbers as doubles, so they are only compared at double precision.
MIGRATION_MEMBER_DIFF = f"""
WITH RECURSIVE pairs(uri, json_pointer, before, after) AS (
    SELECT uri, '', s.doc::JSON, i.content::JSON
    FROM {with_parsed_json()} s JOIN {valid_imports()} i USING (uri)
    QUALIFY row_number() OVER (
        PARTITION BY uri ORDER BY exported_at DESC NULLS LAST, i.content DESC) = 1
    UNION ALL
    SELECT uri, json_pointer || step, before -> step, after -> step
    FROM (
        SELECT *, '/' || replace(replace(unnest(
            if(json_type(before) = 'OBJECT',
               list_distinct(json_keys(before) || json_keys(after)),
               range(greatest(json_array_length(before), json_array_length(after))::BIGINT)
                   ::VARCHAR[])), '~', '~0'), '/', '~1') AS step
        FROM pairs WHERE json_type(before) = json_type(after)
    )
)
SELECT uri, json_pointer,
       CASE WHEN old_kind IS NULL THEN 'added' WHEN new_kind IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       old_kind, new_kind
FROM (
    SELECT *, coalesce({_json_kind_sql("before")}, if(json_pointer = '', 'invalid', NULL)) AS old_kind,
           {_json_kind_sql("after")} AS new_kind, before ->> '$' AS was, after ->> '$' AS becomes
    FROM pairs
)
WHERE old_kind IS DISTINCT FROM new_kind
   OR old_kind IN ('string', 'boolean') AND was <> becomes
   OR old_kind = 'number' AND (TRY_CAST(was AS DOUBLE) <> TRY_CAST(becomes AS DOUBLE)
                               OR TRY_CAST(was AS HUGEINT) <> TRY_CAST(becomes AS HUGEINT))
"""
