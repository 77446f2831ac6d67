"""DuckDB reference SQL for the queries in `loads`."""

from docferry.queries.sql_fragments import (
    flat_json_object,
    has_tag,
    is_json,
    json_value,
    build_json_object,
    with_parsed_json,
    string_at,
    tags_text,
    valid_imports,
)

_EMPLOYEE_COLUMNS = (
    "employee_id first_name last_name job_title department_id manager_id phone email city "
    "hire_date salary salaried notes badge modified_at"
).split()
_FLAT_EMPLOYEE = flat_json_object(_EMPLOYEE_COLUMNS, {"badge": "to_base64(badge)"})


def _merge_into_store_sql(updates_sql: str) -> str:
    return f"""(
        SELECT uri, coalesce(w.content, s.content) AS content,
               CASE WHEN w.uri IS NULL THEN s.collections ELSE w.collections END AS collections,
               CASE WHEN w.uri IS NULL THEN 'kept' WHEN s.uri IS NULL THEN 'inserted'
                    ELSE 'replaced' END AS outcome
        FROM doc_store s FULL JOIN ({updates_sql}) w USING (uri)
    )"""


KEY_ROWS = "SELECT employee_id::VARCHAR AS uri, first_name, last_name, modified_at FROM employees"

ROWS_TO_JSON = f"SELECT employee_id, {_FLAT_EMPLOYEE} AS content FROM employees"

_TYPED_EMPLOYEE = build_json_object(
    {name: json_value(name) for name in _EMPLOYEE_COLUMNS}
    | {
        "salary": "coalesce(salary::VARCHAR, 'null')",
        "badge": json_value("to_base64(badge)"),
        "modified_at": json_value("strftime(modified_at, '%Y-%m-%dT%H:%M:%S.%f')"),
    }
)

ROWS_TO_TYPED_JSON = f"SELECT employee_id, {_TYPED_EMPLOYEE} AS content FROM employees"

EMPLOYEE_VIEW_TO_DOCUMENTS = f"""
SELECT employee_id::VARCHAR AS uri, {_FLAT_EMPLOYEE} AS content
FROM employees
WHERE employee_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY uri ORDER BY modified_at DESC NULLS LAST, content DESC) = 1
"""

SAVE_ROWS = f"""
SELECT employee_id::VARCHAR AS uri,
       {flat_json_object(["pay_id", "employee_id", "effective_date", "rate", "reason"])} AS content,
       {tags_text("['pay', nullif(reason, '')]")} AS tags
FROM pay_history
QUALIFY row_number() OVER (
    PARTITION BY uri ORDER BY effective_date DESC NULLS LAST, pay_id DESC
) = 1
"""

SAVE_ROWS_THEN_COUNT = """
SELECT collection, count(*) AS n_docs, min(uri) AS first_uri, max(uri) AS last_uri
FROM (SELECT c_custkey::VARCHAR AS uri,
             unnest(list_distinct(['customer', nullif(c_mktsegment, '')])) AS collection
      FROM customer)
GROUP BY collection
"""

_PAY_ENTRY = build_json_object(
    {
        "effective_date": json_value("effective_date"),
        "rate": "coalesce(rate::VARCHAR, 'null')",
        "reason": json_value("reason"),
    }
)
_NESTED_EMPLOYEE = build_json_object(
    {
        "employee_id": json_value("employee_id"),
        "last_name": json_value("last_name"),
        "department": json_value("name"),
        "pay": "'[' || coalesce(entries, '') || ']'",
    }
)

RELATIONAL_TO_NESTED_DOCUMENTS = f"""
WITH newest AS (
    SELECT * FROM employees WHERE employee_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY employee_id
        ORDER BY modified_at DESC NULLS LAST, department_id DESC NULLS LAST,
                 last_name DESC NULLS LAST
    ) = 1
),
pay AS (
    SELECT employee_id, count(*) AS n_pay,
           string_agg({_PAY_ENTRY}, ',' ORDER BY effective_date NULLS FIRST, pay_id) AS entries
    FROM pay_history GROUP BY employee_id
)
SELECT '/employees/' || employee_id || '.json' AS uri, {_NESTED_EMPLOYEE} AS content,
       coalesce(n_pay, 0)::INTEGER AS n_pay
FROM newest LEFT JOIN departments USING (department_id) LEFT JOIN pay USING (employee_id)
"""

MIGRATE_RELATIONAL_SCHEMA = "UNION ALL".join(
    f"""
SELECT '{table}' AS collection, count(*) AS n_docs,
       coalesce(sum(len(cells)), 0)::BIGINT AS n_members,
       coalesce(sum(len(list_filter(cells, lambda cell: cell = ''))), 0)::BIGINT AS n_empty
FROM (SELECT [*COLUMNS(*)] AS cells FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM {table}))
"""
    for table in (
        "region",
        "nation",
        "customer",
        "supplier",
        "part",
        "orders",
        "lineitem",
    )
)

SAVE_KEYED_DOCUMENTS = f"""
SELECT uri, content, source AS tags
FROM {valid_imports()}
QUALIFY row_number() OVER (
    PARTITION BY uri ORDER BY exported_at DESC NULLS LAST, content DESC, source DESC
) = 1
"""

_LAST_IMPORTS = f"""
    SELECT uri, content, ['migrated', nullif(collection, '')] AS collections
    FROM {valid_imports()}
    QUALIFY row_number() OVER (
        PARTITION BY uri
        ORDER BY exported_at DESC NULLS LAST, content DESC, collection DESC NULLS LAST
    ) = 1
"""

MIGRATE_KEYED_DOCUMENTS = f"""
SELECT uri, content, {tags_text()} AS tags, outcome FROM {_merge_into_store_sql(_LAST_IMPORTS)}
"""

_MODIFIED_EMPLOYEES = f"""
    SELECT uri, content, ['employee'] AS collections
    FROM (SELECT employee_id::VARCHAR AS uri, modified_at,
                 {flat_json_object(["employee_id", "last_name", "job_title", "salary"])} AS content
          FROM employees)
    WHERE uri IS NOT NULL AND modified_at >= TIMESTAMP '2025-01-01'
    QUALIFY row_number() OVER (PARTITION BY uri ORDER BY modified_at DESC, content DESC) = 1
"""

UPSERT_BY_URI = (
    f"SELECT uri, content, outcome FROM {_merge_into_store_sql(_MODIFIED_EMPLOYEES)}"
)

LOAD_REPORT = f"""
SELECT source, count(*) AS n_rows,
       count(*) FILTER (NOT has_key) AS n_no_key,
       count(*) FILTER (has_key AND NOT has_body) AS n_bad_body,
       count(*) FILTER (has_key AND has_body) AS n_accepted,
       count(DISTINCT uri) FILTER (has_key AND has_body) AS n_uris
FROM (SELECT *, coalesce(uri <> '', false) AS has_key, {is_json("content")} AS has_body
      FROM doc_imports)
GROUP BY source
"""

KEY_COLLISION_AUDIT = """
SELECT coalesce(employee_id::VARCHAR, '') AS uri, sum(copies)::BIGINT AS n_rows,
       count(*) AS n_variants,
       CASE WHEN employee_id IS NULL THEN 'null_key' WHEN n_variants = 1 THEN 'repeated'
            ELSE 'conflicting' END AS problem,
       CASE WHEN employee_id IS NULL THEN n_rows ELSE n_rows - 1 END AS n_lost
FROM (SELECT *, count(*) AS copies FROM employees GROUP BY ALL)
GROUP BY employee_id
HAVING n_lost > 0
"""

RECONCILE_VIEW_WITH_DOCUMENTS = f"""
SELECT uri, count(employee_id) AS n_view_rows,
       CASE WHEN count(content) = 0 THEN 'missing'
            WHEN count(employee_id) = 0 THEN 'extra'
            WHEN bool_or({string_at("last_name")} = coalesce(last_name, '')
                         AND {string_at("job_title")} = coalesce(job_title, '')
                         AND {string_at("salary")} = coalesce(salary::VARCHAR, '')) THEN 'match'
            ELSE 'stale' END AS status
FROM (SELECT employee_id::VARCHAR AS uri, * FROM employees WHERE employee_id IS NOT NULL)
FULL JOIN (SELECT * FROM {with_parsed_json()} WHERE {has_tag("employee")}) USING (uri)
GROUP BY uri
"""

DOUBLED_DOCUMENTS = """
SELECT uri, min(uri) OVER same AS kept_uri, count(*) OVER same AS group_size
FROM doc_store
WINDOW same AS (PARTITION BY content)
QUALIFY uri <> kept_uri
"""

READ_SAVED_COLLECTION = f"""
SELECT uri, content, {tags_text()} AS tags, host, shard FROM doc_store WHERE {has_tag("disputed")}
"""
