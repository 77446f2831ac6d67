"""DuckDB SQL equivalents of the queries in `documents`."""

from docferry.queries.sql_fragments import (
    date_at,
    has_tag,
    integer_at,
    money_at,
    number_at,
    with_parsed_json,
    string_at,
    normalized_tags,
)

_INVOICES = f"(SELECT * FROM {with_parsed_json()} WHERE {has_tag('invoice')})"


def _json_kind_sql(json_type: str) -> str:
    return f"""CASE {json_type}
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END"""


_VALUES = f"""
RECURSIVE nodes(uri, json_path, value) AS (
    SELECT uri, '$', doc::JSON FROM {with_parsed_json()} WHERE doc IS NOT NULL
    UNION ALL
    SELECT uri,
           json_path || CASE WHEN is_array THEN '[]' ELSE '.' || name END,
           child
    FROM (
        SELECT uri, json_path, json_type(value) = 'ARRAY' AS is_array,
               unnest(json_keys(value)) AS name,
               unnest(CASE WHEN json_type(value) = 'ARRAY' THEN json_extract(value, '$[*]')
                           ELSE json_extract(value, '$.*') END) AS child
        FROM nodes
    )
)"""

PARSE_DOCUMENTS = f"""
SELECT uri,
       CASE WHEN doc IS NULL THEN 'invalid' ELSE {_json_kind_sql("json_type(doc)")} END AS json_kind,
       CASE json_type(doc) WHEN 'OBJECT' THEN len(json_keys(doc))
                           WHEN 'ARRAY' THEN json_array_length(doc) END::INTEGER AS n_children,
       {string_at("type")} AS doc_type
FROM {with_parsed_json()}
"""

QUERY_DOCUMENTS = f"""
SELECT uri, content
FROM {with_parsed_json()}
WHERE {has_tag("vendor")}
  AND json_extract(doc, '$.active')::VARCHAR = 'true'
  AND {number_at("rating", "DOUBLE")} BETWEEN 4 AND 1.7976931348623157e308
  AND list_has_any(json_extract(doc, '$.categories[*]')::VARCHAR[], ['"freight"', '"tools"'])
"""

DOCUMENTS_TO_ROWS = f"""
SELECT uri,
       {integer_at("invoiceId")} AS invoice_id,
       {integer_at("buyerId")} AS buyer_id,
       {string_at("vendor")} AS vendor_uri,
       {date_at("issued")} AS issued,
       {money_at("total")} AS total,
       CASE WHEN json_type(doc, '$.paid') = 'BOOLEAN' THEN (doc ->> '$.paid') = 'true' END AS paid,
       CASE WHEN json_type(doc, '$.lines') = 'ARRAY'
            THEN json_array_length(doc, '$.lines') END::INTEGER AS n_lines
FROM {_INVOICES}
"""

DOCUMENT_ARRAY_TO_ROWS = f"""
WITH listed AS (
    SELECT uri, CASE json_type(doc, '$.lines')
                    WHEN 'ARRAY' THEN json_extract(doc, '$.lines[*]')
                    WHEN 'OBJECT' THEN [json_extract(doc, '$.lines')] END AS lines
    FROM {_INVOICES}
)
SELECT uri, line_no::INTEGER AS line_no, {string_at("sku", "line")} AS sku,
       {integer_at("qty", "line")} AS qty, {money_at("price", "line")} AS price
FROM (SELECT uri, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM listed)
"""

JSON_PATH_PROFILE = f"""
WITH {_VALUES}
SELECT json_path, {_json_kind_sql("json_type(value)")} AS json_kind,
       count(*) AS n_values, count(DISTINCT uri) AS n_docs
FROM nodes
GROUP BY ALL
"""

WORD_QUERY_DOCUMENTS = rf"""
WITH {_VALUES},
words AS (
    SELECT uri, lower(unnest(regexp_extract_all(value ->> '$', '[\p{{L}}\p{{N}}]+'))) AS word
    FROM nodes WHERE json_type(value) = 'VARCHAR'
)
SELECT uri, count(*) FILTER (word IN ('certified', 'freight')) AS n_hits
FROM words
GROUP BY uri
HAVING bool_or(word = 'certified') AND bool_or(word = 'freight') AND NOT bool_or(word = 'überland')
"""

TOP_DOCUMENTS_PER_COLLECTION = f"""
SELECT collection,
       row_number() OVER (PARTITION BY collection ORDER BY total DESC, uri)::INTEGER AS rank_no,
       uri, total, content
FROM (SELECT uri, content, {money_at("total")} AS total, unnest({normalized_tags()}) AS collection
      FROM {with_parsed_json()})
WHERE total IS NOT NULL
QUALIFY rank_no <= 10
"""

ENRICH_ROWS_FROM_DOCUMENTS = f"""
SELECT delivery_id, uri IS NOT NULL AS has_document,
       {string_at("name")} AS vendor_name, {string_at("address.city")} AS vendor_city
FROM deliveries LEFT JOIN {with_parsed_json()} ON uri = vendor_uri
"""

JOIN_DOCUMENTS_WITH_ROWS = f"""
WITH postings AS (
    SELECT employee_id, department_id FROM employees
    QUALIFY row_number() OVER (
        PARTITION BY employee_id ORDER BY modified_at DESC NULLS LAST, department_id DESC NULLS LAST
    ) = 1
),
invoices AS (
    SELECT uri, total, departments.department_id
    FROM (SELECT uri, {integer_at("buyerId")} AS employee_id, {money_at("total")} AS total
          FROM {_INVOICES})
    LEFT JOIN postings USING (employee_id)
    LEFT JOIN departments ON departments.department_id = postings.department_id
)
SELECT d.department_id, d.name AS department_name,
       count(uri) AS n_invoices, coalesce(sum(total), 0)::DECIMAL(28, 2) AS total
FROM (SELECT department_id, name FROM departments UNION ALL SELECT NULL, NULL) d
LEFT JOIN invoices ON invoices.department_id IS NOT DISTINCT FROM d.department_id
GROUP BY d.department_id, d.name
"""

SAVE_COLLECTION_SUMMARIES = f"""
WITH monthly AS (
    SELECT {string_at("vendor")} AS vendor_uri,
           substr(({date_at("issued")})::VARCHAR, 1, 7) AS issue_month,
           count(*) AS n_invoices,
           coalesce(sum({money_at("total")}), 0)::DECIMAL(28, 2) AS total
    FROM {_INVOICES}
    GROUP BY ALL
)
SELECT '/summaries/' || issue_month || vendor_uri AS uri, monthly.*,
       {string_at("name")} AS vendor_name
FROM monthly LEFT JOIN {with_parsed_json()} vendors ON vendors.uri = vendor_uri
WHERE vendor_uri IS NOT NULL AND issue_month IS NOT NULL
"""
