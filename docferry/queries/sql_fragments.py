"""DuckDB SQL fragments shared by the reference queries."""

_NUMBER_PATTERN = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"


def is_json(text: str) -> str:
    """Build a strict JSON check, rejecting the trailing commas, NaN and infinity DuckDB allows."""
    masked_text = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '""', 'g')"""
    is_nonstandard = rf"regexp_matches({masked_text}, ',\s*[\]}}]|(?i)nan|inf')"
    return f"coalesce(json_valid({text}) AND NOT {is_nonstandard}, false)"


def with_parsed_json(table: str = "doc_store") -> str:
    """Build a subquery adding a `doc` column: `content` if it is valid JSON, otherwise null."""
    return f"(SELECT *, CASE WHEN {is_json('content')} THEN content END AS doc FROM {table})"


def has_tag(tag: str) -> str:
    return f"coalesce(list_contains(collections, '{tag}'), false)"


def normalized_tags(column: str = "collections") -> str:
    return f"list_sort(list_distinct(coalesce({column}, [])))"


def tags_text(column: str = "collections") -> str:
    return f"coalesce(array_to_string({normalized_tags(column)}, ','), '')"


def string_at(path: str, doc: str = "doc") -> str:
    return f"CASE WHEN json_type({doc}, '$.{path}') = 'VARCHAR' THEN ({doc} ->> '$.{path}') END"


def number(text: str, data_type: str) -> str:
    is_number = f"regexp_full_match({text}, '{_NUMBER_PATTERN}')"
    return f"CASE WHEN {is_number} THEN TRY_CAST({text} AS {data_type}) END"


def number_at(path: str, data_type: str, doc: str = "doc") -> str:
    return number(f"({doc} ->> '$.{path}')", data_type)


def money_at(path: str, doc: str = "doc") -> str:
    return number_at(path, "DECIMAL(18, 2)", doc)


def integer_at(path: str, doc: str = "doc") -> str:
    """Build an expression that extracts the whole number at `path` as a BIGINT, or null.

    DuckDB parses fractional JSON numbers as doubles. At magnitudes of 2**53 and above, these
    may only appear whole because of precision loss, so they yield null.
    """
    value = number_at(path, "DECIMAL(38, 19)", doc)
    is_exact = f"(json_type({doc}, '$.{path}') <> 'DOUBLE' OR abs({value}) < {2**53})"
    return f"CASE WHEN ({value}) % 1 = 0 AND {is_exact} THEN TRY_CAST({value} AS BIGINT) END"


def date_at(path: str) -> str:
    text = f"({string_at(path)})"
    is_date = rf"regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') AND {text} >= '0001'"
    return f"CASE WHEN {is_date} THEN TRY_CAST({text} AS DATE) END"


def flat_json_object(columns: list[str], text: dict[str, str] | None = None) -> str:
    """Build a JSON object of strings; `text` overrides the default VARCHAR cast per column."""
    values = {name: f"CAST({name} AS VARCHAR)" for name in columns} | (text or {})
    pairs = ", ".join(f"'{name}', coalesce({values[name]}, '')" for name in columns)
    return f"CAST(json_object({pairs}) AS VARCHAR)"


def json_value(value: str) -> str:
    return f"coalesce(to_json({value})::VARCHAR, 'null')"


def build_json_object(fields: dict[str, str]) -> str:
    """Concatenate serialized fields into an object; `json_object` drops trailing decimal zeros."""
    pairs = " || ',' || ".join(
        f"""'"{name}":' || {text}""" for name, text in fields.items()
    )
    return f"'{{' || {pairs} || '}}'"


def valid_imports() -> str:
    return f"(SELECT * FROM doc_imports WHERE uri <> '' AND {is_json('content')})"


def latest_changes(condition: str = "true") -> str:
    return f"""(
        SELECT * FROM doc_changes WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY uri ORDER BY ts DESC, seq DESC) = 1
    )"""


def snapshot(condition: str = "true") -> str:
    """Build a subquery of non-deleted documents after applying the changes matching `condition`."""
    return f"""(
        SELECT uri, content, collections, seq FROM {latest_changes(condition)} WHERE NOT deleted
        UNION ALL
        SELECT uri, content, collections, NULL FROM doc_store
        WHERE uri NOT IN (SELECT uri FROM doc_changes WHERE {condition})
    )"""
