"""Edit the members of JSON documents, for example during a schema migration.

Edits are applied to the raw JSON text. Parsing and reserializing a body would lose precision on
long numbers, reorder members, and take several times as long.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    isnotnull,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    zip_with,
)

from docferry.functions.arrays import let
from docferry.functions.columns import column
from docferry.functions.encoding import to_json_literal
from docferry.functions.json import MemberPath, split_member_path, infer_json_type
from docferry.functions.parsing import is_valid_json, unescape_string_tokens
from docferry.functions.tokens import STRING_TOKEN, depth_change, tokenize_json
from docferry.plans.once import with_column_no_inline
from docferry.plans.sizes import repartition_small_input

_MAX_SHALLOW_DEPTH = 16
_SPANS_TYPE = "array<struct<start:int,length:int>>"
_SCAN_STATE_TYPE = f"struct<depth:int,start:int,end:int,spans:{_SPANS_TYPE}>"


def transform_documents(
    docs: DataFrame,
    drop: Collection[str] = (),
    rename: Mapping[str, str] | None = None,
    assign: Mapping[str, object] | None = None,
) -> DataFrame:
    """Drop, rename and assign members, in that order, in every body that is a JSON object.

    Assigned values are constants or columns of JSON text. A renamed or assigned member overwrites
    any existing member with that name. All other members keep their order and exact text. Bodies
    that are not JSON objects are left unchanged, with `rewritten` set to false.
    """
    rename = {old: new for old, new in (rename or {}).items() if old not in drop}
    assign = assign or {}
    if len(set(rename.values())) < len(rename):
        raise ValueError(f"Two members cannot get the same name: {rename}")
    names, texts = col("_names"), col("_texts")

    def rewrite_member(name: Column, text: Column) -> Column:
        """Return the member's new text, or null if it is dropped or overwritten."""
        result = when(name.isin(list(drop)), None)
        for old, new in rename.items():
            after_name = regexp_replace(text, rf"\A{STRING_TOKEN}", "")
            renamed = concat(lit(to_json_literal(new)), after_name)
            result = result.when(name == old, None if new in assign else renamed)
        for old, new in rename.items():
            result = result.when((name == new) & array_contains(names, old), None)
        return result.when(~name.isin(list(assign)), text)

    assigned_members = [
        _serialize_member(name, value) for name, value in assign.items()
    ]
    members_text = concat_ws(
        ",", zip_with(names, texts, rewrite_member), *assigned_members
    )
    is_object = names.isNotNull()
    content = coalesce(
        when(is_object, concat(lit("{"), members_text, lit("}"))), "content"
    )
    members_df = _split_members(
        repartition_small_input(docs), "content", _is_json_object("content")
    )
    return members_df.withColumns({"content": content, "rewritten": is_object}).drop(
        "_names", "_texts"
    )


def set_member(
    docs: DataFrame, path: MemberPath, value: Column, flag: str = "merged"
) -> DataFrame:
    """Set the member at `path` to a column of JSON text in every body that is a JSON object.

    Intermediate members that are missing or not objects are first set to empty objects. All other
    members keep their order and exact text. Bodies that are not JSON objects are left unchanged,
    with the `flag` column set to false.
    """
    segments = list(enumerate(split_member_path(path)))
    if not segments:
        raise ValueError("The path of a member cannot be empty")
    members_df = _split_members(docs, "content", _is_json_object("content"), "0")
    for level, name in segments[:-1]:
        member_text = get(
            f"_texts{level}", array_position(f"_names{level}", name).cast("int") - 1
        )
        nested_value = regexp_replace(member_text, rf"\A{STRING_TOKEN}\s*+:", "")
        members_df = with_column_no_inline(members_df, "_inner", nested_value)
        members_df = _split_members(
            members_df, "_inner", infer_json_type("_inner") == "object", str(level + 1)
        )
    for level, name in reversed(segments):
        value = _upsert_member(
            col(f"_names{level}"), col(f"_texts{level}"), name, value
        )
    is_object = isnotnull("_names0")
    content = when(is_object, value).otherwise(col("content"))
    result_df = members_df.withColumns({"content": content, flag: is_object})
    return result_df.select(*map(column, dict.fromkeys([*docs.columns, flag])))


def _upsert_member(names: Column, texts: Column, name: str, value: Column) -> Column:
    """Build a JSON object with one member replaced or appended. Null arrays are treated as empty."""

    def build_object(new_text: Column) -> Column:
        updated_texts = zip_with(
            names, texts, lambda key, text: when(key == name, new_text).otherwise(text)
        )
        is_new = ~array_contains(names, name).eqNullSafe(True)
        return concat(
            lit("{"), concat_ws(",", updated_texts, when(is_new, new_text)), lit("}")
        )

    return let(_serialize_member(name, value), build_object)


def _serialize_member(name: str, value: object) -> Column:
    text = value if isinstance(value, Column) else lit(to_json_literal(value))
    return concat(lit(f"{to_json_literal(name)}:"), coalesce(text, lit("null")))


def _is_json_object(json_col: str) -> Column:
    return (infer_json_type(json_col) == "object") & is_valid_json(json_col)


def _split_members(
    docs: DataFrame, json_col: str, is_object: Column, suffix: str = ""
) -> DataFrame:
    """Add parallel arrays of an object's member names (`_names`) and raw JSON text (`_texts`)."""
    texts_col = f"_texts{suffix}"
    shallow_df = with_column_no_inline(
        docs, texts_col, when(is_object, _parse_members_shallow(json_col))
    )
    is_truncated = try_element_at(texts_col, lit(-1)) == ""
    all_texts = when(is_truncated, _parse_members_deep(json_col)).otherwise(
        col(texts_col)
    )
    names = transform(texts_col, lambda text: regexp_extract(text, STRING_TOKEN, 0))
    return with_column_no_inline(
        with_column_no_inline(shallow_df, texts_col, all_texts),
        f"_names{suffix}",
        unescape_string_tokens(names),
    )


def _parse_members_shallow(json_col: str) -> Column:
    """Split a valid object into members, stopping with an empty string at one nested too deeply."""
    # Java regexes do not support recursion, so unroll the pattern once per nesting level.
    open_pattern = rf'[\[{{](?:[^"\[\]{{}}]++|{STRING_TOKEN}|'
    container_pattern = (
        open_pattern * _MAX_SHALLOW_DEPTH + "(?!)" + r")*+[\]}]" * _MAX_SHALLOW_DEPTH
    )
    member_pattern = (
        rf'{STRING_TOKEN}(?:[^,"\[\]{{}}]++|{STRING_TOKEN}|{container_pattern})++'
    )
    next_member_pattern = rf'\G\s*+[{{,]\s*+(?:({member_pattern})(?=[,}}])|(?s)".*+)'
    return regexp_extract_all(json_col, lit(next_member_pattern), 1)


def _parse_members_deep(json_col: str) -> Column:
    """Split a valid object into members by tracking bracket depth. Slower, but has no depth limit."""

    def scan_token(state: Column, token: Column) -> Column:
        depth = state["depth"] + depth_change(token)
        end = state["end"] + length(token)
        is_member_end = (state["depth"] == 1) & token.isin(",", "}")
        span = array(struct(state["start"], end - state["start"])).cast(_SPANS_TYPE)
        return struct(
            depth,
            when(is_member_end | (state["depth"] == 0), end + 1).otherwise(
                state["start"]
            ),
            end,
            when(is_member_end, concat(state["spans"], span)).otherwise(state["spans"]),
        ).cast(_SCAN_STATE_TYPE)

    def extract_text(span: Column) -> Column:
        return regexp_replace(
            substr(json_col, span["start"], span["length"]), r"\A\s++", ""
        )

    initial_state = struct(lit(0), lit(0), lit(0), array()).cast(_SCAN_STATE_TYPE)
    return transform(
        aggregate(tokenize_json(json_col), initial_state, scan_token)["spans"],
        extract_text,
    )
