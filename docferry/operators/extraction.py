"""Query JSON documents and extract their members into typed columns."""

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    isnotnull,
    lit,
    map_values,
    posexplode,
    row_number,
    when,
)
from pyspark.sql.types import DataType

from docferry.functions.columns import column
from docferry.functions.json import (
    MemberPath,
    elements,
    get_member,
    members,
    split_member_path,
    infer_json_type,
)
from docferry.functions.parsing import (
    is_exact,
    may_have_member,
    parse_json,
    parse_members,
)
from docferry.operators.collections import (
    collection_filter,
    fetch_by_uri,
    explode_collections,
)
from docferry.plans.joins import salted_join
from docferry.plans.once import with_column_no_inline
from docferry.plans.scratch import materialize

_NON_DECIMAL_TYPE_PATTERN = re.compile(r"(array<)*(string|boolean|date|double)>*")


class Member(NamedTuple):
    """The path to a value in a document and the data type to read it as."""

    path: MemberPath
    data_type: DataType | str = "variant"


Fields = Mapping[str, Member | str]
"""Maps column names to members. A bare type selects the top-level member of the same name."""


def parse_field_specs(specs: Sequence[str]) -> Fields:
    """Fields from texts such as `address.city:string`, named with underscores for dots."""
    if invalid_specs := [spec for spec in specs if ":" not in spec]:
        raise ValueError(
            f"A field is written as path:type, unlike {invalid_specs[0]!r}"
        )
    pairs = (spec.split(":", 1) for spec in specs)
    return {
        path.replace(".", "_"): Member(path, data_type) for path, data_type in pairs
    }


def parse_documents(docs: DataFrame) -> DataFrame:
    """Add `doc`, the body parsed as a variant, and `is_exact`. Both are null for invalid JSON.

    If `is_exact` is false, a variant cannot represent the body losslessly and only `content` has
    the full data. See `functions.parsing.is_exact`.
    """
    parsed = with_column_no_inline(docs, "doc", parse_json("content"))
    return parsed.withColumn("is_exact", when(isnotnull("doc"), is_exact("content")))


def describe_documents(docs: DataFrame, type_member: str = "type") -> DataFrame:
    """Return each document's `json_kind` (or `invalid`), `n_children` and `doc_type`."""
    doc = col("doc")
    return parse_documents(docs).select(
        "uri",
        when(doc.isNull(), "invalid")
        .otherwise(infer_json_type("content"))
        .alias("json_kind"),
        array_size(coalesce(map_values(members(doc)), elements(doc))).alias(
            "n_children"
        ),
        get_member(doc, type_member, "string").alias("doc_type"),
    )


def extract_fields(
    docs: DataFrame, fields: Fields, objects_only: bool = False
) -> DataFrame:
    """Add a typed column per field, parsing each body once and building only requested members.

    Missing members and type mismatches yield null. If a body is not a valid JSON object, all its
    fields are null, or the document is dropped when `objects_only` is set.
    """
    field_specs = {
        name: (split_member_path(path), data_type)
        for name, (path, data_type) in _normalize_fields(fields)
    }
    top_level_names = list(dict.fromkeys(path[0] for path, _ in field_specs.values()))
    members_col = col("_members")
    exact_numbers = not all(
        _NON_DECIMAL_TYPE_PATTERN.fullmatch(str(dtype))
        for _, dtype in field_specs.values()
    )
    members_expr = parse_members("content", top_level_names, exact_numbers)
    if not objects_only:
        members_expr = when(may_have_member("content", top_level_names), members_expr)
    parsed = with_column_no_inline(docs, "_members", members_expr)
    columns = {
        name: get_member(
            members_col[f"m{top_level_names.index(path[0])}"], path[1:], data_type
        )
        for name, (path, data_type) in field_specs.items()
    }
    filtered = parsed.filter(members_col.isNotNull()) if objects_only else parsed
    return filtered.withColumns(columns).drop("_members")


def query_documents(
    docs: DataFrame,
    fields: Fields,
    condition: Column | str,
    collection: str | None = None,
) -> DataFrame:
    """Return the JSON object documents that match `condition`, with `fields` added as columns."""
    collection_docs = collection_filter(docs, collection)
    return extract_fields(collection_docs, fields, objects_only=True).filter(condition)


def documents_to_rows(
    docs: DataFrame, fields: Fields, collection: str | None = None
) -> DataFrame:
    """Return one row per document with `uri` and the given fields, even if its body is invalid."""
    collection_docs = collection_filter(docs, collection).select(
        col("uri").alias("_uri"), "content"
    )
    return extract_fields(collection_docs, fields).select(
        col("_uri").alias("uri"), *map(column, fields)
    )


def document_array_to_rows(
    docs: DataFrame,
    array_path: MemberPath,
    fields: Fields,
    position_col: str,
    collection: str | None = None,
) -> DataFrame:
    """Explode the array at `array_path` into rows, with a 1-based index in `position_col`.

    Field paths are relative to each element. A single object is treated as a one-element array.
    """
    value = col("value")
    items = coalesce(elements(value), when(members(value).isNotNull(), array(value)))
    columns = [
        get_member("item", *field).alias(name)
        for name, field in _normalize_fields(fields)
    ]
    return (
        documents_to_rows(docs, {"value": Member(array_path)}, collection)
        .select("uri", posexplode(items).alias("index", "item"))
        .select("uri", (col("index") + 1).alias(position_col), *columns)
    )


def enrich_rows(
    df: DataFrame,
    docs: DataFrame,
    uri_col: str,
    fields: Fields,
    row_id_cols: Sequence[str],
) -> DataFrame:
    """Left join each row to the document in `uri_col`, adding `has_document` and the fields.

    Only referenced documents are parsed, once each. `row_id_cols` salts the join to avoid skew
    when many rows reference the same document.
    """
    referenced_docs = fetch_by_uri(docs, df.select(column(uri_col).alias("uri")))
    lookup = documents_to_rows(referenced_docs, fields).select(
        col("uri").alias(uri_col), lit(True).alias("has_document"), *map(column, fields)
    )
    return salted_join(df, lookup, [uri_col], "left", row_id_cols).fillna(
        False, ["has_document"]
    )


def top_documents(
    docs: DataFrame, field_name: str, field: Member | str, n: int = 10
) -> DataFrame:
    """Return the top `n` documents per collection by `field`, breaking ties by ascending URI.

    Ranking uses only the keys, and each task shuffles only its local top `n` per collection. The
    bodies are joined back afterwards.
    """
    value = column(field_name)
    docs_with_value = extract_fields(docs, {field_name: field}).filter(
        value.isNotNull()
    )
    candidates = explode_collections(docs_with_value, "uri", value)
    rank_no = row_number().over(
        Window.partitionBy("collection").orderBy(value.desc(), "uri")
    )
    top_n = materialize(
        candidates.withColumn("rank_no", rank_no).filter(col("rank_no") <= n)
    )
    return top_n.join(docs.select("uri", "content"), "uri").select(
        "collection", "rank_no", "uri", value, "content"
    )


def _normalize_fields(fields: Fields) -> list[tuple[str, Member]]:
    return [
        (name, f if isinstance(f, Member) else Member([name], f))
        for name, f in fields.items()
    ]
