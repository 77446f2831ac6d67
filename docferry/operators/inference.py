"""Infer a single table schema from all documents in a collection.

Spark's built-in inference falls back to string as soon as one document has a conflicting type,
which in real collections affects every column. Here each path gets its most frequent type, and the
few documents that do not conform keep their raw body alongside the typed columns.
"""

import json
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    btrim,
    coalesce,
    col,
    concat,
    desc,
    forall,
    from_json,
    inline,
    is_variant_null,
    length,
    lit,
    map_keys,
    regexp_extract,
    replace,
    size,
    split,
    substr,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FractionalType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from docferry.functions.json import (
    convert_variant,
    elements,
    get_member,
    members,
    infer_json_type,
)
from docferry.functions.parsing import is_valid_json, unescape_string_tokens
from docferry.functions.tokens import PATH_SEPARATOR, values_with_paths
from docferry.operators.collections import collection_filter
from docferry.operators.extraction import parse_documents
from docferry.plans.sizes import repartition_small_input

UNFIT_CONTENT_COLUMN = "unfit_content"

_JSON_KINDS = ("object", "array", "number", "boolean", "date", "string")
_PLAIN_NUMBER_PATTERN = r'\A"? *+[+-]?(\d{1,38})(?:\.(\d{0,38}?)0*+)? *+"?\z'
_DATE_PATTERN = r'\A"((?!0000)\d{4}-\d\d-\d\d)"\z'

Path = tuple[str | None, ...]
"""Member names starting from the root, with None for array elements."""

ChildStatsByPath = dict[Path, dict[str | None, Row]]
"""Maps each path to the statistics of its direct children, most frequent first."""


@dataclass(frozen=True)
class InferenceLimits:
    """Limits on the inferred schema's size. Exceeding one never loses data or fails the job."""

    max_depth: int = 8
    """Values nested deeper than this remain variants."""

    max_members: int = 256
    """An object with more distinct keys is treated as a map and remains a variant. At the top level
    the most frequent keys become columns, and documents with other keys get `unfit_content`."""

    max_paths: int = 20_000
    """Only this many of the most frequent paths are used, which bounds the driver-side collect."""


def infer_schema(
    docs: DataFrame, limits: InferenceLimits = InferenceLimits()
) -> StructType:
    """Infer the schema of all JSON object bodies in a single pass.

    Fields are ordered by descending frequency, then by name.
    """
    objects = docs.filter(
        (infer_json_type("content") == "object") & is_valid_json("content")
    )
    values = objects.select(inline(values_with_paths("content")))
    depth = length("path") - length(replace("path", lit(PATH_SEPARATOR)))
    path_stats = _compute_path_stats(values.filter(depth.between(1, limits.max_depth)))
    child_stats: ChildStatsByPath = defaultdict(dict)
    for row in path_stats.orderBy(desc("n_values"), "steps").take(limits.max_paths):
        *parent, name = (
            None if segment == "[]" else segment[1:] for segment in row["steps"]
        )
        child_stats[tuple(parent)][name] = row
    return _infer_struct_type((), child_stats, limits)


def documents_to_inferred_table(
    docs: DataFrame,
    collection: str | None = None,
    limits: InferenceLimits = InferenceLimits(),
) -> DataFrame:
    """Return one typed row per document, with a column for each top-level member.

    `unfit_content` holds the raw body if the document is not a JSON object, or has a value that is
    not in the schema or cannot be cast losslessly. Otherwise it is null.
    """
    docs = repartition_small_input(
        collection_filter(docs, collection).select("uri", "content")
    )
    schema = infer_schema(docs, limits)
    doc = col("doc")
    column_names = _deduplicate_column_names(
        schema.names, taken=["uri", UNFIT_CONTENT_COLUMN]
    )
    matches_schema = (
        members(doc).isNotNull() & col("is_exact") & _is_lossless_cast(doc, schema)
    )
    return parse_documents(docs).select(
        "uri",
        *(
            get_member(doc, [f.name], f.dataType).alias(name)
            for f, name in zip(schema, column_names)
        ),
        when(~matches_schema, col("content")).alias(UNFIT_CONTENT_COLUMN),
    )


def _compute_path_stats(values: DataFrame) -> DataFrame:
    """Compute per-path value counts by type, and the maximum integer and fractional digits."""
    token, kind = col("token"), col("kind")
    is_date = regexp_extract(token, _DATE_PATTERN, 1).try_cast("date").isNotNull()
    integer_digits, scale = (
        length(regexp_extract(token, _PLAIN_NUMBER_PATTERN, group)) for group in (1, 2)
    )
    classified = values.select(
        "path",
        when(is_date, "date").otherwise(infer_json_type(token)).alias("kind"),
        integer_digits.alias("whole"),
        scale.alias("scale"),
    )
    counts = classified.groupBy(*classified.columns).count()

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    raw_segments = split(substr("path", lit(2)), PATH_SEPARATOR)
    segments = unescape_string_tokens(
        transform(raw_segments, lambda s: concat(lit('"'), s, lit('"')))
    )
    return counts.groupBy(segments.alias("steps")).agg(
        F.sum("count").alias("n_values"),
        *(count_where(kind == name).alias(name) for name in _JSON_KINDS),
        F.max("whole").alias("whole"),
        F.max("scale").alias("scale"),
        count_where((kind == "number") & (col("whole") == 0)).alias("n_scientific"),
    )


def _infer_type(
    path: Path, child_stats: ChildStatsByPath, limits: InferenceLimits
) -> DataType:
    stats = child_stats[path[:-1]].get(path[-1])
    if stats is None:
        return VariantType()
    most_common_kind = max(_JSON_KINDS, key=lambda kind: stats[kind])
    match most_common_kind if stats[most_common_kind] else "string":
        case "object":
            names = [name for name in child_stats[path] if name is not None]
            has_case_conflict = len({name.lower() for name in names}) < len(names)
            is_struct = 0 < len(names) <= limits.max_members and not has_case_conflict
            return (
                _infer_struct_type(path, child_stats, limits)
                if is_struct
                else VariantType()
            )
        case "array":
            return ArrayType(_infer_type((*path, None), child_stats, limits))
        case "number":
            return _infer_numeric_type(stats)
        case "boolean":
            return BooleanType()
        case "date":
            return DateType()
    return StringType()


def _infer_struct_type(
    path: Path, child_stats: ChildStatsByPath, limits: InferenceLimits
) -> StructType:
    names = [name for name in child_stats[path] if name is not None][
        : limits.max_members
    ]
    return StructType(
        [StructField(n, _infer_type((*path, n), child_stats, limits)) for n in names]
    )


def _infer_numeric_type(stats: Row) -> DataType:
    if 2 * stats["n_scientific"] > stats["number"]:
        return DoubleType()
    precision = stats["whole"] + stats["scale"]
    if stats["scale"] == 0 and precision <= 18:
        return LongType()
    # If the precision exceeds 38, reduce the scale in favor of integer digits, but not below 19.
    scale = min(stats["scale"], max(38 - stats["whole"], 19))
    return DecimalType(18 if precision <= 18 else 38, scale)


def _is_lossless_cast(value: Column, data_type: DataType) -> Column:
    """Check recursively whether the value casts to `data_type` without loss. Never null."""
    match data_type:
        case StructType():
            field_names = from_json(lit(json.dumps(data_type.names)), "array<string>")
            no_extra_fields = (
                size(array_except(map_keys(members(value)), field_names)) == 0
            )
            field_checks = (
                _is_lossless_cast(get_member(value, [f.name]), f.dataType)
                for f in data_type
            )
            is_lossless = reduce(
                and_, field_checks, members(value).isNotNull() & no_extra_fields
            )
        case ArrayType(elementType=element_type):
            is_lossless = forall(
                elements(value), lambda item: _is_lossless_cast(item, element_type)
            )
        case FractionalType():
            is_lossless = _has_same_significant_digits(
                value, convert_variant(value, data_type)
            )
        case _:
            is_lossless = convert_variant(value, data_type).isNotNull()
    return value.isNull() | is_variant_null(value) | coalesce(is_lossless, lit(False))


def _has_same_significant_digits(value: Column, converted: Column) -> Column:
    """Check whether the string forms of both values have the same significant digits."""

    def extract_digits(text: Column) -> Column:
        return btrim(replace(regexp_extract(text, r"[\d.]++", 0), lit(".")), lit("0"))

    return extract_digits(try_variant_get(value, "$", "string")) == extract_digits(
        converted.cast("string")
    )


def _deduplicate_column_names(names: Iterable[str], taken: Iterable[str]) -> list[str]:
    """Make names case-insensitively unique by appending underscores to later (rarer) duplicates."""
    used = {name.lower() for name in taken}
    result = []
    for name in names:
        while name.lower() in used:
            name += "_"
        used.add(name.lower())
        result.append(name)
    return result
