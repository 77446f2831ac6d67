"""Structural diff of two versions of JSON documents, ignoring formatting.

Each body is flattened into a list of paths and canonical values. Entries common to both versions
are dropped within the partition, so only the differences are shuffled afterwards. Flattening works
on the raw text, so there is no depth limit and no loss of numeric precision.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    col,
    concat,
    explode,
    isnull,
    left,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    split,
    substr,
    substring_index,
    transform,
    when,
    zip_with,
)

from docferry.functions.arrays import let, cumulative_aggregate, build_sql_column
from docferry.functions.json import escape_pointer_token, infer_json_type
from docferry.functions.numbers import canonical_sql
from docferry.functions.parsing import is_valid_json, unescape_string_tokens
from docferry.functions.tokens import STRING_BODY, STRING_TOKEN, extract_bare_tokens
from docferry.plans.filters import bloom_semi_join
from docferry.plans.once import with_column_no_inline
from docferry.plans.scratch import materialize
from docferry.plans.sizes import shuffle_partitions

# Each path segment is `/.name` or `/#index`, so the paths in `{"0":1}` and `[1]` do not collide. An
# entry has the form `<path>//<value>`; slashes in member names are escaped.
_SEPARATOR = "//"
_INVALID = "!"


def member_differences(old_docs: DataFrame, new_docs: DataFrame) -> DataFrame:
    """Diff old and new documents by URI. `new_docs` should already be materialized.

    Returns one row per difference: `uri`, `json_pointer`, `change_kind` (`added`, `removed` or
    `changed`), `old_kind` and `new_kind`. Objects are compared by member name, arrays by position,
    numbers by exact value and strings after unescaping. Only the outermost difference is reported,
    not its descendants. A body that is not valid JSON is treated as a single value of kind
    `invalid`, and URIs present on only one side are ignored.
    """
    old_df = bloom_semi_join(old_docs, new_docs.select("uri"), ["uri"]).select(
        "uri", col("content").alias("old")
    )
    pairs = old_df.join(new_docs.select("uri", col("content").alias("new")), "uri")
    pairs = pairs.filter(~col("old").eqNullSafe(col("new")))
    pairs = pairs.repartition(shuffle_partitions(pairs), "uri")
    flattened_df = with_column_no_inline(
        pairs, "entries", transform(array("old", "new"), _entries)
    )

    old_entries = col("entries")[0]
    new_entries = col("entries")[1]
    diffs_by_side = array(
        array_except(old_entries, new_entries), array_except(new_entries, old_entries)
    )
    path, value = (split("entry", _SEPARATOR, 2)[i] for i in (0, 1))
    json_type = when(value == _INVALID, "invalid").otherwise(infer_json_type(value))
    diffs = materialize(
        flattened_df.select("uri", posexplode(diffs_by_side).alias("side", "entries"))
        .select("uri", "side", explode("entries").alias("entry"))
        .groupBy("uri", path.alias("path"))
        .agg(
            F.max(when(col("side") == 0, json_type)).alias("old_kind"),
            F.max(when(col("side") == 1, json_type)).alias("new_kind"),
        )
    )

    parent_path = when(col("path") != "", _parent_path(col("path")))
    changed_paths = diffs.select("uri", col("path").alias("parent"))
    outermost_diffs = diffs.withColumn("parent", parent_path).join(
        changed_paths, ["uri", "parent"], "left_anti"
    )
    change_kind = when(isnull("old_kind"), "added").when(isnull("new_kind"), "removed")
    return outermost_diffs.select(
        "uri",
        regexp_replace("path", "/[.#]", "/").alias("json_pointer"),
        change_kind.otherwise("changed").alias("change_kind"),
        "old_kind",
        "new_kind",
    )


def _entries(body: Column) -> Column:
    def build_entries(tokens: Column) -> Column:
        return array_compact(
            zip_with(
                tokens,
                cumulative_aggregate(tokens, lit(""), _advance_path),
                _format_path_entry,
            )
        )

    invalid_entries = array(lit(_SEPARATOR + _INVALID))
    return when(
        is_valid_json(body), let(extract_bare_tokens(body), build_entries)
    ).otherwise(invalid_entries)


def _advance_path(path: Column, token: Column) -> Column:
    """Return the path of the value that would follow `token`."""
    last_segment = substring_index(path, "/", -1)
    next_index = (substr(last_segment, lit(2)).try_cast("bigint") + 1).cast("string")
    parent = _parent_path(path)
    return (
        when(
            token.endswith(":"),
            concat(parent, lit("/."), escape_pointer_token(_decode_json_string(token))),
        )
        .when(token == "{", concat(path, lit("/.")))
        .when(token == "[", concat(path, lit("/#0")))
        .when(token.isin("]", "}"), parent)
        .when(
            (token == ",") & last_segment.startswith("#"),
            concat(parent, lit("/#"), next_index),
        )
        .otherwise(path)
    )


def _format_path_entry(token: Column, path_after: Column) -> Column:
    path = when(token.isin("{", "["), _parent_path(path_after)).otherwise(path_after)
    value = (
        when(token.startswith('"'), concat(lit('"'), _decode_json_string(token)))
        .when(token.isin("{", "[", "true", "false", "null"), token)
        .otherwise(build_sql_column(token, canonical_sql))
    )
    is_value = ~token.endswith(":") & ~token.isin("]", "}", ",")
    return when(is_value, concat(path, lit(_SEPARATOR), value))


def _decode_json_string(token: Column) -> Column:
    """Unquote and unescape a string or member name token."""
    unescaped = unescape_string_tokens(array(regexp_extract(token, STRING_TOKEN, 0)))[0]
    unquoted = regexp_extract(token, f'"({STRING_BODY})"', 1)
    return when(token.contains("\\"), unescaped).otherwise(unquoted)


def _parent_path(path: Column) -> Column:
    return left(path, length(path) - length(substring_index(path, "/", -1)) - 1)
