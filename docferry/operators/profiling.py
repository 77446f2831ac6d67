"""Profile the JSON paths that occur in a set of documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    explode,
    lit,
    posexplode,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from docferry.functions.json import infer_json_type
from docferry.functions.parsing import is_valid_json, unescape_string_tokens
from docferry.functions.tokens import (
    NUMBER_TOKEN,
    PATH_SEPARATOR,
    STRING_BODY,
    STRING_TOKEN,
    values_with_paths,
)
from docferry.plans.sizes import repartition_small_input

# Matches the next string value or number, capturing any preceding punctuation and member names.
_NEXT_SCALAR_PATTERN = (
    rf'\G((?:[^"\d-]++|{STRING_TOKEN}\s*+:)*+)(?:("){STRING_BODY}"|{NUMBER_TOKEN})'
)


def json_path_profile(docs: DataFrame) -> DataFrame:
    """Count the values (`n_values`) and documents (`n_docs`) per `json_path` and `json_kind`.

    In a path, `$` is the root, `.name` an object member and `[]` an array element. Valid bodies are
    traversed to their full depth; invalid ones are skipped.

    Most documents differ only in their string and number values. Masking those yields a structural
    template, so each distinct template is traversed once and weighted by its document count.
    """
    template = regexp_replace("content", _NEXT_SCALAR_PATTERN, r"$1$2\0$2")
    valid_df = repartition_small_input(docs.select("content")).filter(
        is_valid_json("content")
    )
    template_counts = valid_df.groupBy(template.alias("skeleton")).count()

    # Explode all entries to compute `n_values`, and the deduplicated entries to compute `n_docs`.
    path_entries = col("seen")
    entries_df = (
        template_counts.select(
            "count",
            transform(values_with_paths("skeleton"), _format_profile_entry).alias(
                "seen"
            ),
        )
        .select(
            "count",
            posexplode(array(path_entries, array_distinct(path_entries))).alias(
                "once", "seen"
            ),
        )
        .select("count", "once", explode(path_entries).alias("entry"))
    )
    json_kind, json_path = (split("entry", " ", 2)[i] for i in (0, 1))
    return (
        entries_df.groupBy("entry")
        .agg(
            F.sum(col("count") * (1 - col("once"))).alias("n_values"),
            F.sum(col("count") * col("once")).alias("n_docs"),
        )
        .select(
            json_path.alias("json_path"),
            json_kind.alias("json_kind"),
            "n_values",
            "n_docs",
        )
    )


def _format_profile_entry(value: Column) -> Column:
    raw_path = replace(value["path"], lit(PATH_SEPARATOR))
    unescaped_path = unescape_string_tokens(
        array(concat(lit('"'), raw_path, lit('"')))
    )[0]
    path = when(raw_path.contains("\\"), unescaped_path).otherwise(raw_path)
    return concat(infer_json_type(value["token"]), lit(" $"), path)
