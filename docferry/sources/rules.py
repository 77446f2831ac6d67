"""Validation rules that are stored with a database and enforced on every load.

Rules are defined per collection. A document must satisfy the rules of all its collections, and is
parsed once for each of them that has rules. An invalid document is quarantined in full, together
with its violations.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    inline,
    lit,
    size,
    struct,
    when,
)

from docferry.functions.columns import column, unique_column_name
from docferry.functions.encoding import from_typed_json
from docferry.functions.tags import has_tag
from docferry.operators.loading import DOCUMENT_COLUMNS, build_reject_records
from docferry.operators.validation import VIOLATIONS_TYPE, Rules, with_violations
from docferry.operators.versions import CHANGE_ORDER
from docferry.plans.scratch import materialize_split

BROKEN_RULE = "broken_rule"

_QUARANTINED_DOCUMENT_SCHEMA = f"uri string, content string, collections array<string>, violations {VIOLATIONS_TYPE}"


class ValidationResult(NamedTuple):
    passed: DataFrame

    rejects: DataFrame | None
    """The `reason` and `record` of each invalid row, or None if all rows are valid."""


def split_by_rules(
    rows: DataFrame, rules: Mapping[str, Rules], exempt: Column | None = None
) -> ValidationResult:
    """Split documents or changes into valid rows and rejects, using their collections' rules.

    The input is read once, without a shuffle. `exempt` rows, such as deletes, always pass.
    """
    violations_col = unique_column_name(rows, "violations")
    failed, passed = materialize_split(
        with_rule_violations(rows, rules, violations_col, exempt),
        size(violations_col) > 0,
    )
    rejects = failed and to_quarantine_records(
        _select_violation_columns(failed, violations_col)
    )
    return ValidationResult(
        passed.drop(violations_col) if passed else rows.limit(0), rejects
    )


def find_invalid_documents(docs: DataFrame, rules: Mapping[str, Rules]) -> DataFrame:
    """Return the invalid documents with their `violations`, without materializing valid ones."""
    violations_col = unique_column_name(docs, "violations")
    return _select_violation_columns(
        with_rule_violations(docs, rules, violations_col).filter(
            size(violations_col) > 0
        ),
        violations_col,
    )


def to_quarantine_records(invalid_docs: DataFrame) -> DataFrame:
    """Convert the output of `find_invalid_documents` to quarantine records."""
    return build_reject_records(invalid_docs, lit(BROKEN_RULE))


def parse_quarantined_documents(rejects: DataFrame) -> DataFrame:
    """Parse the documents quarantined for failing a rule, each with its `violations`."""
    rule_rejects = rejects.filter(col("reason") == BROKEN_RULE)
    return rule_rejects.select(
        inline(array(from_typed_json("record", _QUARANTINED_DOCUMENT_SCHEMA)))
    )


def with_rule_violations(
    rows: DataFrame,
    rules: Mapping[str, Rules],
    output_col: str,
    exempt: Column | None = None,
) -> DataFrame:
    """Add `output_col`, holding each row's distinct violations of its collections' rules."""
    should_validate = lit(True) if exempt is None else ~exempt.eqNullSafe(True)
    row, violations = col("row"), col("found")
    packed = rows.select(
        struct(*map(column, rows.columns)).alias("row"),
        should_validate.alias("is_ruled"),
        array().cast(VIOLATIONS_TYPE).alias("found"),
    )
    for collection, collection_rules in sorted(rules.items()):
        applies = col("is_ruled") & has_tag(collection, row["collections"])
        masked = packed.withColumn("content", when(applies, row["content"]))
        accumulated = when(applies, array_union(violations, "violations")).otherwise(
            violations
        )
        packed = with_violations(masked, collection_rules).withColumn(
            "found", accumulated
        )
    return packed.select("row.*", violations.alias(output_col))


def _select_violation_columns(validated: DataFrame, violations_col: str) -> DataFrame:
    order_columns = (name for name in CHANGE_ORDER if name in validated.columns)
    return validated.select(
        *DOCUMENT_COLUMNS, *order_columns, col(violations_col).alias("violations")
    )
