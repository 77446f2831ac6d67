"""Tests for JSON member validation rules and document diffs. The invalid bodies are synthetic."""

import json
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docferry.jobs import analytics
from docferry.operators.differences import member_differences
from docferry.operators.validation import Rule, explode_violations, with_violations
from docferry.sources.sinks import Sink
from tests.support import documents, get_executed_plan, collect_sorted

RULES = {
    "id": {"kind": "number", "integer": True, "minimum": 1},
    "a/b~": {
        "kind": "string",
        "required": False,
        "pattern": "x+|y",
        "one_of": ["xx", "xy"],
    },
    "day": {"kind": ["string", "boolean"], "date": True},
    "lines": {
        "kind": "array",
        "max_items": 2,
        "items": {"kind": "object", "closed": True},
    },
}
RULES["lines"]["items"]["members"] = {"qty": "number"}

JSON_VALUES = st.recursive(
    st.sampled_from([None, True, 0, 1.0, 1, "1", "é/", ""]),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.sampled_from(["0", "", "a/#~", 'q"']), children, max_size=3),
    max_leaves=6,
)


def violations(spark, bodies, **options):
    return collect_sorted(
        explode_violations(with_violations(documents(spark, bodies), RULES, **options))
    )


def test_reports_every_violation_with_its_json_pointer(spark):
    bodies = {
        "fine": ' {"lines":[{"q\\u0074y":1e400}],"other":1,"day":false,"id":3e0,"a/b~":null}',
        "kinds": {"id": "1", "a/b~": 1, "day": [], "lines": {"qty": "x"}},
        "lines": {"ID": 1, "day": None, "lines": [None, 7, {"qty": True, "x/": 1}, {}]},
        "tiny": '{"id":1.00000000000000000000000000000000000000001,"day":"2024-02-29","lines":[]}',
        "values": {"id": 0, "a/b~": "xy", "day": "2023-02-29", "lines": []},
        "array": [],
        "cut": '{"id":1',
    }
    expected = {
        "array": {"not_object": [""]},
        "cut": {"not_object": [""]},
        "kinds": {"wrong_kind": ["/id", "/a~1b~0", "/day", "/lines"]},
        "lines": {
            "missing": ["/id", "/day", "/lines/0", "/lines/3/qty"],
            "wrong_kind": ["/lines/1", "/lines/2/qty"],
            "bad_value": ["/lines"],
            "unexpected": ["/lines/2/x~1"],
        },
        "tiny": {"bad_value": ["/id"]},
        "values": {"bad_value": ["/id", "/a~1b~0", "/day"]},
    }
    assert sorted(violations(spark, bodies)) == sorted(
        (uri, pointer, violation_type)
        for uri, pointers_by_type in expected.items()
        for violation_type, pointers in pointers_by_type.items()
        for pointer in pointers
    )
    closed_schema_violations = violations(
        spark, {"fine": bodies["fine"], "array": []}, closed=True
    )
    assert closed_schema_violations == [
        ("array", "", "not_object"),
        ("fine", "/other", "unexpected"),
    ]


def test_validation_parses_once_without_python_udf_or_shuffle_and_reports_counts(
    spark, target
):
    docs_df = documents(spark, {"a": {"n": 1}, "b": {"n": "1"}, "c": "{"})
    plan = get_executed_plan(explode_violations(with_violations(docs_df, RULES)))
    assert plan.count("from_json(StructField(v,") <= 1
    assert "Python" not in plan and "Exchange" not in plan
    Sink(target).write(docs_df)
    assert analytics.validate_collection(
        spark, target, {"n": "number"}, "all"
    ).counts == (3, 1, 2)
    assert analytics.validate_collection(
        spark, target, {"n": "number"}, "none"
    ).counts == (0, 0, 0)


@pytest.mark.parametrize(
    "rule",
    ["text", {"knid": "string"}, {"kind": "string", "minimum": 0}, {"required": True}],
)
def test_invalid_rule_raises_value_error(rule):
    with pytest.raises(ValueError):
        Rule.of(rule)


def collect_differences(spark, body_pairs):
    old_df, new_df = (
        documents(spark, {uri: pair[n] for uri, pair in body_pairs.items()})
        for n in (0, 1)
    )
    return collect_sorted(member_differences(old_df, new_df))


def test_diff_ignores_formatting_and_detects_changes_at_any_precision_or_depth(spark):
    nested_template = "[" * 2_000 + "%d" + "]" * 2_000
    body_pairs = {
        "escapes": ('{"a":true,"b":"é/"}', ' {"\\u0062" : "\\u00e9\\/", "a" : true}'),
        "numbers": ("[1.50,-0,1e2]", "[15E-1,0.0,100]"),
        "digit": (f"[0.{'1' * 60}1,1e-400,1e400]", f"[0.{'1' * 60}2,0,10e+0399]"),
        "deep": (nested_template % 1, nested_template % 2),
        "null": ('{"a":null,"n":1.5}', '{"n":"1.5"}'),
        "kind": ('{"a":{"0":{"x":1}}}', '{"a":[{"x":2}]}'),
        "xml": ("<a/>", '{"a":1}'),
    }
    assert collect_differences(spark, body_pairs) == [
        ("deep", "/0" * 2_000, "changed", "number", "number"),
        ("digit", "/0", "changed", "number", "number"),
        ("digit", "/1", "changed", "number", "number"),
        ("kind", "/a", "changed", "object", "array"),
        ("null", "/a", "removed", "null", None),
        ("null", "/n", "changed", "number", "string"),
        ("xml", "", "changed", "invalid", "object"),
    ]


def expected_differences(old, new, pointer=""):
    """Recursively yield the differences between two parsed JSON values. `...` marks a missing value."""
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        Decimal: "number",
        bool: "boolean",
    }
    old_type, new_type = (
        None if v is ... else json_types.get(type(v), "null") for v in (old, new)
    )
    if old_type == new_type and old_type in ("object", "array"):
        old, new = (
            v if old_type == "object" else dict(enumerate(v)) for v in (old, new)
        )
        for key in {*old, *new}:
            escaped_key = str(key).replace("~", "~0").replace("/", "~1")
            yield from expected_differences(
                old.get(key, ...), new.get(key, ...), f"{pointer}/{escaped_key}"
            )
    elif old_type != new_type or old != new:
        change = "added" if old is ... else "removed" if new is ... else "changed"
        yield pointer, change, old_type, new_type


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(st.lists(JSON_VALUES, min_size=25, max_size=25))
def test_diff_matches_recursive_reference_implementation(spark, values):
    bodies = list(map(json.dumps, values))
    body_pairs = {f"{a} {b}": (a, b) for a in bodies for b in bodies}
    parsed = {
        body: json.loads(body, parse_float=Decimal, parse_int=Decimal)
        for body in bodies
    }
    expected = (
        (uri, *row)
        for uri, (a, b) in body_pairs.items()
        for row in expected_differences(parsed[a], parsed[b])
    )
    assert collect_differences(spark, body_pairs) == sorted(expected, key=repr)
