import json
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docferry.functions.json import get_member, extract_string_values
from docferry.functions.parsing import is_valid_json, parse_json, parse_members
from docferry.operators.extraction import (
    Member,
    describe_documents,
    documents_to_rows,
    parse_documents,
    query_documents,
)
from docferry.operators.profiling import json_path_profile
from docferry.operators.rewriting import transform_documents
from docferry.operators.search import Search, word_query
from docferry.sources.sinks import save_keyed_documents
from tests.awkward_tables import INVALID_JSON, EDGE_CASE_JSON
from tests.support import (
    collect_as_map,
    documents,
    create_df,
    is_strict_json,
    get_executed_plan,
    collect_sorted,
)

NUMBER_PATTERN = r"-?(0|[1-9][0-9]{0,25})(\.[0459]{1,60})?([eE][+-]?0?[0-2]?[0-9])?"
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(-1e9, 1e9)
    | st.text(max_size=5),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(max_size=3), children, max_size=3),
    max_leaves=8,
)


@st.composite
def nearly_json(draw) -> str:
    """Generate JSON text with a small random mutation that may make it invalid."""
    text = json.dumps(draw(JSON_VALUES), ensure_ascii=draw(st.booleans()))
    start = draw(st.integers(0, len(text)))
    replacement = draw(st.text('[]{},:" \n\\0-.e', max_size=2))
    return text[:start] + replacement + text[start + draw(st.integers(0, 1)) :]


def has_duplicate_keys(text: str) -> bool:
    duplicate_flags = []
    json.loads(
        text,
        object_pairs_hook=lambda pairs: duplicate_flags.append(
            len(dict(pairs)) < len(pairs)
        ),
    )
    return any(duplicate_flags)


def check_json_validity(spark, texts):
    df = create_df(spark, [(text,) for text in texts], "text string")
    parsed_variant = parse_json("text")
    parsed_members = parse_members("text", ["", "a", "total"])
    checks = [
        is_valid_json("text"),
        parsed_variant.isNotNull(),
        parsed_members.isNotNull(),
    ]
    results = df.select("text", *checks).collect()
    for text, valid, has_variant, has_members in results:
        assert (has_variant, has_members) == (
            valid,
            valid and text.lstrip().startswith("{"),
        ), text
    return {text: valid for text, valid, *_ in results}


def test_valid_json_requires_single_complete_value(spark):
    invalid = [
        None,
        *INVALID_JSON,
        "﻿{}",
        "{}\f",
        "1.",
        "+1",
        '"\\x"',
        "/**/1",
        '1,"a":2',
        "1],[1",
    ]
    invalid += [
        '{}],"v":[{},{}',
        '{"a":"x\\q,"b":1}',
        '{"a":[01]}',
        '{"b":[01]}',
        "{}]} ",
    ]
    assert check_json_validity(spark, invalid + EDGE_CASE_JSON) == (
        dict.fromkeys(invalid, False) | dict.fromkeys(EDGE_CASE_JSON, True)
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(nearly_json(), min_size=60, max_size=60))
def test_validation_matches_reference_parser(spark, texts):
    unambiguous = [
        text
        for text in texts
        if not (is_strict_json(text) and has_duplicate_keys(text))
    ]
    assert check_json_validity(spark, unambiguous) == {
        text: is_strict_json(text) for text in unambiguous
    }


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (
            "string",
            {'"a\\u00e9\\n"': "aé\n", '""': "", "1": None, "true": None, "[]": None},
        ),
        (
            "string",
            {"1.5": None, "1e400": None, "{}": None, "null": None, "9" * 30: None},
        ),
        (
            "boolean",
            {"true": True, "false": False, '"true"': None, "1": None, "null": None},
        ),
        (
            "bigint",
            {
                "-7": -7,
                '" +007 "': 7,
                "3e2": 300,
                "3.5": None,
                "1e-400": None,
                f"-0.{'0' * 400}1": None,
                "0e-400": 0,
                "true": None,
                '"7 days"': None,
                "9223372036854775807": 2**63 - 1,
                "9223372036854775808": None,
                "12345678901234567.5": None,
                "9.223372036854775807e18": 2**63 - 1,
                f"3.{'0' * 50}": 3,
                f"3.{'0' * 50}1": None,
            },
        ),
        (
            "decimal(18,2)",
            {
                "1.005": Decimal("1.01"),
                '"-1.005"': Decimal("-1.01"),
                "1234567890123456.785": Decimal("1234567890123456.79"),
                "9999999999999999.995": None,
                '"1e-99999999"': Decimal("0.00"),
                "1e400": None,
                f'"{"1" * 2_000_000}"': None,
                f'"{"0" * 2_000}1.{"5" * 2_000_000}"': Decimal("1.56"),
                "1234567890123456.78e0": Decimal("1234567890123456.78"),
                "-12345678901234567855E-4": Decimal("-1234567890123456.79"),
                f"0.004{'9' * 1_001}": Decimal("0.00"),
                "0e99999999999": Decimal("0.00"),
                "7" * 2_000_000: None,
                '"1,200.00"': None,
            },
        ),
        (
            "double",
            {
                f"0.{'3' * 1_001}": 1 / 3,
                f'"0.{"3" * 1_001}"': 1 / 3,
                "1.5e-300": 1.5e-300,
            },
        ),
        (
            "double",
            {"0.1": 0.1, '".5e1"': 5.0, '"NaN"': None, '"1d"': None, "1e999": None},
        ),
        (
            "date",
            {
                '"2024-02-29"': date(2024, 2, 29),
                '"2023-02-29"': None,
                '"2024-2-9"': None,
                "20240229": None,
            },
        ),
        (
            "array<int>",
            {'[1,"2","x",null]': [1, 2, None, None], '"[1]"': None, "{}": None},
        ),
        ("struct<a:int>", {'{"a":1,"b":2}': (1,), "{}": (None,), "[1]": None}),
    ],
)
def test_member_with_incompatible_type_is_null(spark, data_type, cases):
    docs = documents(spark, {text: f'{{"v":{text}}}' for text in cases})
    assert (
        collect_as_map(documents_to_rows(docs, {"v": data_type}), "uri", "v") == cases
    )


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.from_regex(NUMBER_PATTERN, fullmatch=True),
        min_size=80,
        max_size=80,
        unique=True,
    )
)
def test_decimals_are_rounded_from_exact_literal(spark, literals):
    def round_half_up(text):
        with localcontext(prec=500):
            value = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
        return value if abs(value) < 10**16 else None

    docs = documents(
        spark, {text: f'{{"n":{text},"s":" {text}"}}' for text in literals}
    )
    result_df = documents_to_rows(docs, dict.fromkeys("ns", "decimal(18,2)"))
    assert collect_sorted(result_df) == sorted(
        ((t, round_half_up(t), round_half_up(t)) for t in literals), key=repr
    )


def test_member_names_are_matched_literally(spark):
    special_members = {'q"': 4, "x[0]": 5, "'\"?": 6}
    docs = documents(
        spark,
        {
            "d": {
                "a.b": 1,
                "a": {"b": 2},
                "A": 3,
                **special_members,
                "in": special_members,
            }
        },
    )
    paths = [
        ["a.b"],
        "a.b",
        "A",
        *special_members,
        *(f"in.{name}" for name in special_members),
        "missing",
    ]
    fields = {f"f{n}": Member(path, "int") for n, path in enumerate(paths)}
    assert collect_sorted(documents_to_rows(docs, fields)) == [
        ("d", 1, 2, 3, 4, 5, 6, 4, 5, 6, None)
    ]


def test_escaped_member_names_are_matched(spark):
    bodies = {"slash": '{"a\\/b":1}', "letter": '{"\\u0061b":2}', "other": '{"c":3}'}
    docs = documents(spark, bodies)
    for name, expected in (("a/b", {"slash": 1}), ("ab", {"letter": 2})):
        matched_df = documents_to_rows(docs, {"v": Member(name, "int")}).filter(
            "v IS NOT NULL"
        )
        assert collect_as_map(matched_df, "uri", "v") == expected


def test_unsupported_type_raises(spark):
    with pytest.raises(TypeError, match="binary"):
        get_member("doc", "v", "binary")


def test_extract_string_values_skips_keys_and_unescapes(spark):
    body = json.dumps({"name": ['a"b:', {"inner\\": "", "n": 1}], "é": "x\ny"})
    values = (
        documents(spark, {"d": body})
        .select(extract_string_values("content"))
        .first()[0]
    )
    assert values == ['a"b:', "", "x\ny"]


def test_describe_documents_handles_non_object_and_invalid_json(spark):
    bodies = {"o": {"type": "t", "n": None}, "a": " [1,null]", "n": "null", "x": "{"}
    docs = documents(spark, bodies)
    assert collect_sorted(describe_documents(docs)) == [
        ("a", "array", 2, None),
        ("n", "null", None, None),
        ("o", "object", 2, "t"),
        ("x", "invalid", None, None),
    ]


@pytest.mark.parametrize("depth", [499, 500, 501, 801, 5_000])
def test_deeply_nested_json_does_not_overflow_stack(spark, depth):
    docs = documents(spark, {"d": '{"n":1,"a\\"" :' * depth + '"x\\\\"' + "}" * depth})
    result_df = documents_to_rows(docs, {"n": "int", 'a"': "double"})
    assert collect_sorted(result_df) == [("d", 1, None)]
    assert json_path_profile(docs).count() == 2 * depth + 1
    assert collect_sorted(describe_documents(docs)) == [("d", "object", 2, None)]


@pytest.mark.parametrize(
    ("extra", "n_paths"),
    [
        (lambda: '"x":' + "[" * 5_000 + '"Needle"' + "]" * 5_000, 5_001),
        (lambda: f'"x":{"7" * 1_001},"y":"needle"', 2),
        (lambda: f'"{"n" * 60_000}":"needle"', 1),
        (lambda: f'"x":"{"a" * 21_000_000} needle"', 1),
        (lambda: '"docferry_seal":"needle"', 1),
    ],
    ids=["deep", "long number", "long name", "long string", "named like the seal"],
)
def test_json_exceeding_parser_limits_is_still_valid(spark, target, extra, n_paths):
    body = f'{{{extra()},"total":5,"type":"t"}}'
    docs = documents(spark, {"object": body, "array": f"[{body}]", "cut": body[:-1]})
    assert save_keyed_documents(docs, "uri", "content", target, quarantine=True) == (
        2,
        1,
    )
    assert collect_as_map(describe_documents(docs), "uri", "json_kind") == {
        "object": "object",
        "array": "array",
        "cut": "invalid",
    }
    totals = collect_as_map(documents_to_rows(docs, {"total": "int"}), "uri", "total")
    assert totals == {"object": 5, "array": None, "cut": None}
    assert collect_sorted(word_query(docs, Search.of("needle"))) == [
        ("array", 1),
        ("object", 1),
    ]
    assert json_path_profile(docs.filter("uri = 'object'")).count() == n_paths + 3
    transformed_df = transform_documents(docs.filter("uri = 'object'"), drop=["total"])
    assert transformed_df.first().content == body.replace(',"total":5', "")


def test_lossy_variant_conversion_is_flagged(spark):
    lossless = [
        "[1.50,2.5e3,1e-300,-0e9]",
        "[" * 500 + "]" * 500,
        r'"\ud83d\ude9a \\ud800"',
        "9" * 38,
    ]
    lossy = ["1e-400", "1e400", f"0.{'3' * 40}", "[" * 501 + "]" * 501, r'"\ud800"']
    lossy.append(json.dumps({"n" * 60_000: 1}))
    parsed_df = parse_documents(
        documents(spark, {text: text for text in [*lossless, *lossy, "{"]})
    )
    assert collect_as_map(parsed_df, "content", "is_exact") == (
        dict.fromkeys(lossless, True) | dict.fromkeys(lossy, False) | {"{": None}
    )


def test_sibling_and_quoted_brackets_do_not_count_as_nesting(spark):
    docs = documents(spark, {"d": {"n": 1, "a": [[{}]] * 2_000, "s": "[" * 2_000}})
    assert collect_sorted(documents_to_rows(docs, {"n": "int"})) == [("d", 1)]


def test_invalid_json_does_not_match_is_null_predicate(spark):
    docs = documents(spark, {"valid": {}, "broken": "{"})
    assert collect_sorted(query_documents(docs, {"a": "int"}, "a IS NULL"), "uri") == [
        ("valid",)
    ]


def test_predicates_do_not_reparse_json(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/doc_store.parquet")
    matched_df = query_documents(docs, {"a": "boolean", "b": "int"}, "a AND b > 1")
    assert get_executed_plan(matched_df).count("from_json(StructField(v,") == 1


def test_duplicate_keys_pass_validation(spark):
    assert (
        documents(spark, {"d": '{"a":1,"a":2}'})
        .select(is_valid_json("content"))
        .first()[0]
    )
