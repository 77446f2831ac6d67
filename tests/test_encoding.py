import json
import math
import struct
from datetime import date, datetime
from decimal import Decimal

from docferry.operators.encoding import (
    generate_uris,
    key_rows,
    nest_rows,
    nest_rows_as_json,
    rows_to_json,
    rows_to_typed_json,
    typed_json_to_rows,
)
from docferry.operators.extraction import documents_to_rows
from docferry.queries import loads
from tests.support import (
    to_multiset,
    collect_as_map,
    create_df,
    is_strict_json,
    get_executed_plan,
    read_rows,
    collect_sorted,
)


def test_flat_json_encodes_all_values_as_strings(spark):
    df = create_df(spark, [(1, None, 2.5)], "id int, name string, bal double")
    assert rows_to_json(df).first().content == '{"id":"1","name":"","bal":"2.5"}'
    assert rows_to_typed_json(df).first().content == '{"id":1,"name":null,"bal":2.5}'
    assert key_rows(df).first().uri == "1"
    assert key_rows(df, "name").first().uri is None


def test_flat_json_formats_each_data_type(spark):
    schema = "d decimal(5,2), b boolean, day date, t timestamp_ntz, raw binary, list array<int>"
    timestamp = datetime(2024, 1, 2, 3, 4, 5, 600)
    row = (Decimal("1.50"), True, date(2024, 1, 2), timestamp, bytes(60), [1])
    assert json.loads(
        rows_to_json(create_df(spark, [row], schema)).first().content
    ) == {
        "d": "1.50",
        "b": "true",
        "day": "2024-01-02",
        "t": "2024-01-02 03:04:05.0006",
        "raw": "A" * 80,
        "list": "[1]",
    }


def test_column_names_and_values_are_escaped(spark):
    text = 'quote " backslash \\ newline \n'
    df = create_df(spark, [(text, text)], '`a.b c` string, `x"``y` string')
    for encode in (rows_to_json, rows_to_typed_json):
        assert json.loads(encode(df).first().content) == {"a.b c": text, 'x"`y': text}
    assert key_rows(df).first().uri == text


def test_typed_json_round_trips_all_rows(spark, awkward_dir):
    employees_df = spark.read.parquet(f"{awkward_dir}/employees.parquet")
    json_df = rows_to_typed_json(employees_df).select("content")
    decoded_df = typed_json_to_rows(json_df, employees_df.schema).drop("content")
    assert to_multiset(decoded_df.collect()) == to_multiset(employees_df.collect())


def test_field_extraction_matches_for_flat_and_typed_json(spark):
    df = create_df(
        spark, [(7, Decimal("1.50")), (8, None)], "id bigint, rate decimal(5,2)"
    )
    fields = {"id": "bigint", "rate": "decimal(5,2)"}
    for encode in (rows_to_json, rows_to_typed_json):
        docs_df = key_rows(encode(df))
        assert collect_sorted(
            documents_to_rows(docs_df, fields).drop("uri")
        ) == collect_sorted(df)


def test_nested_rows_round_trip_losslessly(spark, awkward_dir):
    def pack_double(value):
        if value is None:
            return None
        return "nan" if math.isnan(value) else struct.pack("d", value)

    def build_expected_row(row):
        destination = row["destination"]
        parcels = row["parcels"]
        quantities = [p["qty"] for p in parcels or [] if p and p["qty"] is not None]
        return (
            *(row[name] for name in ("vendor_uri", "shipped_at", "insured")),
            pack_double(row["weight_kg"]),
            destination is not None,
            destination and destination["city"],
            destination and destination["postal_code"],
            None if parcels is None else len(parcels),
            parcels[0]["sku"] if parcels and parcels[0] else None,
            sum(quantities) if quantities else None,
        )

    saved_rows = loads.save_nested_rows(spark, awkward_dir).collect()
    assert all(is_strict_json(row.content) for row in saved_rows)
    assert {
        row.uri: (*row[2:5], pack_double(row.weight_kg), *row[6:]) for row in saved_rows
    } == {
        str(row["delivery_id"]): build_expected_row(row)
        for row in read_rows(awkward_dir, "deliveries")
    }


def test_duplicate_rows_get_unique_uris(spark):
    uris = [row.uri for row in generate_uris(spark.range(200).select()).collect()]
    assert len(set(uris)) == 200
    assert {len(uri) for uri in uris} == {36}


def test_children_are_nested_in_order(spark):
    parents_df = create_df(spark, [(1,), (2,)], "id int")
    rows = [(1, 2, "b"), (1, None, "a"), (1, 3, "b"), (9, 1, "x")]
    children_df = create_df(spark, rows, "id int, n int, v string")
    nested_df = nest_rows(parents_df, children_df, "id", "items", ["v"], ["n"])
    assert collect_as_map(nested_df, "id", "items") == {
        1: [("a",), ("b",), ("b",)],
        2: [],
    }


def test_skewed_parent_key_is_encoded_across_multiple_tasks(spark, cluster_like):
    parents_df = create_df(
        spark, [(1, "hot"), (2, None), (3, "childless")], "id int, name string"
    )
    rows = [(1 if n % 5 else 2, n * 7 % 100 or None, f'"{n}') for n in range(400)] + [
        (9, 0, "")
    ]
    children_df = create_df(spark, rows, "id int, place int, note string")
    args = parents_df, children_df, "id", "notes", ["note", "place"], ["place", "note"]
    nested_df = nest_rows_as_json(*args)
    expected_df = rows_to_typed_json(nest_rows(*args))
    assert collect_as_map(nested_df, "id", "content") == collect_as_map(
        expected_df, "id", "content"
    )
    assert collect_as_map(nested_df, "id", "n_children") == {1: 320, 2: 80, 3: 0}
    assert "rangepartitioning(parent" in get_executed_plan(nested_df)
