"""Generate a small test dataset that covers the edge cases the inputs allow.

All names, text and malformed payloads are synthetic. Most tables are skewed: one key, shard or
group of duplicates accounts for a third of the rows.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from docferry.ml.credit import FEATURES

N_ROWS = 3_600
HOT_URI = "/vendors/0.json"

INVALID_JSON = [
    "",
    " \t",
    "<invoice/>",
    '{"total":9,"vendor":"/vendors/1.json"} and more',
    '{"total":9}}',
    '{"total":9},{"total":8}',
    '{"total":9,}',
    '{"total":NaN}',
    '{"total":09}',
    "{'total':9}",
    '{"note":"raw\ttab"}',
    '{"note":"certified freight"',
    "1] ",
    "1,2",
    "nul",
]
EDGE_CASE_JSON = [
    "null",
    " true ",
    "-0.5e3",
    '"Certified \\n freight"',
    "[]",
    '[{"type":"invoice","total":5},["certified"],["FREIGHT"]]',
    "\r\n{}\n",
    '{"":{"":[[],[null]]},"a.b":1,"a":{"b":"1"},"with space":[1,"1",true]}',
    '{"t\\u0079pe":"\\u0076endor","tot\\u0061l":"7.005","p\\u0061rent":"\\/vendors\\/2.json"}',
    '{"Type":"vendor","TOTAL":3,"type":7,"parent":null,"vendor":["/vendors/1.json"]}',
    '{"type":"","certified":"uncertified freighter","freight":1}',
    '{"a":"c\\u0065rtified","b":{"c":["x\\tfreight_freight"]},"d":"uberland"}',
    '{"a":"certified freight \\u00dcBERLAND"}',
    '{"a":"say \\"k\\": 1, \\\\","b":"certified\\\\","c":"freight"}',
    "[" * 40 + '"deep"' + "]" * 40,
]
NUMBERS = [
    *(
        "1",
        "-7",
        "999.995",
        "1000",
        "2.5e3",
        "4",
        "3.99",
        "-0.005",
        "12345678901234567.5",
    ),
    *(
        '"1000.004"',
        '" 12 "',
        '"+.5"',
        '"5."',
        '"1E2"',
        '"1,200"',
        '"0x10"',
        '"1d"',
        '"NaN"',
    ),
    *(
        '""',
        '"\\t5"',
        '"5\\n"',
        "null",
        "true",
        "[4]",
        '{"n":4}',
        "9223372036854775808",
    ),
]
DATES = [
    '"2024-02-29"',
    '"2024-03-01"',
    '"2023-02-29"',
    '"1.3.2024"',
    '"2024-3-1"',
    "20240301",
]
DATES += [
    '" 2024-03-01"',
    '"2024-03-01T00:00:00"',
    '"0000-01-01"',
    '"0987-06-05"',
    "null",
]
LINE_ITEMS = [
    "[]",
    "null",
    "7",
    '{"sku":"A","qty":"2","price":1.005}',
    '[null,1,[],{"sku":5}]',
]
CATEGORIES = ['["tools"]', '[1,null,"fr\\u0065ight"]', '"tools"', '[["tools"]]']
SALARIES = [None, Decimal("10.50"), Decimal("0.00"), Decimal("-1234567890.05")]
TAGS = [
    "NorthVale",
    "northvale",
    "NorthVale ",
    "SouthMere",
    "open",
    "disputed",
    "",
    None,
    "Île",
]
TAGS += ["\U0001f69a", "ﬁ", "export-2025"]
TEXTS = [
    None,
    "",
    " ",
    "Ann",
    "ann",
    'q"\\/\b\f\n\r\t',
    "\x01\x1f\x7f",
    "Zoë \U0001f69a ",
]
SOURCES = [
    "portal",
    "portal",
    "portal",
    "",
    "007",
    "a/b",
    "a+b c",
    "k=v",
    "%41",
    "_ä",
    "feed",
]


def write_edge_case_tables(output_dir: Path) -> None:
    rng = random.Random(7)
    store = _generate_store(rng)
    uris = [row["uri"] for row in store]
    employees = _generate_employees(rng)
    tables = {
        "doc_store": store,
        "doc_changes": _generate_changes(rng, uris),
        "fetch_requests": _generate_requests(rng, uris),
        "doc_imports": _generate_imports(rng, uris),
        "json_feed": _generate_feed(rng),
        "employees": employees,
        "pay_history": _generate_pay_records(rng),
        "departments": [
            {"department_id": n, "name": ["", "Sales", "Sales"][n]} for n in range(3)
        ],
        "deliveries": _generate_deliveries(rng, uris),
        "credit_ratings": _generate_ratings(rng),
        "credit_applications": _generate_applications(rng),
        "customer": [
            {"c_custkey": n, "c_mktsegment": rng.choice([*TEXTS, "customer"])}
            for n in range(-2, 38)
        ],
        "lineitem": [
            {"l_orderkey": 1, "l_comment": rng.choice(TEXTS)} for _ in range(40)
        ],
    }
    for name in ("region", "nation", "supplier", "part", "orders"):
        tables[name] = [{"id": n, "text": text} for n, text in enumerate(TEXTS)]
    _add_sales_columns(rng, tables)
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows)
        table = table.cast(
            pa.schema([_downcast_field(field) for field in table.schema])
        )
        output_table = table.slice(0, 0) if name == "part" else table
        pq.write_table(
            output_table, output_dir / f"{name}.parquet", row_group_size=1_000
        )


def _add_sales_columns(rng: random.Random, tables: dict[str, list[dict]]) -> None:
    prices = [
        None,
        -0.001,
        1.005,
        -2.675,
        0.1 + 0.2,
        1e15 + 0.5,
        1e16,
        float("nan"),
        float("inf"),
    ]
    for row in tables["nation"]:
        row.update(n_nationkey=row["id"], n_name=row["text"])
    for row in tables["customer"]:
        row.update(
            c_name=rng.choice(TEXTS), c_nationkey=rng.choice([None, 99, *range(8)])
        )
    for row, customer_key in zip(tables["orders"], [None, 99, 1, 1, 2, 3, 4, 5]):
        order_date = rng.choice([None, _random_timestamp(rng), _random_timestamp(rng)])
        row.update(o_orderkey=row["id"], o_custkey=customer_key, o_orderdate=order_date)
        row.update(o_totalprice=prices[row["id"]])
    tables["lineitem"] += [{"l_orderkey": rng.choice([2, 3, 4, 77])} for _ in range(30)]
    for row in tables["lineitem"]:
        row.update(
            l_linenumber=rng.choice([None, 2, 10]), l_partkey=rng.choice([None, -1, 5])
        )
        row.update(l_extendedprice=rng.choice(prices))


def _downcast_field(field: pa.Field) -> pa.Field:
    if pa.types.is_decimal(field.type):
        return field.with_type(pa.decimal128(12, 2))
    if field.name in (*FEATURES, "creditability") and pa.types.is_integer(field.type):
        return field.with_type(pa.int32())
    return field


def _skewed_choice(rng: random.Random, hot_value: object, other_values: list) -> object:
    return hot_value if rng.random() < 1 / 3 else rng.choice(other_values)


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp, usually at or next to midnight to exercise the queries' boundaries."""
    day = rng.choice(
        [-3, 0, 31, 45, 59, 67, 89, 90, rng.randrange(90), rng.randrange(90)]
    )
    offset_micros = rng.choice(
        [0, 0, 1, -1, 9_000_000_000, rng.randrange(86_400_000_000)]
    )
    return datetime(2025, 1, 1) + timedelta(days=day, microseconds=offset_micros)


def _random_tags(rng: random.Random, *required_tags: str) -> list:
    return [*required_tags, *rng.choices([*TAGS, *required_tags], k=rng.randrange(4))]


def _random_json_body(rng: random.Random) -> str:
    if rng.random() < 0.15:
        return rng.choice(INVALID_JSON + EDGE_CASE_JSON)
    line_item = f'{{"sku":"S\\u00e9","qty":{rng.choice(NUMBERS)},"price":{rng.choice(NUMBERS)}}}'
    vendor = _skewed_choice(
        rng, HOT_URI, [f"/vendors/{n}.json" for n in range(0, 130, 9)] + ["", "absent"]
    )
    fields = {
        "type": '"invoice"',
        "invoiceId": rng.choice(NUMBERS),
        "buyerId": _skewed_choice(rng, "1", [*NUMBERS, *map(str, range(40))]),
        "vendor": json.dumps(vendor),
        "issued": rng.choice(DATES),
        "total": rng.choice(NUMBERS),
        "paid": rng.choice(["true", "false", '"true"', "1", "null"]),
        "lines": rng.choice([*LINE_ITEMS, f"[{line_item},{line_item}]"]),
        "note": json.dumps(rng.choice(TEXTS)),
        "remark": '"old"',
    }
    sampled_names = rng.sample(sorted(fields), rng.randint(7, len(fields)))
    return (
        "{ " + " ,\n".join(f'"{name}" : {fields[name]}' for name in sampled_names) + "}"
    )


def _generate_vendor(rng: random.Random, vendor_id: int) -> str:
    """Return the JSON body of a vendor document.

    Vendors 1 to 69 form one parent chain rooted at vendor 0. The rest cover cycles, a dangling
    parent reference, a second root and chains that lead into those.
    """
    parent_overrides = {0: None, 70: 70, 71: 72, 72: 73, 73: 71, 80: 999, 90: None}
    parent = parent_overrides.get(vendor_id, vendor_id - 1)
    fields = {
        "name": json.dumps(rng.choice([*TEXTS, 5])),
        "address": rng.choice(
            ['{"city":"Ös"}', '{"city":1}', '"{\\"city\\":\\"x\\"}"', "[]"]
        ),
        "active": rng.choice(["true", "true", '"true"', "1"]),
        "rating": rng.choice(NUMBERS),
        "categories": rng.choice(CATEGORIES),
        "taxNo": "123456789012345678",
        "parent": json.dumps(parent if parent is None else f"/vendors/{parent}.json"),
    }
    if vendor_id % 25 == 24:
        fields["vendor"] = json.dumps(f"/vendors/{vendor_id - 17}.json")
    return "{" + ",".join(f'"{name}":{value}' for name, value in fields.items()) + "}"


def _generate_store(rng: random.Random) -> list[dict]:
    docs = {
        f"/vendors/{n}.json": (_generate_vendor(rng, n), ["vendor"]) for n in range(100)
    }
    docs |= {
        f"/odd/{n}": (b, _random_tags(rng, "vendor"))
        for n, b in enumerate(INVALID_JSON + EDGE_CASE_JSON)
    }
    for n in range(1, 60):
        employee = {
            "last_name": rng.choice(TEXTS) or "",
            "job_title": "",
            "salary": "10.50",
        }
        docs[str(n)] = (
            rng.choice([json.dumps(employee), json.dumps(employee), "{}", "x"]),
            ["employee"],
        )
    for n in range(N_ROWS):
        uri = rng.choice(
            ["/invoices/", "/Invoices/", "/ü ", "/\U0001f69a", "/ﬁ"]
        ) + str(n)
        body = _skewed_choice(rng, '{"vendor":"absent"}', [_random_json_body(rng)])
        docs[uri] = (
            body,
            rng.choice(
                [
                    _random_tags(rng, "invoice"),
                    _random_tags(rng, "invoice"),
                    _random_tags(rng),
                ]
            ),
        )
    shards = [("h1", "s1"), ("h1", "s2"), ("", "s1"), ("007", ""), ("h/ä +", "s3")]
    rows = [
        (uri, *doc, *_skewed_choice(rng, shards[0], shards[1:]))
        for uri, doc in docs.items()
    ]
    rows.append(("/alone", "1", [], "h9", "s9"))
    return [
        dict(zip(("uri", "content", "collections", "host", "shard"), row))
        for row in rows
    ]


def _generate_changes(rng: random.Random, uris: list[str]) -> list[dict]:
    changed_uris = [*rng.sample(uris, 300), *(f"/new/{n}" for n in range(100))]
    bodies = [None, "{}", "{}", *(_random_json_body(rng) for _ in range(60))]
    rows = [
        {
            "uri": _skewed_choice(rng, HOT_URI, changed_uris),
            "content": rng.choice(bodies),
            "collections": rng.choice(
                [None, _random_tags(rng), _random_tags(rng, "disputed")]
            ),
            "ts": _random_timestamp(rng),
            "seq": seq,
            "deleted": rng.random() < 0.2,
        }
        for seq in rng.sample(range(-100, 10 * N_ROWS), N_ROWS)
    ]
    rows += [*rng.sample(rows, 200), *[rows[0]] * (N_ROWS // 2)]
    rng.shuffle(rows)
    return rows


def _generate_requests(rng: random.Random, uris: list[str]) -> list[dict]:
    requested_uris = [
        *uris[:900],
        *(f"/new/{n}" for n in range(110)),
        None,
        "",
        f" {HOT_URI}",
    ]
    return [
        {
            "request_id": n,
            "uri": (
                HOT_URI
                if n % 30 == 0
                else _skewed_choice(rng, "/alone", requested_uris)
            ),
            "as_of": rng.choice([None, _random_timestamp(rng), _random_timestamp(rng)]),
        }
        for n in range(N_ROWS)
    ]


def _generate_imports(rng: random.Random, uris: list[str]) -> list[dict]:
    imported_uris = [*uris[:80], *(f"/new/{n}" for n in range(80)), None, "", " "]
    return [
        {
            "uri": _skewed_choice(rng, HOT_URI, imported_uris),
            "content": rng.choice(
                [None, "{}", "{}", "{}", *INVALID_JSON[:4], *EDGE_CASE_JSON[:3]]
            ),
            "collection": rng.choice([None, "", "a", "migrated", "z"]),
            "source": rng.choice(SOURCES[3:]) or "main",
            "exported_at": rng.choice(
                [None, datetime(2025, 1, 1), datetime(2025, 1, 2)]
            ),
        }
        for _ in range(600)
    ]


def _generate_feed(rng: random.Random) -> list[dict]:
    payloads = [None, *INVALID_JSON, *EDGE_CASE_JSON, '{"a":"line\nbreak"}']
    rows = [
        {
            "payload": _skewed_choice(rng, '{"same":1}', payloads),
            "source": rng.choice(SOURCES),
            "received_at": _random_timestamp(rng),
        }
        for _ in range(500)
    ]
    invalid_only_sources = [("blank", " "), ("broken", "{"), ("marked", "\ufeff{}")]
    rows += [
        {"payload": p, "source": s, "received_at": _random_timestamp(rng)}
        for s, p in invalid_only_sources
    ]
    return rows + rows[:50]


def _generate_employees(rng: random.Random) -> list[dict]:
    timestamps = [None, datetime(2025, 1, 1), datetime(2025, 3, 9, 2, 30, 0, 120_000)]
    timestamps += [datetime(2024, 12, 31, 23, 59, 59, 999_999)]
    rows = [
        {
            "employee_id": _skewed_choice(rng, 1, [None, -5, 2**40, *range(20, 90)]),
            "first_name": rng.choice(TEXTS),
            "last_name": rng.choice(TEXTS),
            "job_title": rng.choice([None, "", "Clerk"]),
            "department_id": rng.choice([None, 0, 1, 77]),
            "manager_id": rng.choice([None, 1]),
            "phone": rng.choice(TEXTS),
            "email": "",
            "city": "Ös",
            "hire_date": rng.choice([None, date(1969, 12, 31), date(2024, 2, 29)]),
            "salary": rng.choice(SALARIES),
            "salaried": rng.choice([None, True, False]),
            "notes": rng.choice([*TEXTS, "long " * 9_000]),
            "badge": rng.choice([None, b"", bytes(range(256))]),
            "modified_at": rng.choice(timestamps),
        }
        for _ in range(150)
    ]
    return rows + rows[:20]


def _generate_pay_records(rng: random.Random) -> list[dict]:
    return [
        {
            "pay_id": pay_id,
            "employee_id": _skewed_choice(rng, 4040, [1, *range(20, 60)]),
            "effective_date": rng.choice([None, date(2020, 1, 1), date(2019, 5, 5)]),
            "rate": rng.choice([None, Decimal("20.00"), Decimal("0.10")]),
            "reason": rng.choice(TEXTS),
        }
        for pay_id in rng.sample(range(10 * N_ROWS), N_ROWS)
    ]


def _generate_deliveries(rng: random.Random, uris: list[str]) -> list[dict]:
    weights = [None, -0.0, 5e-324, 0.1 + 0.2, 2e23, 1.7976931348623157e308]
    weights += [float("nan"), float("inf"), float("-inf")]
    parcel = {"sku": "007", "qty": 2**31 - 1}
    parcels = [None, [], [None], [{"sku": None, "qty": None}], [parcel, None, parcel]]
    destinations = [
        None,
        {"city": None, "postal_code": None},
        {"city": "", "postal_code": "007"},
    ]
    return [
        {
            "delivery_id": n,
            "vendor_uri": _skewed_choice(
                rng, HOT_URI, [*uris[:140], None, "", "absent"]
            ),
            "shipped_at": rng.choice([None, _random_timestamp(rng)]),
            "insured": rng.choice([None, True, False]),
            "weight_kg": rng.choice(weights),
            "destination": rng.choice(destinations),
            "parcels": rng.choice(parcels),
        }
        for n in range(N_ROWS)
    ]


def _random_features(rng: random.Random) -> dict:
    features = {name: rng.choice([0, 1, 2, 10]) for name in FEATURES}
    raw_values = [
        None,
        "",
        "n/a",
        "1,200.00",
        "1e999",
        "٣",
        "\t7\n",
        *[" 24 ", "1.2E3", "-.5"] * 20,
    ]
    features |= {
        name: rng.choice(raw_values)
        for name in ("creditdurationmonths", "creditamount", "age")
    }
    return features | {"telephone": rng.choice([None, *range(20)])}


def _generate_ratings(rng: random.Random) -> list[dict]:
    rows = [{"rating_id": 300 - n, **_random_features(rng)} for n in range(400)]
    for n, row in enumerate(rows):
        row["purpose"] = [2, 10, 1, None][n % 4]
        row["creditability"] = rng.choice([None, *[int(row["accountbalance"] > 0)] * 9])
    return rows


def _generate_applications(rng: random.Random) -> list[dict]:
    rows = [
        {
            "application_id": n,
            "submitted_at": _random_timestamp(rng),
            **_random_features(rng),
        }
        for n in range(120)
    ]
    return [*rows, *rows[:30], *[rows[0]] * 60]
