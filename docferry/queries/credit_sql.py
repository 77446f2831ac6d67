"""DuckDB SQL equivalents of the queries in `credit` that do not need a fitted model."""

from docferry.ml.credit import FEATURES, LABEL
from docferry.queries.sql_fragments import number


def _finite_double_sql(name: str, padding: str = " ") -> str:
    value = number(
        f"regexp_replace({name}::VARCHAR, '^{padding}+|{padding}+$', '', 'g')", "DOUBLE"
    )
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def _string_index_sql(name: str) -> str:
    return f"""(
        SELECT {name}, row_number() OVER (ORDER BY count(*) DESC, {name} || '.0') - 1 AS place
        FROM credit_ratings WHERE {name} IS NOT NULL GROUP BY {name}
    )"""


PREVIEW = """
SELECT row_number() OVER (ORDER BY rating_id)::INTEGER AS row_no,
       rating_id, creditamount, creditability
FROM credit_ratings
QUALIFY row_no <= 20
"""

_TRIMMED = ", ".join(
    _finite_double_sql(name, r"\s") + f" AS {name}" for name in [*FEATURES, LABEL]
)

CAST_TO_DOUBLE = f"SELECT rating_id, {_TRIMMED} FROM credit_ratings"

TRAIN_TEST_SPLIT = """
SELECT rating_id,
       CASE WHEN ('0x' || substr(md5('5043:' || rating_id), 1, 8))::BIGINT / 4294967296 < 0.7
            THEN 'train' ELSE 'test' END AS subset
FROM credit_ratings
"""

ASSEMBLE_FEATURES = f"""
SELECT rating_id, unnest(range(20))::INTEGER AS slot, unnest(features) AS feature_value
FROM (SELECT rating_id, [{", ".join(map(_finite_double_sql, FEATURES))}] AS features FROM credit_ratings)
WHERE list_count(features) = 20
"""

INDEX_LABELS = f"""
SELECT rating_id, classes.place::DOUBLE AS label, purposes.place::DOUBLE AS purpose_label
FROM credit_ratings
LEFT JOIN {_string_index_sql("creditability")} classes USING (creditability)
LEFT JOIN {_string_index_sql("purpose")} purposes USING (purpose)
"""
