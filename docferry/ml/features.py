"""Feature preparation: numeric casts, train/test splits, vector assembly and label indexing."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    desc,
    expr,
    lit,
    md5,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, FloatType, StringType

from docferry.functions.columns import ColumnOrName, column, unique_column_name
from docferry.functions.encoding import to_typed_json
from docferry.functions.numbers import SPACES_PATTERN, finite_or_null, to_double
from docferry.plans.joins import salted_join
from docferry.plans.scratch import materialize
from docferry.plans.sizes import fits_broadcast
from docferry.plans.windows import row_number, sliced_window, whole_window

# Default random seed for splits and forests, and default train/test split weights.
SEED = 5043
SPLIT_WEIGHTS = (0.7, 0.3)

TRAIN = "train"
TEST = "test"

MAX_MODEL_CLASSES = 100_000


class LabelIndex(NamedTuple):
    """A mapping from classes in the `label` column to indexes in the `output` column."""

    table: DataFrame
    """Lookup table of `class` (as a string) to `index`. Save it to reuse the mapping on new data."""

    label: str
    output: str = "label"


def cast_to_double(
    rows: DataFrame, columns: Sequence[str], padding: str = SPACES_PATTERN
) -> DataFrame:
    """Cast the columns to double, keeping their names. Non-numeric values become null.

    `padding` is a regex for the characters allowed around a number; the default is spaces only.
    """
    column_types = {field.name.lower(): field.dataType for field in rows.schema}

    def cast_column(name: str) -> Column:
        match column_types.get(name.lower()):
            case StringType():
                return to_double(column(name), padding)
            case FloatType() | DoubleType():
                return finite_or_null(column(name).cast("double"))
        return column(name).cast("double")

    return rows.withColumns({name: cast_column(name) for name in columns})


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all the columns are non-null."""
    return expr(
        " AND ".join(f"`{name.replace('`', '``')}` IS NOT NULL" for name in columns)
    )


def filter_numeric_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the columns to double and keep only the rows where all of them are numeric."""
    return cast_to_double(rows, columns).filter(all_not_null(columns))


def content_key(rows: DataFrame) -> Column:
    """Hash each row into a surrogate key. Duplicate rows get the same key and the same subset."""
    return xxhash64(to_typed_json(rows.columns))


def hash_to_unit_interval(key: ColumnOrName, seed: int = SEED) -> Column:
    """Hash the seed and the row's key to a deterministic pseudorandom number in [0, 1).

    Uses MD5 so that any SQL engine can reproduce the values.
    """
    digest = md5(concat_ws(":", lit(str(seed)), column(key).cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint") / 2**32


def train_test_split(
    rows: DataFrame,
    key: str | None = None,
    weights: tuple[float, float] = SPLIT_WEIGHTS,
    seed: int = SEED,
) -> DataFrame:
    """Add a `subset` column of `train` or `test`, assigned by hash in roughly the given ratio.

    Unlike `randomSplit`, a row's subset does not depend on the file layout or on other rows, so a
    task retry cannot move a row between subsets.
    """
    if min(weights) < 0 or sum(weights) <= 0:
        raise ValueError(f"The weights must not be negative or both zero: {weights}")
    is_train = hash_to_unit_interval(key or content_key(rows), seed) < weights[0] / sum(
        weights
    )
    return rows.withColumn("subset", when(is_train, TRAIN).otherwise(TEST))


def assemble_features(
    rows: DataFrame,
    columns: Sequence[str],
    output_col: str = "features",
    handle_invalid: str = "skip",
) -> DataFrame:
    """Assemble numeric columns into a feature vector, in order and without scaling.

    `handle_invalid` controls nulls: drop the row (`skip`), use NaN (`keep`) or fail (`error`).
    """
    assembler = VectorAssembler(
        inputCols=columns, outputCol=output_col, handleInvalid=handle_invalid
    )
    return assembler.transform(rows)


def class_counts(rows: DataFrame, label: str) -> dict[str, int]:
    """Return the row count per class, in the same order as `fit_label_index`.

    Raises ValueError above `MAX_MODEL_CLASSES` classes, as every tree leaf stores a count per class.
    """
    counts = (
        _count_by_class(rows, label)
        .orderBy(desc("count"), "class")
        .take(MAX_MODEL_CLASSES + 1)
    )
    if len(counts) > MAX_MODEL_CLASSES:
        raise ValueError(
            f"{label} has over {MAX_MODEL_CLASSES} classes, which no model can hold"
        )
    return dict(counts)


def fit_label_index(
    rows: DataFrame, label: str, output_col: str = "label"
) -> LabelIndex:
    """Index non-null classes from 0.0 by descending frequency, breaking ties lexicographically.

    Ranking runs in Spark rather than on the driver, so the number of classes is not limited.
    """
    counts = materialize(
        _count_by_class(rows, label).withColumn("rarity", -col("count"))
    )
    apply_window = whole_window if fits_broadcast(counts) else sliced_window
    ranked_df = apply_window(counts, [], ["rarity", "class"], place=row_number())
    lookup_df = ranked_df.select(
        "class", (col("place") - 1).cast("double").alias("index")
    )
    return LabelIndex(lookup_df, label, output_col)


def index_labels(rows: DataFrame, label_index: LabelIndex) -> DataFrame:
    """Add each row's class index, which is null for null or unseen classes."""
    class_col = unique_column_name(rows, "class")
    index_col = unique_column_name(rows, "index")
    keyed_df = rows.withColumn(class_col, column(label_index.label).cast("string"))
    lookup_df = label_index.table.select("class", "index").toDF(class_col, index_col)
    salt_source = struct(*map(column, rows.columns)).cast("string")
    joined_df = salted_join(keyed_df, lookup_df, [class_col], "left", [salt_source])
    return joined_df.withColumn(label_index.output, col(index_col)).drop(
        class_col, index_col
    )


def _count_by_class(rows: DataFrame, label: str) -> DataFrame:
    label_str = column(label).cast("string")
    return rows.filter(label_str.isNotNull()).groupBy(label_str.alias("class")).count()
