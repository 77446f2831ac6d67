"""Classifier evaluation with holdout sets and cross-validation."""

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    floor,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from docferry.functions.columns import column
from docferry.ml.features import (
    SEED,
    TEST,
    TRAIN,
    all_not_null,
    cast_to_double,
    class_counts,
    hash_to_unit_interval,
    train_test_split,
)
from docferry.ml.forest import (
    LABEL_INDEX,
    Forest,
    ForestSettings,
    TrainingSet,
    predict,
    train_forest,
)
from docferry.plans.literals import create_literal_df
from docferry.plans.scratch import materialize, scratch_scope

REJECTED = "rejected"


class Holdout(NamedTuple):
    """A fitted forest and its numeric input rows, with `subset` set to train, test or rejected."""

    forest: Forest
    rows: DataFrame

    def scored(self, *subsets: str) -> DataFrame:
        return predict(self.forest, self.rows.filter(col("subset").isin(*subsets)))

    def metrics(self) -> DataFrame:
        """Return a single row of subset counts and micro-averaged test metrics.

        `majority_share` is the baseline accuracy of always predicting the majority training class.
        """
        subset = col("subset")
        test_df = self.scored(TEST).select("subset", LABEL_INDEX, "prediction_index")
        non_test_df = self.rows.filter(subset != TEST).select("subset")
        n_test = count_if(subset == TEST)
        n_correct = count_if(col(LABEL_INDEX) == col("prediction_index"))
        return test_df.unionByName(non_test_df, allowMissingColumns=True).agg(
            F.count("*").alias("n_rows"),
            count_if(subset == REJECTED).alias("n_rejected"),
            count_if(subset == TRAIN).alias("n_train"),
            n_test.alias("n_test"),
            n_correct.alias("n_correct"),
            try_divide(count_if(col(LABEL_INDEX) == 0), n_test).alias("majority_share"),
            try_divide(n_correct, n_test).alias("micro_precision"),
            try_divide(n_correct, n_test).alias("micro_recall"),
        )


def fit_with_holdout(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    key: str,
    settings: ForestSettings = ForestSettings(),
) -> Holdout:
    """Cast to double, reject invalid rows, split the rest and fit a forest on the training set.

    The source is read once. Training and all reports then use the same materialized data.
    """
    columns = [*features, label]
    numeric_df = cast_to_double(rows.select(*map(column, [key, *columns])), columns)
    subset = when(all_not_null(columns), col("subset")).otherwise(REJECTED)
    split_df = train_test_split(numeric_df, key, seed=settings.seed)
    dataset = materialize(split_df.withColumn("subset", subset))
    forest = train_forest(
        dataset.filter(col("subset") == TRAIN), features, label, key, settings
    )
    return Holdout(forest, dataset)


def precision_recall(
    predictions: DataFrame, label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """Compute per-class precision and recall, plus their `micro` and `weighted` averages.

    Rows with a null label or prediction are excluded, and a zero denominator yields 0. The input is
    scanned once to build a confusion matrix, from which all metrics are derived.
    """
    actual = col("actual")
    predicted = col("guessed")
    count = col("count")
    confusion_matrix = (
        predictions.groupBy(
            column(label).alias("actual"), column(prediction).alias("guessed")
        )
        .count()
        .filter(actual.isNotNull() & predicted.isNotNull())
    )
    class_value = col("value")
    class_stats = (
        confusion_matrix.withColumn(
            "value", explode(array_distinct(array(actual, predicted)))
        )
        .groupBy("value")
        .agg(
            _sum_or_zero(when(actual == class_value, count)).alias("n_rows"),
            _sum_or_zero(when(predicted == class_value, count)).alias("n_guessed"),
            _sum_or_zero(when(actual == predicted, count)).alias("n_correct"),
        )
    )

    n_rows = col("n_rows")
    n_correct = col("n_correct")
    precision = _ratio_or_zero(n_correct, col("n_guessed"))
    per_class = class_stats.select(
        concat(lit("class "), class_value.cast("string")).alias("scope"),
        n_rows,
        precision.alias("precision_score"),
        _ratio_or_zero(n_correct, n_rows).alias("recall_score"),
    )
    totals = class_stats.agg(
        _sum_or_zero(n_rows).alias("n_rows"),
        _ratio_or_zero(_sum_or_zero(n_correct), _sum_or_zero(n_rows)).alias("micro"),
        _ratio_or_zero(_sum_or_zero(precision * n_rows), _sum_or_zero(n_rows)).alias(
            "weighted"
        ),
    )
    # Recall weighted by class size equals accuracy, so both averages reuse the micro value.
    averages = totals.unpivot(
        ["n_rows", col("micro").alias("recall")],
        ["micro", "weighted"],
        "scope",
        "precision",
    )
    return per_class.union(averages.select("scope", "n_rows", "precision", "recall"))


def threshold_curve(
    holdout: Holdout,
    positive_label: float = 1.0,
    threshold_pcts: Iterable[int] = range(0, 100, 10),
) -> DataFrame:
    """Compute test precision and recall at each probability threshold, given in percent.

    A row is approved if its probability of `positive_label` is at least the threshold. All
    thresholds are evaluated in one pass. A zero denominator yields null.
    """
    forest, subset = holdout.forest, col("subset")
    test_df = holdout.scored(TEST).select(
        subset,
        (column(forest.label_index.getInputCol()) == positive_label).alias("is_good"),
        forest.probability_of(positive_label).alias("chance"),
    )
    train_df = holdout.rows.filter(subset == TRAIN).select(subset)
    is_positive = col("is_good")
    curve_points = [
        struct(
            lit(pct).alias("threshold_pct"),
            count_if(is_approved := col("chance") >= pct / 100).alias("n_approved"),
            count_if(is_approved & is_positive).alias("n_approved_good"),
        )
        for pct in threshold_pcts
    ]
    counts = test_df.unionByName(train_df, allowMissingColumns=True).agg(
        F.count("*").alias("n_usable"),
        count_if(subset == TEST).alias("n_test"),
        count_if(is_positive).alias("n_good"),
        inline(array(*curve_points)),
    )
    return counts.select(
        "threshold_pct",
        "n_usable",
        "n_test",
        "n_good",
        "n_approved",
        "n_approved_good",
        try_divide("n_approved_good", "n_approved").alias("precision_score"),
        try_divide("n_approved_good", "n_good").alias("recall_score"),
    )


@scratch_scope()
def cross_validate(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    key: str,
    candidates: Sequence[ForestSettings],
    n_folds: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Run k-fold cross-validation for each candidate and return its out-of-fold accuracy.

    The best candidate has the most correct predictions, with ties broken by lower depth, then fewer
    trees. Each fit is a series of short jobs, so all fits run concurrently to keep the cluster busy.
    """
    columns = map(column, dict.fromkeys([key, *features, label]))
    folds_df = materialize(
        rows.select(
            *columns, floor(hash_to_unit_interval(key, seed) * n_folds).alias("fold")
        )
    )
    wrap_target = inheritable_thread_target(rows.sparkSession)

    def count_correct(
        train_set: TrainingSet, val_df: DataFrame, settings: ForestSettings
    ) -> int:
        predictions = predict(train_set.fit(settings), val_df)
        return predictions.filter(col("prediction") == column(label)).count()

    def validate_fold(fold: int) -> list[int]:
        is_validation = col("fold") == fold
        with (
            TrainingSet(
                folds_df.filter(~is_validation), features, label, key
            ) as train_set,
            ThreadPoolExecutor(len(candidates)) as pool,
        ):
            evaluate = partial(count_correct, train_set, folds_df.filter(is_validation))
            return list(pool.map(wrap_target(evaluate), candidates))

    with ThreadPoolExecutor(n_folds) as pool:
        fold_scores = list(pool.map(wrap_target(validate_fold), range(n_folds)))

    class_sizes = class_counts(folds_df, label).values()
    n_rows = sum(class_sizes)
    majority_share = max(class_sizes) / sum(class_sizes)
    results = [
        (s.max_depth, s.n_trees, sum(n)) for s, n in zip(candidates, zip(*fold_scores))
    ]
    best = min(results, key=lambda result: (-result[2], result[0], result[1]))
    return create_literal_df(
        rows.sparkSession,
        [
            (*r[:2], n_rows, r[2], r[2] / n_rows, majority_share, r is best)
            for r in results
        ],
        "max_depth int, n_trees int, n_rows bigint, n_correct bigint, accuracy double, "
        "majority_share double, is_best boolean",
    )


def _sum_or_zero(value: Column) -> Column:
    return coalesce(F.sum(value), lit(0))


def _ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))
