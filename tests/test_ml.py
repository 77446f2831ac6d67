import json
from collections import Counter

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql.functions import col, desc, lpad, when

from docferry.functions.numbers import WHITESPACE_PATTERN
from docferry.jobs import credit
from docferry.ml.credit import FEATURES, LABEL
from docferry.ml.evaluation import fit_with_holdout, precision_recall
from docferry.ml.features import (
    LabelIndex,
    cast_to_double,
    fit_label_index,
    index_labels,
    train_test_split,
    filter_numeric_rows,
)
from docferry.ml.forest import Forest, summarize_trees, predict, train_forest
from docferry.queries import credit as queries
from docferry.queries.credit_sql import CAST_TO_DOUBLE
from docferry.sources.sinks import read_rejects
from docferry.sources.tables import DOCUMENT_SCHEMA, collection_scan, read_table
from tests.support import collect_as_map, create_df, read_rows, sql, collect_sorted


@pytest.fixture(scope="module")
def n_usable(sample_dir) -> int:
    return sum(None not in row for row in sql(sample_dir, CAST_TO_DOUBLE)[1])


@pytest.fixture(scope="module")
def simple_rows(spark):
    n = col("id")
    return (
        spark.range(3_000)
        .select(
            n, (n % 10).cast("double").alias("x"), (n % 7).cast("double").alias("z")
        )
        .withColumn(
            "y", when((col("x") < 3) & (col("id") % 11 > 0), 5.0).otherwise(9.0)
        )
    )


@pytest.fixture(scope="module")
def simple_forest(simple_rows):
    return train_forest(simple_rows, ["x", "z"], "y", "id")


def accuracy_gain_over_baseline(rows) -> float:
    accuracy = sum(row.prediction == row.creditability for row in rows) / len(rows)
    return accuracy - max(Counter(row.creditability for row in rows).values()) / len(
        rows
    )


def test_cast_to_double_returns_null_for_invalid_strings(spark):
    expected = {
        "1.5": 1.5,
        "\t1.2E3 ": 1200.0,
        "x": None,
        "": None,
        "1e999": None,
        "1f": None,
    }
    df = create_df(
        spark, [(text, text) for text in expected], "text string, VALUE string"
    )
    assert (
        collect_as_map(
            cast_to_double(df, ["value"], WHITESPACE_PATTERN), "text", "value"
        )
        == expected
    )
    assert collect_as_map(
        cast_to_double(df, ["value"]), "text", "value"
    ) == expected | {"\t1.2E3 ": None}


def test_indexes_high_cardinality_labels(spark):
    df = spark.range(20_000).select(lpad(col("id").cast("string"), 5, "0").alias("y"))
    indexed_df = index_labels(df, fit_label_index(df, "y"))
    assert collect_as_map(indexed_df, "y", "label") == {
        f"{n:05}": n for n in range(20_000)
    }


def test_high_cardinality_labels_are_ranked_and_joined_without_collect(
    spark, cluster_like, target, monkeypatch
):
    monkeypatch.setattr("docferry.ml.features.MAX_MODEL_CLASSES", 10)
    df = spark.range(6_000).selectExpr("id", "if(id % 3 = 0, 9999, 1000 + id) AS y")
    fit_label_index(df, "y").table.write.parquet(target)
    indexed_df = index_labels(df, LabelIndex(spark.read.parquet(target), "y"))
    assert collect_as_map(indexed_df, "id", "label") == {
        n: n % 3 and n - n // 3 for n in range(6_000)
    }
    with pytest.raises(ValueError, match="over 10 classes"):
        train_forest(df, ["id"], "y", "id")


def test_split_depends_only_on_seed_and_key(spark):
    def get_subsets(df, **options):
        return collect_as_map(train_test_split(df, "id", **options), "id", "subset")

    split = get_subsets(spark.range(4_000))
    assert Counter(split.values())["train"] == pytest.approx(
        2_800, abs=2.5 * 4_000**0.5
    )
    assert get_subsets(spark.range(100, 500).repartition(3)).items() <= split.items()
    assert get_subsets(spark.range(4_000), seed=1) != split


def test_split_without_key_assigns_duplicates_to_same_subset(spark):
    df = spark.range(2_000).select((col("id") % 500).alias("x"))
    split = collect_sorted(train_test_split(df).distinct())
    assert len(split) == 500 and {subset for _, subset in split} == {"train", "test"}


def test_evaluate_classifier_accepts_missing_id_and_uppercase_columns(
    spark, sample_dir, n_usable, target
):
    ratings_df = read_table(spark, sample_dir, "credit_ratings").drop("rating_id")
    ratings_df.toDF(*map(str.upper, ratings_df.columns)).write.parquet(target)
    sample_df, metrics_df = credit.evaluate_classifier(spark, target)
    metrics = metrics_df.first()
    assert sample_df.count() == 20 and metrics.n_train + metrics.n_test == n_usable
    assert metrics.micro_precision >= metrics.majority_share + 0.1


def test_label_index_breaks_ties_lexicographically_and_applies_to_new_data(spark):
    train_df = create_df(spark, [(1.0,), (1.0,), (2.0,), (10.0,), (None,)], "y double")
    index = fit_label_index(train_df, "y")
    new_df = create_df(spark, [(2.0,), (10.0,), (1.0,), (7.0,), (None,)], "y double")
    labels = collect_as_map(index_labels(new_df, index), "y", "label")
    assert labels == {1: 0, 10: 1, 2: 2, 7: None, None: None}


def test_all_null_label_column(spark):
    df = create_df(spark, [(None,)], "y int")
    assert collect_sorted(index_labels(df, fit_label_index(df, "y"))) == [(None, None)]
    with pytest.raises(ValueError, match="no usable rows"):
        train_forest(df, ["y"], "y", "y")


def test_predict_uses_training_label_index_when_majority_class_differs(
    simple_rows, simple_forest
):
    scored_df = predict(simple_forest, simple_rows.filter("x < 3"))
    assert set(collect_sorted(scored_df, "y", "label_index")) == {
        (9.0, 0.0),
        (5.0, 1.0),
    }
    assert set(collect_sorted(scored_df, "prediction", "prediction_index")) == {
        (5.0, 1.0)
    }


def test_forest_is_independent_of_partitioning_and_row_order(
    simple_rows, simple_forest
):
    shuffled_df = simple_rows.repartition(7).sortWithinPartitions(desc("z"))
    retrained = train_forest(shuffled_df, ["x", "z"], "y", "id")
    scores = [
        collect_sorted(predict(f, simple_rows), "id", "probability")
        for f in (simple_forest, retrained)
    ]
    assert scores[0] == scores[1]


def test_reloaded_forest_matches_original_and_predicts_null_for_incomplete_rows(
    spark, simple_forest, target
):
    simple_forest.save(target)
    df = create_df(spark, [(0.0, 1.0), (8.0, 1.0), (None, 1.0)], "x double, z double")
    scores = collect_sorted(
        predict(Forest.load(target), df), "x", "prediction", "probability"
    )
    assert scores == collect_sorted(
        predict(simple_forest, df), "x", "prediction", "probability"
    )
    assert [row[:2] for row in scores] == [(0.0, 5.0), (8.0, 9.0), (None, None)]


def test_target_column_can_be_named_label(simple_rows):
    df = simple_rows.withColumnRenamed("y", "label")
    holdout = fit_with_holdout(df, ["x", "z"], "label", "id")
    scores = collect_as_map(
        precision_recall(holdout.scored("test")), "scope", "precision_score"
    )
    assert scores["micro"] == holdout.metrics().first().micro_precision > 0.9


def test_single_class_produces_single_leaf_trees(spark, simple_rows):
    forest = train_forest(simple_rows.filter("x = 9"), ["x", "z"], "y", "id")
    assert {row[1:] for row in summarize_trees(spark, forest).collect()} == {
        (0, 1, 1, None, None)
    }


def test_precision_recall_matches_spark_evaluator(spark):
    pairs = (
        [(0.0, 0.0)] * 5
        + [(0.0, 1.0)]
        + [(1.0, 0.0)] * 2
        + [(1.0, 1.0)] * 2
        + [(2.0, 3.0)]
    )
    df = create_df(spark, pairs, "label double, prediction double")
    actual = {
        scope: metrics for scope, *metrics in collect_sorted(precision_recall(df))
    }
    accuracy, precision, recall = (
        MulticlassClassificationEvaluator(metricName=name).evaluate(df)
        for name in ("accuracy", "weightedPrecision", "weightedRecall")
    )
    assert actual == {
        "class 0.0": pytest.approx([6, 5 / 7, 5 / 6]),
        "class 1.0": pytest.approx([4, 2 / 3, 2 / 4]),
        "class 2.0": [1, 0, 0],
        "class 3.0": [0, 0, 0],
        "micro": pytest.approx([11, accuracy, accuracy]),
        "weighted": pytest.approx([11, precision, recall]),
    }
    assert collect_sorted(precision_recall(df.limit(0))) == [
        ("micro", 0, 0, 0),
        ("weighted", 0, 0, 0),
    ]


def test_classifier_beats_majority_baseline_on_holdout(spark, sample_dir, n_usable):
    scored_rows = queries.predict(spark, sample_dir).collect()
    test_rows = [row for row in scored_rows if row.subset == "test"]
    assert len(scored_rows) == n_usable and 0.25 < len(test_rows) / n_usable < 0.35
    assert accuracy_gain_over_baseline(test_rows) >= 0.1
    assert {(row.prediction, row.prediction_index) for row in scored_rows} == {
        (1, 0),
        (0, 1),
    }
    assert all(0.5 <= row.probability <= 1 for row in scored_rows)

    n_rows = len(read_rows(sample_dir, "credit_ratings"))
    n_test = len(test_rows)
    n_correct = sum(row.prediction == row.creditability for row in test_rows)
    n_positive = sum(row.creditability == 1 for row in test_rows)
    counts = (n_rows, n_rows - n_usable, n_usable - n_test, n_test, n_correct)
    ratios = (n_positive / n_test, n_correct / n_test, n_correct / n_test)
    assert queries.credit_rating_classifier(spark, sample_dir).collect() == [
        (*counts, *ratios)
    ]

    scores_and_labels = [
        (row.probability if row.prediction else 1 - row.probability, row.creditability)
        for row in test_rows
    ]
    curve = sorted(queries.approval_threshold_curve(spark, sample_dir).collect())
    for threshold_pct, point in zip(range(0, 100, 10), curve, strict=True):
        approved = [
            label for score, label in scores_and_labels if score >= threshold_pct / 100
        ]
        precision = sum(approved) / len(approved) if approved else None
        assert point == (
            *(
                threshold_pct,
                n_usable,
                n_test,
                n_positive,
                len(approved),
                sum(approved),
            ),
            *(precision, sum(approved) / n_positive),
        )


def test_tree_summaries_and_feature_importances(spark, sample_dir, n_usable):
    trees = queries.train_forest(spark, sample_dir).collect()
    assert [tree.tree_no for tree in trees] == list(range(1, 21))
    for tree in trees:
        assert tree.n_train == n_usable and 1 <= tree.tree_depth <= 3
        assert (
            tree.n_nodes == 2 * tree.n_leaves - 1
            and tree.n_leaves <= 2**tree.tree_depth
        )
    assert 3 <= len({tree.root_feature for tree in trees} & set(FEATURES))

    ranked = queries.forest_feature_importance(spark, sample_dir).collect()
    importances = {row.feature: row.importance for row in ranked}
    assert all(FEATURES[row.slot] == row.feature for row in ranked)
    assert [row.rank_no for row in ranked] == list(range(1, 21))
    assert list(importances.values()) == sorted(importances.values(), reverse=True)
    assert (
        sum(importances.values()) == pytest.approx(1)
        and ranked[0].feature == "accountbalance"
    )
    assert importances["telephone"] < 0.02


def test_cross_validation_scores_every_row_once(spark, sample_dir, n_usable):
    results = queries.cross_validate_forest(spark, sample_dir).collect()
    assert [row[:3] for row in results] == [
        (d, n, n_usable) for d in (3, 6) for n in (20, 50)
    ]
    assert all(row.majority_share + 0.1 <= row.accuracy < 0.95 for row in results)
    assert [row.n_correct for row in results if row.is_best] == [
        max(r.n_correct for r in results)
    ]


def test_predictions_are_stored_once_per_application(spark, awkward_dir, target):
    sources = [
        f"{awkward_dir}/credit_{name}.parquet" for name in ("ratings", "applications")
    ]
    applications_df = read_table(spark, awkward_dir, "credit_applications").distinct()
    valid = collect_as_map(
        filter_numeric_rows(applications_df, FEATURES),
        "application_id",
        "accountbalance",
    )
    for _ in range(2):
        counts = credit.score_applications(spark, *sources, target)
        assert counts == (len(valid), applications_df.count() - len(valid))
    stored = collect_as_map(
        collection_scan(spark, target, "prediction"), "uri", "content"
    )
    assert set(stored) == {f"/predictions/{key}.json" for key in valid}
    assert {tuple(json.loads(body)) for body in stored.values()} == {
        ("application_id", "prediction", "probability")
    }


def test_stored_predictions_correlate_with_account_balance(spark, sample_dir):
    applications = read_rows(sample_dir, "credit_applications")
    balance_by_id = {
        row["application_id"]: row["accountbalance"] for row in applications
    }
    stored = queries.save_predictions(spark, sample_dir).collect()
    high = [row.prediction for row in stored if balance_by_id[row.application_id] == 4]
    low = [row.prediction for row in stored if balance_by_id[row.application_id] == 1]
    assert sum(high) / len(high) > 0.8 and sum(low) / len(low) < 0.5


def test_classify_documents(spark, sample_dir, target):
    scored_rows = queries.classifier_from_documents(spark, sample_dir).collect()
    test_rows = [row for row in scored_rows if row.subset == "test"]
    assert (
        0.2 < len(test_rows) / len(scored_rows) < 0.4
        and accuracy_gain_over_baseline(test_rows) >= 0.05
    )

    store = read_rows(sample_dir, "doc_store")
    cases = {
        row["uri"]: row["content"]
        for row in store
        if "credit_case" in row["collections"]
    }
    assert all(
        float(json.loads(cases[row.uri])[LABEL]) == row.creditability
        for row in scored_rows
    )
    counts = credit.classify_documents(spark, sample_dir, target)
    assert counts == (len(scored_rows), len(cases) - len(scored_rows))
    rejected = collect_as_map(
        read_rejects(spark, target, DOCUMENT_SCHEMA), "uri", "content"
    )
    assert rejected == {
        uri: cases[uri] for uri in cases.keys() - {row.uri for row in scored_rows}
    }
