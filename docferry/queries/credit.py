"""Credit model queries: feature preparation, training, evaluation and scoring."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from docferry.functions.numbers import WHITESPACE_PATTERN
from docferry.jobs import credit
from docferry.ml import evaluation, features
from docferry.ml.credit import (
    FEATURES,
    LABEL,
    RATING_KEY,
    fit_credit_holdout,
    train_credit_forest,
    filter_valid_ratings,
)
from docferry.ml.features import TEST, TRAIN
from docferry.ml.forest import ForestSettings, feature_importance
from docferry.ml.results import PREDICTION_COLLECTION
from docferry.operators import collections
from docferry.operators.encoding import typed_json_to_rows
from docferry.plans.scratch import new_scratch_path
from docferry.sources.tables import collection_scan, read_table, table_path

RATINGS = "credit_ratings"


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw credit amount and label of the first 20 ratings."""
    columns = [RATING_KEY, "creditamount", LABEL]
    return collections.preview(
        read_table(spark, data_dir, RATINGS), columns, order_by=RATING_KEY
    )


def cast_to_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the feature and label columns to double; non-numeric values become null."""
    ratings = read_table(spark, data_dir, RATINGS)
    return features.cast_to_double(
        ratings, [*FEATURES, LABEL], padding=WHITESPACE_PATTERN
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each rating to the training or test set."""
    split = features.train_test_split(read_table(spark, data_dir, RATINGS), RATING_KEY)
    return split.select(RATING_KEY, "subset")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each complete rating's feature vector and explode it to one row per feature."""
    ratings = features.filter_numeric_rows(
        read_table(spark, data_dir, RATINGS), FEATURES
    )
    slots = posexplode(vector_to_array(col("features"))).alias("slot", "feature_value")
    return features.assemble_features(ratings, FEATURES).select(RATING_KEY, slots)


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each rating's label and purpose as indices ordered by descending frequency."""
    ratings = read_table(spark, data_dir, RATINGS)
    indexed = ratings
    for column, output in ((LABEL, "label"), ("purpose", "purpose_label")):
        indexed = features.index_labels(
            indexed, features.fit_label_index(ratings, column, output)
        )
    return indexed.select(RATING_KEY, "label", "purpose_label")


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the random forest on all valid ratings, save it and return a summary of its trees."""
    return credit.train_model(
        spark, table_path(data_dir, RATINGS), new_scratch_path(spark, "model")
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the random forest and return its feature importances."""
    return feature_importance(
        spark, train_credit_forest(read_table(spark, data_dir, RATINGS))
    )


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all valid ratings with a random forest fitted on the training set."""
    scored = fit_credit_holdout(read_table(spark, data_dir, RATINGS)).scored(
        TRAIN, TEST
    )
    score_columns = ["prediction", "prediction_index", "probability"]
    return scored.select(RATING_KEY, "subset", LABEL, *score_columns)


def credit_rating_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's precision and recall on the holdout set."""
    return credit.evaluate_classifier(spark, table_path(data_dir, RATINGS)).metrics


def approval_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision and recall at increasing approval probability thresholds."""
    ratings = read_table(spark, data_dir, RATINGS).filter(col(LABEL).isin(0, 1))
    return evaluation.threshold_curve(fit_credit_holdout(ratings))


def cross_validate_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 3-fold cross-validation over a grid of two tree depths and two tree counts."""
    ratings = filter_valid_ratings(read_table(spark, data_dir, RATINGS))
    param_grid = [
        ForestSettings(n_trees, depth) for depth in (3, 6) for n_trees in (20, 50)
    ]
    return evaluation.cross_validate(ratings, FEATURES, LABEL, RATING_KEY, param_grid)


def save_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new credit applications, save the predictions as documents and read them back."""
    target = new_scratch_path(spark, "predictions")
    credit.score_applications(
        spark,
        table_path(data_dir, RATINGS),
        table_path(data_dir, "credit_applications"),
        target,
    )
    saved_docs = collection_scan(spark, target, PREDICTION_COLLECTION).select(
        "uri", "content"
    )
    schema = "application_id bigint, prediction double, probability double"
    return typed_json_to_rows(saved_docs, schema)


def classifier_from_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on and score the store's credit documents, then save and read back the predictions."""
    target = new_scratch_path(spark, "predictions")
    credit.classify_documents(spark, data_dir, target)
    saved_docs = collection_scan(spark, target, PREDICTION_COLLECTION).select("content")
    schema = f"uri string, subset string, {LABEL} double, prediction double, probability double"
    return typed_json_to_rows(saved_docs, schema).drop("content")
