"""Jobs that train the credit model, evaluate it and store its results as documents."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from docferry.ml.credit import (
    APPLICATION_KEY,
    FEATURES,
    LABEL,
    RATING_KEY,
    fit_credit_holdout,
    materialize_valid_ratings,
    train_credit_forest,
)
from docferry.ml.evaluation import REJECTED, fit_with_holdout
from docferry.ml.features import TEST, TRAIN
from docferry.ml.forest import LABEL_INDEX, TrainingSet, summarize_trees
from docferry.ml.results import (
    NOT_A_NUMBER,
    PREDICTION_COLLECTION,
    save_model,
    save_predictions,
)
from docferry.operators.collections import fetch_by_uri, preview
from docferry.operators.encoding import rows_to_documents
from docferry.operators.extraction import documents_to_rows
from docferry.operators.loading import DOCUMENT_COLUMNS, build_reject_records
from docferry.plans.scratch import scratch_scope
from docferry.sources.database import Database
from docferry.sources.jdbc import JdbcConnection, read_source
from docferry.sources.sinks import LoadCounts, Sink
from docferry.sources.tables import collection_scan


class Evaluation(NamedTuple):
    sample: DataFrame
    metrics: DataFrame


def evaluate_classifier(
    spark: SparkSession, source: str, jdbc: JdbcConnection | None = None
) -> Evaluation:
    """Train the credit model on 70% of the ratings; return 20 test rows and the holdout metrics.

    In the sample, `label` and `prediction` are class indexes, where 0 is the most frequent class.
    """
    holdout = fit_credit_holdout(read_source(spark, source, jdbc))
    index_columns = {"label": col(LABEL_INDEX), "prediction": col("prediction_index")}
    predictions = holdout.scored(TEST).withColumns(index_columns)
    sample = preview(
        predictions, ["creditamount", "label", "prediction"], order_by=RATING_KEY
    )
    return Evaluation(sample, holdout.metrics())


@scratch_scope()
def train_model(
    spark: SparkSession, source: str, target: str, jdbc: JdbcConnection | None = None
) -> DataFrame:
    """Train the credit random forest on all valid ratings, save it and summarize its trees."""
    ratings = materialize_valid_ratings(read_source(spark, source, jdbc))
    with TrainingSet(ratings, FEATURES, LABEL, RATING_KEY) as training_set:
        forest = training_set.fit()
    save_model(Database(spark, target), forest)
    tree_summary = summarize_trees(spark, forest)
    n_train = lit(training_set.n_rows).cast("bigint").alias("n_train")
    return tree_summary.select("tree_no", n_train, *tree_summary.columns[1:])


@scratch_scope()
def score_applications(
    spark: SparkSession,
    ratings: str,
    applications: str,
    target: str,
    jdbc: JdbcConnection | None = None,
) -> LoadCounts:
    """Train the credit model, score new applications and store a prediction document for each."""
    forest = train_credit_forest(read_source(spark, ratings, jdbc))
    applications_df = read_source(spark, applications, jdbc)
    return save_predictions(
        forest, applications_df, target, APPLICATION_KEY, f"scores of {applications}"
    )


@scratch_scope()
def classify_documents(
    spark: SparkSession, database: str, target: str, collection: str = "credit_case"
) -> LoadCounts:
    """Train the credit model on a collection, score it and store a prediction document per case.

    A prediction's URI is the case's URI prefixed with `/predictions`. Cases with a non-numeric
    feature or label are quarantined. The bodies are parsed once and reused across all passes.
    """
    cases = collection_scan(spark, database, collection).select(*DOCUMENT_COLUMNS)
    features_df = documents_to_rows(cases, dict.fromkeys([*FEATURES, LABEL], "double"))
    holdout = fit_with_holdout(features_df, FEATURES, LABEL, "uri")

    scored = holdout.scored(TRAIN, TEST).select(
        "uri", "subset", LABEL, "prediction", "probability"
    )
    uri = concat(lit("/predictions"), col("uri"))
    invalid_cases = fetch_by_uri(cases, holdout.rows.filter(col("subset") == REJECTED))
    load_name = f"scores of {collection} in {database}"
    return Sink(target, mode="upsert", quarantine=True, load=load_name).write(
        rows_to_documents(scored, uri, PREDICTION_COLLECTION, typed=True),
        build_reject_records(invalid_cases, lit(NOT_A_NUMBER)),
    )
