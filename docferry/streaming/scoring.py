"""Score a stream of credit applications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from docferry.ml.credit import APPLICATION_KEY, train_credit_forest
from docferry.ml.features import cast_to_double
from docferry.ml.forest import predict
from docferry.ml.results import (
    PREDICTION_COLLECTION,
    save_model,
    load_model,
    prediction_uri,
)
from docferry.operators.encoding import rows_to_documents, typed_json_to_rows
from docferry.sources.database import DOCUMENTS, Database
from docferry.sources.tables import collection_scan
from docferry.streaming.increments import append_deduplicated

RESULT_SCHEMA = (
    f"{APPLICATION_KEY} bigint, submitted_at timestamp_ntz, status string, "
    "prediction double, probability double"
)


def score_stream(
    applications: DataFrame,
    ratings: DataFrame,
    target: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Write one result document per application, even if it arrives late or more than once.

    The first run trains on `ratings` and saves the model in the database. Every run uses the saved
    model, so scores are stable across restarts. An application with a missing or non-numeric
    feature gets the status `rejected`.
    """
    database = Database(applications.sparkSession, target)
    if "model" not in database.notes:
        save_model(database, train_credit_forest(ratings))
    model = load_model(database)

    scored_df = predict(model, cast_to_double(applications, model.features))
    status = (
        when(col("prediction").isNull(), "rejected").otherwise("scored").alias("status")
    )
    results = scored_df.select(
        APPLICATION_KEY, "submitted_at", status, "prediction", "probability"
    )
    docs = rows_to_documents(
        results, prediction_uri(APPLICATION_KEY), PREDICTION_COLLECTION, typed=True
    )
    return append_deduplicated(docs, "uri", target, DOCUMENTS, trigger_interval)


def read_scores(spark: SparkSession, target: str) -> DataFrame:
    """Read the stored result documents as rows with `RESULT_SCHEMA`."""
    docs = collection_scan(spark, target, PREDICTION_COLLECTION).select("content")
    return typed_json_to_rows(docs, RESULT_SCHEMA).drop("content")
