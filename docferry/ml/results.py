"""Persistence of models and predictions in a document database."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, struct

from docferry.functions.columns import column
from docferry.ml.features import all_not_null, cast_to_double
from docferry.ml.forest import Forest, predict
from docferry.operators.encoding import rows_to_documents
from docferry.operators.loading import build_reject_records
from docferry.sources.database import Database
from docferry.sources.sinks import LoadCounts, Sink

PREDICTION_COLLECTION = "prediction"
"""The collection that stores a model's predictions."""

NOT_A_NUMBER = "not_a_number"


def save_model(database: Database, forest: Forest) -> None:
    """Save a forest and commit it as the database's model."""
    model_dir = f"models/{uuid.uuid4().hex}"
    forest.save(f"{database.root.path}/{model_dir}")
    database.commit({"model": model_dir})


def load_model(database: Database) -> Forest | None:
    """Load the database's model, or return None if it has none."""
    model_dir = database.notes.get("model")
    return Forest.load(f"{database.root.path}/{model_dir}") if model_dir else None


def prediction_uri(key: str) -> Column:
    return concat(lit("/predictions/"), column(key).cast("string"), lit(".json"))


def save_predictions(
    forest: Forest,
    df: DataFrame,
    path: str,
    key: str,
    load_name: str = PREDICTION_COLLECTION,
) -> LoadCounts:
    """Upsert one prediction document per key. Rows that share a key must be exact duplicates.

    Rows with null or non-numeric features are quarantined with their original values, replacing
    any rows quarantined by an earlier load with the same `load_name`.
    """
    raw_row = struct(*map(column, df.columns)).alias("_received")
    numeric_df = cast_to_double(df.select("*", raw_row), forest.features)
    is_valid = all_not_null(forest.features)
    # Deduplicate after scoring, so that only three columns are shuffled instead of every feature.
    scored_df = predict(forest, numeric_df.filter(is_valid))
    predictions = scored_df.select(column(key), "prediction", "probability").distinct()
    docs = rows_to_documents(
        predictions, prediction_uri(key), PREDICTION_COLLECTION, typed=True
    )
    rejects = build_reject_records(
        numeric_df.filter(~is_valid).select("_received.*"), lit(NOT_A_NUMBER)
    )
    return Sink(path, mode="upsert", quarantine=True, load=load_name).write(
        docs, rejects.distinct()
    )
