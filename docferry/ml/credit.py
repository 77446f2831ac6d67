"""Column definitions and training functions for the credit rating model."""

from pyspark.sql import DataFrame

from docferry.ml.evaluation import Holdout, fit_with_holdout
from docferry.ml.features import content_key, filter_numeric_rows
from docferry.ml.forest import Forest, train_forest
from docferry.plans.scratch import materialize, scratch_scope

# Feature columns in feature vector order, and the label column (1 = good, 0 = bad).
FEATURES = (
    "accountbalance",
    "creditdurationmonths",
    "credithistory",
    "purpose",
    "creditamount",
    "valuesavingsstocks",
    "lengthofcurrentemployment",
    "installment",
    "sexmaritalstatus",
    "guarantors",
    "durationatcurrentaddress",
    "mostvaluableavailableasset",
    "age",
    "concurrentcredits",
    "housing",
    "numberofcreditsatthisbank",
    "occupation",
    "noofdependents",
    "telephone",
    "foreignworker",
)
LABEL = "creditability"

RATING_KEY = "rating_id"
APPLICATION_KEY = "application_id"

_TEXT_FEATURES = {"creditdurationmonths", "creditamount", "age"}
APPLICATION_SCHEMA = (
    f"{APPLICATION_KEY} bigint, submitted_at timestamp_ntz, "
    + ", ".join(
        f"{name} {'string' if name in _TEXT_FEATURES else 'int'}" for name in FEATURES
    )
)


def with_rating_id(ratings: DataFrame) -> DataFrame:
    """Add a `rating_id` derived from each row's values, unless the column already exists."""
    has_key = RATING_KEY in map(str.lower, ratings.columns)
    return ratings if has_key else ratings.withColumn(RATING_KEY, content_key(ratings))


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the ratings whose features and label are all numeric."""
    return filter_numeric_rows(with_rating_id(ratings), [*FEATURES, LABEL])


def materialize_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Materialize the valid ratings so that class counting and fitting do not repeat the casts."""
    return materialize(
        filter_valid_ratings(ratings).select(RATING_KEY, *FEATURES, LABEL)
    )


@scratch_scope()
def train_credit_forest(ratings: DataFrame) -> Forest:
    """Train the credit random forest on all valid ratings."""
    return train_forest(materialize_valid_ratings(ratings), FEATURES, LABEL, RATING_KEY)


def fit_credit_holdout(ratings: DataFrame) -> Holdout:
    """Fit the credit random forest on 70% of the valid ratings and return it with all ratings."""
    return fit_with_holdout(with_rating_id(ratings), FEATURES, LABEL, RATING_KEY)
