"""Random forest training, persistence and scoring."""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_position, col, get, lit, when

from docferry.functions.columns import column
from docferry.ml.features import SEED, all_not_null, class_counts
from docferry.plans.literals import create_literal_df
from docferry.plans.once import with_column_no_inline

LABEL_INDEX = "label_index"
MAX_ROWS_PER_TASK = 2_000_000

_VECTOR_COLUMN = "_vector"
_ROOT_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. The defaults match the credit model."""

    n_trees: int = 20
    max_depth: int = 3
    impurity: str = "gini"
    feature_subset: str = "sqrt"
    seed: int = SEED


class Forest:
    """A fitted random forest with its feature order and label index."""

    def __init__(self, pipeline: PipelineModel):
        self.pipeline = pipeline
        self.assembler, self.label_index, self.model = pipeline.stages
        self.features: list[str] = self.assembler.getInputCols()
        self.classes = [float(label) for label in self.label_index.labelsArray[0]]

    @classmethod
    def load(cls, path: str) -> "Forest":
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the forest as a standard Spark ML pipeline. The path must not already exist."""
        self.pipeline.save(path)

    def probability_of(self, class_value: float) -> Column:
        """Return a class's probability from the output of `predict`, or 0 for an unseen class."""
        if class_value not in self.classes:
            return lit(0.0)
        return col("probabilities")[self.classes.index(class_value)]


class TrainingSet:
    """Null-free training data, prepared once and cached across fits. Use as a context manager.

    Spark's bootstrap sampling depends on row position, so rows are hash-partitioned by `key` and
    sorted within partitions, with a partition count that depends only on the row count. This makes
    training deterministic across clusters, file layouts and task retries.
    """

    def __init__(self, rows: DataFrame, features: Sequence[str], label: str, key: str):
        counts = class_counts(rows, label)
        if not counts:
            raise ValueError("There are no usable rows to train on")
        self.n_rows = sum(counts.values())
        self._assembler = VectorAssembler(
            inputCols=list(features), outputCol=_VECTOR_COLUMN, handleInvalid="keep"
        )
        self._label_index = StringIndexerModel.from_labels(
            list(counts), label, LABEL_INDEX, handleInvalid="keep"
        )
        partitioned_df = (
            rows.select(*map(column, dict.fromkeys([key, *features, label])))
            .repartition(_choose_num_tasks(self.n_rows), column(key))
            .sortWithinPartitions(*map(column, [key, *features, label]))
        )
        assembled_df = self._assembler.transform(partitioned_df)
        self._rows = self._label_index.transform(assembled_df).select(
            _VECTOR_COLUMN, LABEL_INDEX
        )

    def __enter__(self) -> "TrainingSet":
        self._rows.persist()
        return self

    def __exit__(self, *_) -> None:
        self._rows.unpersist()

    def fit(self, settings: ForestSettings = ForestSettings()) -> Forest:
        classifier = RandomForestClassifier(
            featuresCol=_VECTOR_COLUMN,
            labelCol=LABEL_INDEX,
            probabilityCol="probabilities",
            numTrees=settings.n_trees,
            maxDepth=settings.max_depth,
            impurity=settings.impurity,
            featureSubsetStrategy=settings.feature_subset,
            seed=settings.seed,
        )
        # Each output column costs a UDF call per row, so emit only probabilities and derive the rest.
        model = classifier.fit(self._rows).setRawPredictionCol("").setPredictionCol("")
        return Forest(PipelineModel([self._assembler, self._label_index, model]))


def train_forest(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    key: str,
    settings: ForestSettings = ForestSettings(),
) -> Forest:
    """Fit a forest on numeric features and labels. Categorical codes are treated as continuous."""
    with TrainingSet(rows, features, label, key) as train_set:
        return train_set.fit(settings)


def predict(forest: Forest, rows: DataFrame) -> DataFrame:
    """Add the most probable class as `prediction`, with its `prediction_index` and `probability`.

    `probabilities` has one entry per class index. All four columns are null if any feature is null.
    If the input has the label column, `label_index` is added using the mapping fitted in training.
    """
    scored_df = forest.model.transform(forest.assembler.transform(rows))
    if forest.label_index.getInputCol().lower() in map(str.lower, rows.columns):
        known_index = when(col(LABEL_INDEX) < len(forest.classes), col(LABEL_INDEX))
        scored_df = forest.label_index.transform(scored_df).withColumn(
            LABEL_INDEX, known_index
        )
    probs = when(all_not_null(forest.features), vector_to_array(col("probabilities")))
    max_prob = array_max("probabilities")
    predicted_index = array_position("probabilities", max_prob) - 1
    return with_column_no_inline(
        scored_df.drop(_VECTOR_COLUMN), "probabilities", probs
    ).withColumns(
        {
            "prediction": get(lit(forest.classes), predicted_index.cast("int")),
            "prediction_index": predicted_index.cast("double"),
            "probability": max_prob,
        }
    )


def summarize_trees(spark: SparkSession, forest: Forest) -> DataFrame:
    """Return each tree's size and root split. The split is null for a single-leaf tree."""
    summaries = []
    for tree_no, tree in enumerate(forest.model.trees, start=1):
        match = _ROOT_SPLIT_PATTERN.search(tree.toDebugString)
        root_split = (
            (forest.features[int(match[1])], float(match[2])) if match else (None, None)
        )
        n_nodes = tree.numNodes
        summaries.append(
            (tree_no, tree.depth, n_nodes, (n_nodes + 1) // 2, *root_split)
        )
    return create_literal_df(
        spark,
        summaries,
        "tree_no int, tree_depth int, n_nodes int, n_leaves int, "
        "root_feature string, root_threshold double",
    )


def feature_importance(spark: SparkSession, forest: Forest) -> DataFrame:
    """Rank features by impurity-based importance, breaking ties by lower feature index."""
    importances = forest.model.featureImportances.toArray().tolist()
    indices = sorted(range(len(importances)), key=lambda i: -importances[i])
    ranked = [
        (forest.features[i], i, importances[i], rank)
        for rank, i in enumerate(indices, start=1)
    ]
    return create_literal_df(
        spark, ranked, "feature string, slot int, importance double, rank_no int"
    )


def _choose_num_tasks(n_rows: int) -> int:
    """Scale tasks with the square root of the row count, averaging at most `MAX_ROWS_PER_TASK`."""
    return max(
        math.ceil(math.sqrt(n_rows / 2_000)), math.ceil(n_rows / MAX_ROWS_PER_TASK)
    )
