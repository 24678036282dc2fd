"""Binary random forest classifiers trained on all rows, using MLlib unless the trees are deep."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from histolake.operators.deep_forest import DeepForest, train_deep_forest
from histolake.operators.frames import materialise

MAX_DEPTH = 5
# MLlib holds all trees on the driver, and every task sends statistics for every active node.
# This only suits shallow trees, since each level may double the node count.
MLLIB_MAX_DEPTH = 5

# Declaring both classes saves MLlib a pass and keeps two probabilities when only one class occurs.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class Forest:
    """A trained forest. Without training rows it has no model and always predicts 0."""

    names: Sequence[str]
    model: RandomForestClassificationModel | DeepForest | None

    def importances(self) -> list[tuple[str, float]]:
        """Return each feature's Gini importance, sorted descending with ties broken by name."""
        if self.model is None:
            scores = [0] * len(self.names)
        elif isinstance(self.model, DeepForest):
            scores = self.model.importances()
        else:
            scores = self.model.featureImportances.toArray()
        feature_scores = zip(self.names, map(float, scores))
        return sorted(feature_scores, key=lambda entry: (-entry[1], entry[0]))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` of class 1 and the ``prediction`` to rows with ``features``."""
        if self.model is None:
            scored_df = df.withColumn("probability", lit(0.0))
        elif isinstance(self.model, DeepForest):
            scored_df = self.model.score(df)
        else:
            transformed_df = self.model.transform(
                df.withColumn("_vector", array_to_vector("features"))
            )
            scored_df = transformed_df.withColumn(
                "probability", vector_to_array("probability")[1]
            )
        prediction = (col("probability") > 0.5).cast("int")
        return scored_df.select(
            *df.columns, "probability", prediction.alias("prediction")
        )


def train_forest(
    examples: DataFrame,
    feature_names: Sequence[str],
    key: Sequence[str],
    trees: int,
    seed: int,
    max_depth: int = MAX_DEPTH,
) -> Forest:
    """Fit a forest to rows with a ``label`` of 1 or 0 and an array of finite ``features``.

    MLlib draws bootstrap samples by position within each partition. Partitioning and sort order
    therefore depend only on ``key`` and the row count, so the same rows produce the same forest on
    any cluster, even after an executor is lost.
    """
    num_rows = examples.count()
    if not num_rows or not feature_names:
        return Forest(feature_names, None)
    if max_depth > MLLIB_MAX_DEPTH:
        model = train_deep_forest(
            examples, num_rows, len(feature_names), key, trees, seed, max_depth
        )
        return Forest(feature_names, model)
    # MLlib replans its input several times, so materialise it to avoid repeating the shuffle.
    training_df = materialise(
        examples.repartition(_num_partitions(num_rows), *key)
        .sortWithinPartitions(*key)
        .select(
            col("label").cast("double").alias("label", metadata=_BINARY_LABEL_METADATA),
            array_to_vector("features").alias("_vector"),
        )
    )
    classifier = _SummaryFreeClassifier(
        featuresCol="_vector", numTrees=trees, maxDepth=max_depth, seed=seed
    )
    return Forest(feature_names, classifier.fit(training_df))


class _LazyForestModel(RandomForestClassificationModel):
    """A model that creates its Python tree wrappers lazily, saving 60 JVM calls per tree."""

    @property
    def trees(self) -> list:
        return super().trees


class _SummaryFreeClassifier(RandomForestClassifier):
    """An MLlib classifier that drops the training summary from its fitted models.

    The summary references the session, which Spark 4.1 can't serialise for the scoring tasks once
    that session has observed metrics.
    """

    def _create_model(self, java_model: JavaObject) -> RandomForestClassificationModel:
        java_model.setSummary(SparkContext.getOrCreate()._jvm.scala.Option.empty())
        return _LazyForestModel(java_model)


def _num_partitions(num_rows: int) -> int:
    # Every partition sends statistics for every active node, so small inputs get few partitions.
    # Large inputs get enough for each partition's 100 bootstrap weights per row to fit in memory.
    return max(math.ceil(math.sqrt(num_rows) / 32), math.ceil(num_rows / 250_000))
