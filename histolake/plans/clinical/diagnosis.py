"""Build the diagnosis model's training set, evaluate the model and score unlabelled cases."""

import math
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from histolake.datasets import BENIGN, MALIGNANT, MEASUREMENT_COLUMNS, SEED
from histolake.lake import Lake, RunSummary
from histolake.operators.components import rescale_vector
from histolake.operators.evaluation import (
    area_under_curve,
    classification_scores,
    confusion_matrix,
    roc_points,
)
from histolake.operators.forest import MAX_DEPTH, Forest, train_forest
from histolake.operators.frames import (
    collect_small,
    materialise,
    observe_metrics,
    create_local_df,
)
from histolake.operators.long_form import explode_features
from histolake.operators.repair import impute_medians, fit_repairs
from histolake.operators.sampling import TRAIN, assign_split
from histolake.operators.statistics import summarise
from histolake.plans.clinical.cases import (
    clean_diagnosis,
    first_cases,
    label,
    raw_cases,
    record_key,
    read_cleansed_cases,
)
from histolake.plans.clinical.cleanse import build_cleansed_cases, build_cleansed_lake
from histolake.session import run_concurrently

TRAINING_TABLE = "curated/clinical_classification"
IMPORTANCE_DOCUMENT = "curated/clinical_feature_importance.json"
EVALUATION_DOCUMENT = "reports/clinical_model.json"
DEPTH_PREDICTIONS_TABLE = "reports/clinical_depth_predictions"
DEPTH_SCORES_TABLE = "reports/clinical_depth_scores"

TEST_FRACTION = 0.2
# Number of trees in the diagnosis model and in the forest used only for feature ranking.
DIAGNOSIS_TREES = 100
RANKING_TREES = 50
NUM_STORED_IMPORTANCES = 5
# Shallow, deep, and the maximum depth MLlib supports.
COMPARED_DEPTHS = (5, 10, 30)


def curate_training_set(lake: Lake, max_depth: int = MAX_DEPTH) -> RunSummary:
    """Write the split and scaled training set and the top random forest feature importances."""
    with lake.run("clinical_curate") as summary:
        examples = scale_on_train(split(to_examples(read_cleansed_cases(lake))))
        curated = examples.select(
            *record_key(examples),
            "id",
            "diagnosis",
            col("label").cast("double"),
            "dataset_split",
            col("features").alias("scaled_features"),
        )
        curated, observation = observe_metrics(
            curated, final_rows=count("*"), train_rows=count_if(is_train())
        )
        lake.write(curated, TRAINING_TABLE, partition_by=["dataset_split"])
        summary.update(observation.get)

        stored_examples = lake.read(TRAINING_TABLE).withColumnRenamed(
            "scaled_features", "features"
        )
        forest = train_diagnosis_forest(stored_examples.filter(is_train()), max_depth)
        top_features = dict(forest.importances()[:NUM_STORED_IMPORTANCES])
        lake.write_document(IMPORTANCE_DOCUMENT, top_features)
        summary["top_features"] = top_features
        return summary


def compare_depths(lake: Lake, depths: Sequence[int] = COMPARED_DEPTHS) -> RunSummary:
    """Train a forest per max depth on the same split; write train/test predictions and metrics."""
    with lake.run("clinical_depths") as summary:
        examples = split(to_examples(read_cleansed_cases(lake)))
        columns = [
            *record_key(examples),
            "dataset_split",
            "label",
            "probability",
            "prediction",
        ]

        def train_and_predict(depth: int) -> DataFrame:
            predictions = train_diagnosis_forest(
                examples.filter(is_train()), depth
            ).predict(examples)
            return predictions.select(lit(depth).alias("max_depth"), *columns)

        predictions_by_depth = run_concurrently(
            lake.spark, *(partial(train_and_predict, depth) for depth in depths)
        )
        lake.write(
            reduce(DataFrame.union, predictions_by_depth), DEPTH_PREDICTIONS_TABLE
        )
        all_predictions = lake.read(DEPTH_PREDICTIONS_TABLE)
        group_keys = ["max_depth", "dataset_split"]
        auc_scores = area_under_curve(
            roc_points(all_predictions, "probability", group_keys), group_keys
        ).select(*group_keys, "auc")
        lake.write(
            classification_scores(all_predictions, group_keys).join(
                auc_scores, group_keys
            ),
            DEPTH_SCORES_TABLE,
        )
        summary["scores"] = [
            row.asDict() for row in sorted(lake.read(DEPTH_SCORES_TABLE).collect())
        ]
        return summary


def to_examples(
    cases: DataFrame, measures: Sequence[str] = MEASUREMENT_COLUMNS
) -> DataFrame:
    """Build ``label`` and ``features`` from imputed cases. An all-null measure is filled with 0."""
    features = expr(
        f"array({', '.join(f'coalesce({measure}, 0D)' for measure in measures)})"
    )
    return cases.select(
        *record_key(cases), "id", "diagnosis", label(), features.alias("features")
    )


def split(examples: DataFrame) -> DataFrame:
    """Add ``dataset_split``. Assignments are stable as the table grows or is repartitioned."""
    return examples.withColumn(
        "dataset_split", assign_split(record_key(examples), TEST_FRACTION, SEED)
    )


def is_train() -> Column:
    """Return a predicate matching the rows that ``split`` assigned to the training split."""
    return col("dataset_split") == TRAIN


def scale_on_train(examples: DataFrame) -> DataFrame:
    """Divide each feature by its training standard deviation; zero-variance features become 0."""
    train_values = explode_features(examples.filter(is_train()), "position")
    variances = summarise(train_values, ["position"]).select("position", "variance")
    factors = [0.0] * len(MEASUREMENT_COLUMNS)
    for position, variance in collect_small(variances.filter(col("variance") > 0)):
        factors[position] = 1 / math.sqrt(variance)
    return examples.withColumn(
        "features", rescale_vector("features", [0.0] * len(factors), factors)
    )


def train_diagnosis_forest(examples: DataFrame, max_depth: int = MAX_DEPTH) -> Forest:
    """Train the diagnosis model on all the given examples."""
    return train_forest(
        examples,
        MEASUREMENT_COLUMNS,
        record_key(examples),
        DIAGNOSIS_TREES,
        SEED,
        max_depth,
    )


def train_and_predict_holdout(
    examples: DataFrame, max_depth: int = MAX_DEPTH
) -> tuple[Forest, DataFrame]:
    """Fit on the training split; return the forest and test predictions with keys and labels."""
    forest = train_diagnosis_forest(examples.filter(is_train()), max_depth)
    predictions = forest.predict(examples.filter(~is_train()))
    columns = [*record_key(examples), "label", "probability", "prediction"]
    return forest, materialise(predictions.select(*columns))


def evaluate_predictions(predictions: DataFrame) -> dict[str, float | None]:
    """Compute confusion matrix counts, accuracy, precision, recall, F1 and exact AUC."""
    scores_row, auc_row = run_concurrently(
        predictions.sparkSession,
        lambda: classification_scores(predictions).first(),
        lambda: area_under_curve(roc_points(predictions, "probability")).first(),
    )
    metrics = {
        name.removesuffix("_score"): value
        for name, value in scores_row.asDict().items()
    }
    return metrics | {"auc": auc_row.auc}


def compute_roc_curve(predictions: DataFrame) -> DataFrame:
    """Return threshold, tp, fp, tpr, fpr and the overall auc for each distinct probability."""
    points = roc_points(predictions, "probability")
    auc = area_under_curve(points).select("auc").scalar()
    return points.select("threshold", "tp", "fp", "tpr", "fpr", auc.alias("auc"))


def compute_measure_importances(
    cases: DataFrame, measures: Sequence[str] = MEASUREMENT_COLUMNS
) -> list[tuple[str, float]]:
    """Rank measures by feature importance in a random forest trained on all cases."""
    examples = to_examples(cases, measures)
    return train_forest(
        examples, measures, record_key(cases), RANKING_TREES, SEED
    ).importances()


def build_importance_table(
    spark: SparkSession, ranked_importances: Sequence[tuple[str, float]]
) -> DataFrame:
    """Convert ranked importances to a DataFrame of (measure, importance, importance_rank)."""
    rows = [(*entry, rank) for rank, entry in enumerate(ranked_importances, start=1)]
    return create_local_df(
        spark, rows, "measure string, importance double, importance_rank int"
    )


def clinical_curate_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the curated training set: label, split and features scaled by training statistics."""
    lake = build_cleansed_lake(spark, data_dir)
    curate_training_set(lake)
    return lake.read(TRAINING_TABLE)


def clinical_forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forest's holdout predictions and write its evaluation metrics as JSON."""
    predictions = _predict_holdout(raw_cases(spark, data_dir))
    Lake.for_query(spark).write_document(
        EVALUATION_DOCUMENT, evaluate_predictions(predictions)
    )
    return predictions


def clinical_forest_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forest's holdout ROC curve, for choosing a decision threshold."""
    return compute_roc_curve(_predict_holdout(raw_cases(spark, data_dir)))


def clinical_forest_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forest's 2x2 holdout confusion matrix as counts and proportions."""
    return confusion_matrix(_predict_holdout(raw_cases(spark, data_dir)))


def clinical_forest_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every case's predicted probability at each compared depth, using the same split."""
    lake = build_cleansed_lake(spark, data_dir)
    compare_depths(lake)
    return lake.read(DEPTH_PREDICTIONS_TABLE).drop("prediction")


def clinical_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all measures by impurity-based random forest feature importance."""
    return build_importance_table(
        spark,
        compute_measure_importances(build_cleansed_cases(raw_cases(spark, data_dir))),
    )


def clinical_score_undiagnosed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a diagnosis for the unlabelled cases that cleansing drops."""
    cases = first_cases(raw_cases(spark, data_dir)).withColumn(
        "diagnosis", clean_diagnosis()
    )
    examples = to_examples(
        impute_medians(cases, fit_repairs(cases, MEASUREMENT_COLUMNS))
    )
    forest = train_diagnosis_forest(examples.filter(isnotnull("diagnosis")))
    predicted_diagnosis = when(col("prediction") == 1, MALIGNANT).otherwise(BENIGN)
    return forest.predict(examples.filter(isnull("diagnosis"))).select(
        "row_no", "id", "probability", predicted_diagnosis.alias("predicted")
    )


def _predict_holdout(raw: DataFrame) -> DataFrame:
    _, predictions = train_and_predict_holdout(
        split(to_examples(build_cleansed_cases(raw)))
    )
    return predictions
