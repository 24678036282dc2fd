"""Exact evaluation metrics for binary classifiers. ``label`` and ``prediction`` are 1 or 0."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
)

from histolake.functions.numbers import total
from histolake.operators.ordered import with_running_totals

# Maps each confusion matrix cell to its (label, prediction).
OUTCOMES = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def classification_scores(
    predictions_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute tp, fp, fn, tn, accuracy, precision, recall and F1 per group (0 where undefined)."""

    def divide_or_zero(numerator: Column, denominator: Column) -> Column:
        return coalesce(try_divide(numerator, denominator), lit(0.0))

    tp, fp, fn, tn = map(col, OUTCOMES)
    return _count_outcomes(predictions_df, by).withColumns(
        {
            "accuracy": divide_or_zero(tp + tn, tp + fp + fn + tn),
            "precision_score": divide_or_zero(tp, tp + fp),
            "recall_score": divide_or_zero(tp, tp + fn),
            "f1_score": divide_or_zero(2 * tp, 2 * tp + fp + fn),
        }
    )


def confusion_matrix(predictions_df: DataFrame) -> DataFrame:
    """Return all four confusion matrix cells as (label, prediction, cases, share)."""
    total_count = sum(map(col, OUTCOMES))
    cells = [
        struct(
            lit(label).alias("label"),
            lit(prediction).alias("prediction"),
            col(outcome).alias("cases"),
            try_divide(outcome, total_count).alias("share"),
        )
        for outcome, (label, prediction) in OUTCOMES.items()
    ]
    return _count_outcomes(predictions_df, ()).select(inline(array(*cells)))


def roc_points(
    scored_df: DataFrame, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return one ROC point per group and distinct score: threshold, tp, fp, tpr and fpr.

    ``positives`` and ``negatives`` count the rows with exactly that score; ``tp_total`` and
    ``fp_total`` are the group totals. Rows with a null score are ignored.
    """
    counts_df = (
        scored_df.filter(isnotnull(score_col))
        .groupBy(*by, col(score_col).alias("threshold"))
        .agg(
            count_if(col("label") == 1).alias("positives"),
            count_if(col("label") == 0).alias("negatives"),
        )
    )
    roc_df = with_running_totals(
        counts_df, by, [desc("threshold")], tp="positives", fp="negatives"
    )
    return roc_df.withColumns(
        {"tpr": try_divide("tp", "tp_total"), "fpr": try_divide("fp", "fp_total")}
    )


def area_under_curve(roc_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute positives, negatives and the trapezoidal auc for each group of ``roc_points``.

    AUC is the fraction of (positive, negative) pairs ranked correctly, with ties counting as half.
    """
    concordant_pairs = F.sum(col("negatives") * (col("tp") - col("positives") / 2))
    total_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return roc_df.groupBy(*by).agg(
        total("positives").alias("positives"),
        total("negatives").alias("negatives"),
        try_divide(concordant_pairs, total_pairs).alias("auc"),
    )


def _count_outcomes(predictions_df: DataFrame, by: Sequence[str]) -> DataFrame:
    counts = (
        count_if((col("label") == label) & (col("prediction") == prediction)).alias(
            outcome
        )
        for outcome, (label, prediction) in OUTCOMES.items()
    )
    return predictions_df.groupBy(*by).agg(*counts)
