"""Build the clinical metrics report."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sqrt

from histolake.lake import Lake, RunSummary
from histolake.operators.forest import MAX_DEPTH
from histolake.operators.frames import collect_small
from histolake.operators.statistics import describe
from histolake.plans.clinical.cases import (
    CLASS_MEASURE_KEYS,
    unpivot_measures,
    read_cleansed_cases,
    with_measure_names,
)
from histolake.plans.clinical.cleanse import build_cleansed_lake
from histolake.plans.clinical.diagnosis import (
    to_examples,
    train_and_predict_holdout,
    evaluate_predictions,
    scale_on_train,
    split,
)
from histolake.plans.clinical.separability import (
    compute_measure_correlations,
    rank_measures,
)
from histolake.plans.reporting import Metric, read_report, write_report

REPORT_DOCUMENT = "reports/clinical.json"
NUM_REPORTED_IMPORTANCES = 10


def report_cases(lake: Lake, max_depth: int = MAX_DEPTH) -> RunSummary:
    """Report per-diagnosis statistics, separability, redundant measures and model performance."""
    with lake.run("clinical_report") as summary:
        cases = read_cleansed_cases(lake)
        metric_groups = (
            _compute_class_metrics(cases),
            _compute_correlation_metrics(cases),
            _compute_model_metrics(cases, max_depth),
        )
        summary["figures"] = write_report(lake, REPORT_DOCUMENT, *metric_groups)
        return summary


def clinical_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clinical report and return one row per section, item and statistic."""
    lake = build_cleansed_lake(spark, data_dir)
    report_cases(lake)
    return read_report(lake, REPORT_DOCUMENT)


def _compute_class_metrics(cases: DataFrame) -> Iterator[Metric]:
    class_stats = describe(unpivot_measures(cases), CLASS_MEASURE_KEYS)
    report_stats = with_measure_names(class_stats).withColumns(
        {"std": sqrt("variance"), "min": col("min_value"), "max": col("max_value")}
    )
    for row in sorted(collect_small(report_stats)):
        for statistic in ("mean", "std", "min", "p25", "p50", "p75", "max"):
            yield f"describe_{row.diagnosis}", row.measure, statistic, row[statistic]
    for row in collect_small(rank_measures(class_stats)):
        yield "fisher", row.measure, "ratio", row.fisher_ratio


def _compute_correlation_metrics(cases: DataFrame) -> Iterator[Metric]:
    for pair in collect_small(
        compute_measure_correlations(cases).filter("is_redundant")
    ):
        yield "correlation", pair.measure_a, pair.measure_b, pair.correlation


def _compute_model_metrics(cases: DataFrame, max_depth: int) -> Iterator[Metric]:
    forest, predictions = train_and_predict_holdout(
        scale_on_train(split(to_examples(cases))), max_depth
    )
    for statistic, value in evaluate_predictions(predictions).items():
        yield "model", "forest", statistic, value
    for measure, importance in forest.importances()[:NUM_REPORTED_IMPORTANCES]:
        yield "importance", measure, "share", importance
