"""Per-measure distributions and univariate separability of malignant and benign cases."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, signum, sqrt

from histolake.datasets import DIAGNOSES, MEASUREMENT_COLUMNS
from histolake.functions.columns import vector
from histolake.lake import Lake
from histolake.operators.density import density_curves, scatter_grid
from histolake.operators.evaluation import (
    area_under_curve,
    classification_scores,
    roc_points,
)
from histolake.operators.frames import broadcast_join_params, collect_small
from histolake.operators.long_form import pad_positions
from histolake.operators.moments import correlations
from histolake.operators.ordered import rank_summary
from histolake.operators.statistics import (
    describe,
    compute_fisher_ratios,
    compute_standardised_means,
    summarise,
)
from histolake.plans.clinical.cases import (
    CLASS_MEASURE_KEYS,
    label,
    filter_labelled_cases,
    unpivot_measures,
    raw_cases,
    read_cleansed_cases,
    with_measure_names,
)
from histolake.plans.clinical.cleanse import cleanse_cases, build_cleansed_cases
from histolake.plans.clinical.ingest import ingest_cases
from histolake.sources.landing import PackedLanding

RANKING_TABLE = "reports/clinical_separability"

SCATTER_MEASURES = 5
SCATTER_BINS = 50
CURVE_POINTS = 50


def summarise_by_class(
    cases: DataFrame, measures: Sequence[str] = MEASUREMENT_COLUMNS
) -> DataFrame:
    """Compute the count, mean, variance, min and max of each measure per diagnosis."""
    return summarise(unpivot_measures(cases, measures=measures), CLASS_MEASURE_KEYS)


def rank_measures(class_stats: DataFrame) -> DataFrame:
    """Compute each measure's Fisher ratio and ``fisher_rank`` from ``summarise_by_class`` output."""
    padded_stats = pad_positions(class_stats, "measure", MEASUREMENT_COLUMNS)
    ratios = with_measure_names(
        compute_fisher_ratios(padded_stats, ["measure"], "diagnosis", DIAGNOSES)
    )
    return rank_summary(ratios, "fisher_ratio", "measure", "fisher_rank")


def get_top_measures(cases: DataFrame, limit: int) -> list[Row]:
    """Return the top ``limit`` rows of ``rank_measures``, ordered by Fisher rank."""
    ranking = collect_small(rank_measures(summarise_by_class(cases)))
    return sorted(ranking, key=lambda row: row.fisher_rank)[:limit]


def radar_means(
    cases: DataFrame, measures: Sequence[str] = MEASUREMENT_COLUMNS
) -> DataFrame:
    """Compute the mean z-score of each measure per diagnosis, in long form."""
    means = compute_standardised_means(
        summarise_by_class(cases, measures), "diagnosis", "measure"
    )
    return with_measure_names(means, measures)


def compute_measure_correlations(cases: DataFrame) -> DataFrame:
    """Compute the full correlation matrix in long form, flagging each redundant pair once."""
    matrix = correlations(
        cases.select(vector(MEASUREMENT_COLUMNS).alias("features")), MEASUREMENT_COLUMNS
    )
    return matrix.withColumnsRenamed({"column_a": "measure_a", "column_b": "measure_b"})


def clinical_describe_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, standard deviation, min, max and exact quartiles per measure and diagnosis."""
    class_stats = describe(
        unpivot_measures(filter_labelled_cases(raw_cases(spark, data_dir))),
        CLASS_MEASURE_KEYS,
    )
    order_statistics = ("min_value", "p25", "p50", "p75", "max_value")
    return with_measure_names(class_stats).select(
        *CLASS_MEASURE_KEYS,
        "n",
        "mean",
        sqrt("variance").alias("std"),
        *order_statistics
    )


def clinical_fisher_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank measures by Fisher ratio: class mean separation relative to within-class variance."""
    return rank_measures(
        summarise_by_class(filter_labelled_cases(raw_cases(spark, data_dir)))
    ).select(
        "measure", "mean_m", "mean_b", "var_m", "var_b", "fisher_ratio", "fisher_rank"
    )


def clinical_files_to_separability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and cleanse the CSV files, then rank the measures by their Fisher ratio."""
    lake = Lake.for_query(spark)
    ingest_cases(lake, PackedLanding(spark, data_dir))
    imputed_counts = cleanse_cases(lake)["imputed"]
    with lake.run("clinical_separability"):
        ranking = rank_measures(summarise_by_class(read_cleansed_cases(lake)))
        lake.write(
            broadcast_join_params(
                ranking, ["measure"], imputed_counts.items(), "imputed bigint"
            ),
            RANKING_TABLE,
        )
    return lake.read(RANKING_TABLE).select(
        "measure", "imputed", "fisher_ratio", "fisher_rank"
    )


def clinical_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of each pair of measures over pairwise-complete rows."""
    return compute_measure_correlations(raw_cases(spark, data_dir))


def clinical_radar_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean z-score of each measure per diagnosis, for a radar chart."""
    return radar_means(filter_labelled_cases(raw_cases(spark, data_dir)))


def clinical_violin_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the density curve of each cleansed measure per diagnosis, for violin plots."""
    values = unpivot_measures(build_cleansed_cases(raw_cases(spark, data_dir)))
    return with_measure_names(density_curves(values, CLASS_MEASURE_KEYS, CURVE_POINTS))


def clinical_scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a scatter matrix of the top measures by Fisher ratio, as binned counts per diagnosis."""
    cases = filter_labelled_cases(raw_cases(spark, data_dir))
    top_measures = get_top_measures(cases, SCATTER_MEASURES)
    value_ranges = {row.measure: (row.min_value, row.max_value) for row in top_measures}
    grid = scatter_grid(cases, "diagnosis", value_ranges, SCATTER_BINS)
    return grid.toDF("x_measure", "y_measure", "diagnosis", "x_bin", "y_bin", "cases")


def clinical_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's exact ROC curve, using its value as the malignancy score."""
    points = with_measure_names(_compute_measure_roc_points(raw_cases(spark, data_dir)))
    return points.select("measure", "threshold", "tp", "fp", "tpr", "fpr")


def clinical_auc_by_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's exact ROC AUC as a baseline for model performance."""
    points = _compute_measure_roc_points(raw_cases(spark, data_dir))
    padded_points = pad_positions(points, "measure", MEASUREMENT_COLUMNS)
    return with_measure_names(area_under_curve(padded_points, ["measure"]))


def clinical_screening_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each measure as a classifier thresholded at the midpoint of the class means."""
    cases = filter_labelled_cases(raw_cases(spark, data_dir))
    malignant_mean = col("mean_m")
    benign_mean = col("mean_b")
    means = compute_fisher_ratios(
        summarise_by_class(cases), ["measure"], "diagnosis", DIAGNOSES
    )
    thresholds = means.select(
        "measure",
        (malignant_mean + benign_mean) / 2,
        signum(malignant_mean - benign_mean),
    ).dropna()
    values = broadcast_join_params(
        _unpivot_with_label(cases),
        ["measure"],
        collect_small(thresholds),
        "cutoff double, side double",
    )
    is_predicted_malignant = (col("value") - col("cutoff")) * col("side") > 0
    predictions = values.withColumn("prediction", is_predicted_malignant.cast("int"))
    return with_measure_names(classification_scores(predictions, ["measure", "cutoff"]))


def _unpivot_with_label(cases: DataFrame) -> DataFrame:
    return unpivot_measures(cases.select("*", label()), keep=["label"])


def _compute_measure_roc_points(raw: DataFrame) -> DataFrame:
    return roc_points(
        _unpivot_with_label(filter_labelled_cases(raw)), "value", ["measure"]
    )
