"""Build the clinical tables for figures, the dashboard and BI extracts."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, element_at, inline

from histolake.datasets import MEASUREMENT_COLUMNS
from histolake.functions.columns import literal_array, vector
from histolake.lake import Lake, RunSummary
from histolake.operators.components import Scaling, fit_components
from histolake.operators.density import density_curves
from histolake.operators.evaluation import confusion_matrix
from histolake.operators.forest import MAX_DEPTH
from histolake.operators.frames import has_rows
from histolake.operators.statistics import compute_box_plot_stats
from histolake.plans.clinical.cases import (
    CLASS_MEASURE_KEYS,
    CLEANSE_TABLE,
    unpivot_measures,
    raw_cases,
    record_key,
    read_cleansed_cases,
    with_measure_names,
)
from histolake.plans.clinical.cleanse import build_cleansed_cases, build_cleansed_lake
from histolake.plans.clinical.diagnosis import (
    to_examples,
    train_and_predict_holdout,
    build_importance_table,
    compute_measure_importances,
    compute_roc_curve,
    split,
)
from histolake.plans.clinical.separability import (
    CURVE_POINTS,
    SCATTER_MEASURES,
    get_top_measures,
    compute_measure_correlations,
    radar_means,
)
from histolake.session import run_concurrently

BOX_PLOT_TABLE = "figures/clinical_box_plots"
SCATTER_TABLE = "dashboard/clinical_scatter_matrix"
EXTRACTS = ("clinical_data_full", "clinical_feature_importance", "clinical_radar_means")

# Number of measures shown in each chart.
BOX_PLOT_MEASURES = 6
FIGURE_IMPORTANCES = 15
DASHBOARD_IMPORTANCES = 10
RADAR_MEASURES = 5
NUM_COMPONENTS = 3


def chart_cases(lake: Lake, max_depth: int = MAX_DEPTH) -> RunSummary:
    """Write the tables for box plots, the correlation matrix and model evaluation charts."""
    with lake.run("clinical_figures") as summary:
        cases = read_cleansed_cases(lake)

        def write_model_charts() -> None:
            forest, predictions = train_and_predict_holdout(
                split(to_examples(cases)), max_depth
            )
            top_importances = forest.importances()[:FIGURE_IMPORTANCES]
            lake.write_all(
                {
                    "figures/clinical_importances": lambda: build_importance_table(
                        lake.spark, top_importances
                    ),
                    "figures/clinical_roc": lambda: compute_roc_curve(predictions),
                    "figures/clinical_confusion": lambda: confusion_matrix(predictions),
                }
            )

        run_concurrently(
            lake.spark,
            write_model_charts,
            lambda: lake.write(_build_top_box_plots(cases), BOX_PLOT_TABLE),
            lambda: lake.write(
                compute_measure_correlations(cases), "figures/clinical_correlations"
            ),
        )
        return summary


def build_clinical_tab(lake: Lake) -> RunSummary:
    """Write the tables for the dashboard's PCA, correlation, distribution and top-measure panels."""
    with lake.run("clinical_dashboard") as summary:
        cases = read_cleansed_cases(lake)
        values = unpivot_measures(cases)

        def get_top_importances(limit: int) -> list[tuple[str, float]]:
            return lake.fitted(CLEANSE_TABLE, _get_ranked_importances)[:limit]

        panel_builders = {
            "points": lambda: with_principal_components(cases),
            "correlations": lambda: compute_measure_correlations(cases),
            "violins": lambda: with_measure_names(
                density_curves(values, CLASS_MEASURE_KEYS, CURVE_POINTS)
            ),
            "boxes": lambda: with_measure_names(
                compute_box_plot_stats(values, CLASS_MEASURE_KEYS)
            ),
            "importances": lambda: build_importance_table(
                lake.spark, get_top_importances(DASHBOARD_IMPORTANCES)
            ),
            "radar_means": lambda: _top_radar_means(
                cases, get_top_importances(RADAR_MEASURES)
            ),
            "scatter_matrix": lambda: _build_scatter_matrix(
                cases, list(dict(get_top_importances(SCATTER_MEASURES)))
            ),
        }
        lake.write_all(
            {
                f"dashboard/clinical_{name}": builder
                for name, builder in panel_builders.items()
            }
        )
        return summary


def export_cases(lake: Lake) -> RunSummary:
    """Export cases with their principal components, feature importances and radar means as CSV."""
    with lake.run("clinical_export") as summary:
        table = lake.read(CLEANSE_TABLE)
        if not has_rows(table):
            return summary.skip("no rows")
        cases = read_cleansed_cases(lake)
        measures = _get_available_measures(table)
        full_extract, importance_extract, radar_extract = EXTRACTS

        def export_importances_and_radar() -> dict[str, int]:
            ranked_importances = lake.fitted(CLEANSE_TABLE, _get_ranked_importances)
            row_counts = lake.export(
                build_importance_table(lake.spark, ranked_importances),
                importance_extract,
            )
            return row_counts | lake.export(
                _top_radar_means(cases, ranked_importances), radar_extract
            )

        case_row_counts, ranking_row_counts = run_concurrently(
            lake.spark,
            lambda: lake.export(
                with_principal_components(table, measures), full_extract
            ),
            export_importances_and_radar,
        )
        summary["extracts"] = case_row_counts | ranking_row_counts
        return summary


def with_principal_components(
    cases: DataFrame, measures: Sequence[str] = MEASUREMENT_COLUMNS
) -> DataFrame:
    """Add pc1, pc2 and pc3, the principal components of the centred, unscaled measures."""
    features = vector(measures)
    vectors = cases.select(features.alias("features"))
    return fit_components(vectors, len(measures), NUM_COMPONENTS, Scaling.NONE).project(
        cases, features
    )


def clinical_figure_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clinical figure tables and return the box plot statistics."""
    lake = build_cleansed_lake(spark, data_dir)
    chart_cases(lake)
    return lake.read(BOX_PLOT_TABLE)


def dashboard_clinical_tab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clinical tab and return the scatter matrix of the five most important measures."""
    lake = build_cleansed_lake(spark, data_dir)
    build_clinical_tab(lake)
    return lake.read(SCATTER_TABLE)


def clinical_pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each cleansed case onto the first three principal components."""
    points = with_principal_components(build_cleansed_cases(raw_cases(spark, data_dir)))
    return points.select("row_no", "id", "diagnosis", "pc1", "pc2", "pc3")


def _build_top_box_plots(cases: DataFrame) -> DataFrame:
    measures = [row.measure for row in get_top_measures(cases, BOX_PLOT_MEASURES)]
    box_stats = compute_box_plot_stats(
        unpivot_measures(cases, measures=measures), CLASS_MEASURE_KEYS
    )
    stat_columns = [
        name for name in box_stats.columns if name not in CLASS_MEASURE_KEYS
    ]
    rank = (col("measure") + 1).alias("fisher_rank")
    return with_measure_names(
        box_stats.select("measure", "diagnosis", rank, *stat_columns), measures
    )


def _get_ranked_importances(lake: Lake) -> list[tuple[str, float]]:
    """Compute the feature importances shared by the dashboard and the extracts."""
    return compute_measure_importances(
        read_cleansed_cases(lake), _get_available_measures(lake.read(CLEANSE_TABLE))
    )


def _build_scatter_matrix(cases: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return one point per case for each pair of ranked measures."""
    rank_pairs = list(combinations(range(1, len(measures) + 1), 2))
    x_ranks, y_ranks = (
        literal_array((pair[axis_index] for pair in rank_pairs), "int")
        for axis_index in range(2)
    )
    ranks = inline(arrays_zip(x_ranks.alias("x_rank"), y_ranks.alias("y_rank")))
    names = literal_array(measures, "string")
    values = vector(measures).alias("values")
    points = cases.select(*record_key(cases), ranks, "diagnosis", values)
    return points.select(
        "*",
        *(
            element_at(names, col(f"{axis}_rank")).alias(f"{axis}_measure")
            for axis in "xy"
        ),
        *(
            element_at("values", col(f"{axis}_rank")).alias(f"{axis}_value")
            for axis in "xy"
        ),
    ).drop("values")


def _get_available_measures(table: DataFrame) -> list[str]:
    return [measure for measure in MEASUREMENT_COLUMNS if measure in table.columns]


def _top_radar_means(
    cases: DataFrame, ranked_importances: Sequence[tuple[str, float]]
) -> DataFrame:
    return radar_means(
        cases, [measure for measure, _ in ranked_importances[:RADAR_MEASURES]]
    )
