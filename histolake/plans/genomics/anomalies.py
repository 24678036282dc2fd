"""Detect the most anomalous 1% of samples, using two methods on five principal components.

Distance from the centroid is easy to interpret but requires complete samples. The isolation forest
also detects outliers between clusters, and treats missing values as 0.
"""

import operator
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    lit,
    posexplode,
)

from histolake.datasets import SEED
from histolake.functions.columns import ColumnOrName
from histolake.functions.numbers import percent
from histolake.lake import Lake, RunSummary
from histolake.operators.components import Components, Points, Scaling
from histolake.operators.density import histogram
from histolake.operators.frames import observe_metrics
from histolake.operators.isolation import flag_anomalies, isolation_scores
from histolake.operators.long_form import map_positions_to_names
from histolake.operators.ordered import with_running_totals
from histolake.operators.quantiles import (
    get_column_values_at_ranks,
    nearest_rank,
    compute_percentile,
)
from histolake.plans.genomics.cleanse import build_cleansed_lake
from histolake.plans.genomics.samples import Cohort, raw_samples, read_cleansed_cohort

ANOMALY_TABLE = "curated/genomics_anomalies"

NUM_COMPONENTS = 5
THRESHOLD_PERCENTILE = 99
HISTOGRAM_BINS = 50
BREAKDOWN_COLUMNS = ("country", "molecular_subtype", "batch")


@dataclass(frozen=True)
class DistanceModel:
    """Fitted principal components and an anomaly threshold on the distance from the centroid."""

    components: Components
    threshold: float | None

    def is_anomaly(self) -> Column:
        """Return whether a row's ``anomaly_score`` is at or above the threshold."""
        return col("anomaly_score") >= lit(self.threshold)

    def anomalies(self, cohort: Cohort) -> Cohort:
        """Score a cohort and filter it to the anomalies, without a shuffle."""
        projected = self.components.project(cohort.rows)
        scored = projected.withColumn("anomaly_score", self.components.length())
        return replace(cohort, rows=scored.filter(self.is_anomaly()))


def fit_distance_model(
    cohort: Cohort, *columns: ColumnOrName
) -> tuple[DistanceModel, DataFrame]:
    """Fit on complete samples; return the model and their sample_id, columns and anomaly_score."""
    components, points = cohort.embed(NUM_COMPONENTS, Scaling.SAMPLE, *columns)
    scored = points.table.withColumn("anomaly_score", components.length())
    threshold = compute_percentile(scored, "anomaly_score", THRESHOLD_PERCENTILE)
    return DistanceModel(components, threshold), scored.drop(points.key, *points.axes)


def curate_anomalies(lake: Lake, excluded: Collection[str] = ()) -> RunSummary:
    """Write the metadata and anomaly score of the samples farthest from the centroid."""
    with lake.run("genomics_anomalies") as summary:
        cohort = read_cleansed_cohort(lake, excluded).complete()
        model, scored = fit_distance_model(cohort, *cohort.metadata)
        anomalies, metrics = observe_metrics(
            scored.filter(model.is_anomaly()), final_rows=count("*")
        )
        lake.write(anomalies, ANOMALY_TABLE)
        summary.update(
            metrics.get, samples=model.components.rows, threshold=model.threshold
        )
        return summary


def build_isolation_histogram(points: Points) -> DataFrame:
    """Build a histogram of isolation scores, counting those above the threshold as anomalies."""
    return _build_score_histogram(
        isolation_scores(points, SEED), "isolation_score", operator.gt
    )


def genomics_curate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the curated anomaly table: the 1% of complete samples farthest from the centroid."""
    lake = build_cleansed_lake(spark, data_dir)
    curate_anomalies(lake)
    return lake.read(ANOMALY_TABLE).select(
        "sample_id", "country", "molecular_subtype", "anomaly_score"
    )


def genomics_anomalies_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly rate per country, subtype and lab batch, plus an overall '*' row."""
    model, scored = fit_distance_model(
        _load_complete_cohort(spark, data_dir), *BREAKDOWN_COLUMNS
    )
    map_args = [lit("*"), lit("*")]
    for dimension in BREAKDOWN_COLUMNS:
        map_args += [lit(dimension), col(dimension)]
    exploded_groups = explode(create_map(*map_args)).alias("dimension", "group_value")
    return (
        scored.select("anomaly_score", exploded_groups)
        .groupBy("dimension", "group_value")
        .agg(
            count("*").alias("samples"), count_if(model.is_anomaly()).alias("anomalies")
        )
        .withColumn("anomaly_pct", percent("anomalies", "samples"))
    )


def genomics_anomaly_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of distances from the centroid, with the anomaly count per bin."""
    components, points = _load_complete_cohort(spark, data_dir).embed(
        NUM_COMPONENTS, Scaling.SAMPLE
    )
    scored = points.table.select(components.length().alias("anomaly_score"))
    return _build_score_histogram(scored, "anomaly_score", operator.ge)


def genomics_anomaly_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-feature z-scores of each anomaly, with anomalies ranked by score.

    Samples are scored a second time to get the anomalies' features without a join.
    """
    cohort = _load_complete_cohort(spark, data_dir).without_copies()
    model, _ = fit_distance_model(cohort)
    anomalies = model.anomalies(cohort).select("anomaly_score", "features")
    order_by = [desc("anomaly_score"), "sample_id"]
    ranked = with_running_totals(anomalies, [], order_by, anomaly_rank=lit(1))
    z_scores = posexplode(model.components.standardised()).alias("feature", "z_score")
    heatmap = ranked.select("sample_id", z_scores, "anomaly_score", "anomaly_rank")
    return map_positions_to_names(heatmap, "feature", cohort.features)


def genomics_isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's isolation score, labelling the most anomalous 1% as -1."""
    flagged = flag_anomalies(
        _load_isolation_points(spark, data_dir), THRESHOLD_PERCENTILE, SEED
    )
    return flagged.select(
        "sample_id", "isolation_score", "decision_score", "anomaly_label"
    )


def genomics_isolation_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of isolation scores, with the anomaly count per bin."""
    return build_isolation_histogram(_load_isolation_points(spark, data_dir))


def _load_complete_cohort(spark: SparkSession, data_dir: str) -> Cohort:
    return Cohort.of_raw(raw_samples(spark, data_dir)).complete()


def _load_isolation_points(spark: SparkSession, data_dir: str) -> Points:
    _, points = Cohort.of_raw(raw_samples(spark, data_dir)).embed(
        NUM_COMPONENTS, Scaling.POPULATION
    )
    return points


def _build_score_histogram(
    scored: DataFrame, score_column: str, comparator: Callable[[Column, Column], Column]
) -> DataFrame:
    quantiles = get_column_values_at_ranks(
        scored,
        score_column,
        low=lit(1),
        high=col("n"),
        threshold=nearest_rank(THRESHOLD_PERCENTILE),
    )
    low, high, threshold = (
        quantiles.get(name, 0.0) for name in ("low", "high", "threshold")
    )
    is_anomaly = comparator(col(score_column), lit(threshold))
    bins = histogram(
        scored,
        score_column,
        low,
        high,
        HISTOGRAM_BINS,
        samples=lit(True),
        anomalies=is_anomaly,
    )
    return (bins if quantiles else bins.limit(0)).withColumn(
        "threshold", lit(threshold)
    )
