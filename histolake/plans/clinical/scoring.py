"""Train and save a logistic regression diagnosis model, and use it to score newly ingested cases."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from histolake.datasets import BENIGN, MALIGNANT, MEASUREMENT_COLUMNS
from histolake.lake import Lake, RunSummary
from histolake.operators.components import Components, Scaling, fit_components
from histolake.operators.frames import create_local_df
from histolake.operators.logistic import LogisticModel, fit_logistic
from histolake.operators.repair import RepairParams, impute_and_clamp, fit_repairs
from histolake.plans.clinical.cases import (
    RAW_TABLE,
    clean_diagnosis,
    first_cases,
    label,
    filter_labelled_cases,
    raw_cases,
)
from histolake.plans.clinical.diagnosis import to_examples, evaluate_predictions
from histolake.plans.clinical.ingest import ingest_cases
from histolake.session import run_concurrently
from histolake.sources.landing import PackedLanding
from histolake.sources.tables import MissingInput

MODEL_DOCUMENT = "curated/clinical_logistic_model.json"
WEIGHT_TABLE = "curated/clinical_logistic_weights"
SCORED_TABLE = "curated/clinical_scored"

_SCORED_SCHEMA = (
    "id bigint, path string, diagnosis string, probability double, predicted string"
)


def fit_scoring_model(lake: Lake, raw: DataFrame) -> RunSummary:
    """Fit the model on the cleansed cases and save it with its medians, bounds and scaler."""
    with lake.run("clinical_logistic_fit") as summary:
        cases = first_cases(raw)
        repair_params = fit_repairs(cases, MEASUREMENT_COLUMNS)
        examples = to_examples(
            impute_and_clamp(filter_labelled_cases(cases), repair_params)
        )
        scaler = fit_components(
            examples, len(MEASUREMENT_COLUMNS), 0, Scaling.POPULATION
        )
        model = fit_logistic(examples.withColumn("features", scaler.standardised()))
        if model is None:
            return summary.skip("training needs cases of both diagnoses")
        weights = zip(MEASUREMENT_COLUMNS, model.weights)
        lake.write(
            create_local_df(lake.spark, weights, "measure string, weight double"),
            WEIGHT_TABLE,
        )
        preprocessing = {
            "repairs": list(map(asdict, repair_params)),
            "scaling": scaler.to_document(),
        }
        lake.write_document(MODEL_DOCUMENT, preprocessing | {"model": model._asdict()})
        summary["train_rows"] = scaler.rows
        return summary


def score_deliveries(lake: Lake) -> RunSummary:
    """Score ingested cases with a non-null id, applying the same preprocessing as in training."""
    with lake.run("clinical_logistic_score") as summary:
        if (model_document := lake.read_document(MODEL_DOCUMENT)) is None:
            raise MissingInput(f"{lake.path(MODEL_DOCUMENT)} has not been written")
        cases = (
            lake.read(RAW_TABLE)
            .dropna(subset="id")
            .withColumn("diagnosis", clean_diagnosis())
        )
        examples = to_examples(
            impute_and_clamp(
                cases, [RepairParams(**params) for params in model_document["repairs"]]
            )
        )
        features = Components.from_document(model_document["scaling"]).standardised()
        probability = (
            LogisticModel(**model_document["model"])
            .probability(features)
            .alias("probability")
        )
        predicted_diagnosis = when(col("probability") > 0.5, MALIGNANT).otherwise(
            BENIGN
        )
        scored_cases = examples.select(
            "id", col("_path").alias("path"), "diagnosis", probability
        )
        lake.write(
            scored_cases.withColumn("predicted", predicted_diagnosis), SCORED_TABLE
        )

        labelled_cases = lake.read(SCORED_TABLE).dropna(subset="diagnosis")
        prediction = (col("predicted") == MALIGNANT).cast("int").alias("prediction")
        summary["scores"] = evaluate_predictions(
            labelled_cases.select(label(), "probability", prediction)
        )
        return summary


def clinical_logistic_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse the raw snapshot, fit a logistic regression on it and score the ingested CSV cases."""
    lake = Lake.for_query(spark)
    fit_summary, _ = run_concurrently(
        spark,
        lambda: fit_scoring_model(lake, raw_cases(spark, data_dir)),
        lambda: ingest_cases(lake, PackedLanding(spark, data_dir)),
    )
    if "train_rows" not in fit_summary:
        return create_local_df(spark, [], _SCORED_SCHEMA)
    score_deliveries(lake)
    return lake.read(SCORED_TABLE)
