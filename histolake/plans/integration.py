"""Join genomic samples to their patients' biopsies for cross-source analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull, spark_partition_id

from histolake.datasets import CASE_COLUMNS
from histolake.functions.columns import quote
from histolake.lake import Lake, RunSummary
from histolake.operators.dedup import deduplicate_by_key
from histolake.operators.frames import observe_metrics
from histolake.operators.joins import salted_join
from histolake.operators.repair import non_finite_to_null
from histolake.plans.clinical.cases import filter_labelled_cases, raw_cases
from histolake.plans.genomics.samples import Cohort, raw_samples

LINKED_TABLE = "curated/clinical_genomics"

_CATEGORY_COLUMNS = ("country", "molecular_subtype")


def join_samples_to_cases(
    lake: Lake, cases: DataFrame, samples: DataFrame
) -> RunSummary:
    """Join each raw sample to its patient's first raw case, if diagnosed, and write the result.

    The table includes all measures and features, with NaN and infinity replaced by null. The join
    is salted to handle skew from placeholder patient IDs with very many samples.
    """
    with lake.run("clinical_genomics_link") as summary:
        cases_with_id = cases.filter(isnotnull("id")).selectExpr(
            "row_no", *CASE_COLUMNS
        )
        patients = filter_labelled_cases(
            deduplicate_by_key(cases_with_id, "id", ["row_no"])
        )

        samples = samples.filter(isnotnull("patient_id"))
        cohort = Cohort.of_raw(samples)
        dtypes = dict(samples.dtypes)
        sample_rows = cohort.rows.select(
            "sample_id", "patient_id", *_CATEGORY_COLUMNS, "features"
        )
        # Duplicates share the join key, so deduplicate after the join has co-located them.
        joined = salted_join(
            sample_rows,
            patients.withColumnRenamed("id", "patient_id"),
            "patient_id",
            spread_by=["sample_id", spark_partition_id()],
            key_counts=samples.groupBy("patient_id").count(),
        ).dropDuplicates(["patient_id", "sample_id"])
        joined, observation = observe_metrics(joined, final_rows=count("*"))
        features = (
            f"cast(features[{index}] AS {dtypes[name]}) AS {quote(name)}"
            for index, name in enumerate(cohort.features)
        )
        lake.write(
            non_finite_to_null(joined.selectExpr("* EXCEPT (features)", *features)),
            LINKED_TABLE,
        )
        summary.update(observation.get)
        return summary


def clinical_genomics_integration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the joined table and return each sample's case, diagnosis and three key measurements."""
    lake = Lake.for_query(spark)
    join_samples_to_cases(
        lake, raw_cases(spark, data_dir), raw_samples(spark, data_dir)
    )
    value_columns = ("radius_mean", "concave_points_worst", "esr1_expr")
    return lake.read(LINKED_TABLE).select(
        "sample_id",
        "patient_id",
        "row_no",
        "diagnosis",
        *_CATEGORY_COLUMNS,
        *value_columns,
    )
