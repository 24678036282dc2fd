"""Build the dashboard tables and BI extracts for all three datasets from the input tables.

Datasets are processed independently, so a failure in one is logged and doesn't affect the others.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from histolake.lake import SKIPPED, Lake, RunSummary
from histolake.operators.frames import create_local_df
from histolake.plans.clinical import presentation as clinical
from histolake.plans.clinical.cleanse import cleanse_input_cases
from histolake.plans.genomics import presentation as genomics
from histolake.plans.genomics.cleanse import cleanse_input_samples
from histolake.plans.images import presentation as images
from histolake.plans.images.cleanse import cleanse_input_images
from histolake.plans.pipeline import Job, JobsFailed, run_jobs, select_jobs

_CLEANSE_FUNCTIONS = {
    "clinical": cleanse_input_cases,
    "genomics": cleanse_input_samples,
    "images": cleanse_input_images,
}
_EXTRACTS = {
    "clinical_export": clinical.EXTRACTS,
    "genomics_export": genomics.EXTRACTS,
    "image_export": images.EXTRACTS,
}


def publish(lake: Lake, data_dir: str, stage: str) -> dict[str, RunSummary]:
    """Cleanse the three raw input tables into the lake, then run one downstream stage on each."""

    def bind_input(job: Job) -> Job:
        if job.stage != "cleanse":
            return job
        return job._replace(
            run=partial(_CLEANSE_FUNCTIONS[job.dataset], data_dir=data_dir)
        )

    return run_jobs(lake, [bind_input(job) for job in select_jobs(["cleanse", stage])])


def dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tables for all three dashboard tabs and return the clustered genomic points."""
    lake = Lake.for_query(spark)
    summaries = publish(lake, data_dir, "dashboard")
    if not lake.has(genomics.DASHBOARD_POINTS):
        raise JobsFailed(summaries)
    return lake.read(genomics.DASHBOARD_POINTS)


def bi_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five CSV extracts and return the row count from reading each one back.

    The count is 0 for an empty dataset and null for a failed one.
    """
    summaries = publish(Lake.for_query(spark), data_dir, "export")

    def get_row_count(job: str, extract: str) -> int | None:
        summary = summaries.get(job, {})
        return (
            0
            if summary.get("status") == SKIPPED
            else summary.get("extracts", {}).get(extract)
        )

    rows = [
        (name, get_row_count(job, name))
        for job, names in _EXTRACTS.items()
        for name in names
    ]
    return create_local_df(spark, rows, "extract_name string, row_count bigint")
