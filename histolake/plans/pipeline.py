"""Registry of the lake's batch jobs, and the entry point that runs them in dependency order."""

import inspect
import logging
from collections.abc import Callable, Collection, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from histolake.lake import FAILED, Lake, RunSummary
from histolake.operators.forest import MAX_DEPTH
from histolake.plans.clinical.cleanse import cleanse_cases
from histolake.plans.clinical.diagnosis import TRAINING_TABLE, curate_training_set
from histolake.plans.clinical.ingest import ingest_cases
from histolake.plans.clinical.presentation import (
    build_clinical_tab,
    chart_cases,
    export_cases,
)
from histolake.plans.clinical.reports import report_cases
from histolake.plans.genomics.anomalies import curate_anomalies
from histolake.plans.genomics.cleanse import cleanse_samples
from histolake.plans.genomics.clusters import CLUSTER_TABLE, curate_clusters
from histolake.plans.genomics.ingest import ingest_samples
from histolake.plans.genomics.presentation import (
    build_genomics_tab,
    chart_samples,
    export_samples,
)
from histolake.plans.genomics.reports import report_samples
from histolake.plans.images.cleanse import cleanse_images
from histolake.plans.images.features import curate_features
from histolake.plans.images.ingest import ingest_images
from histolake.plans.images.lesions import measure_lesions
from histolake.plans.images.presentation import (
    build_image_tab,
    chart_images,
    export_images,
)
from histolake.plans.images.reports import report_images
from histolake.session import run_concurrently
from histolake.sources.landing import Landing, PackedLanding

log = logging.getLogger(__name__)


class Job(NamedTuple):
    """A pipeline step for one dataset. Ingest runs first, then cleanse, then the rest concurrently."""

    name: str
    dataset: str
    stage: str
    run: Callable[..., RunSummary]


JOBS = (
    Job("clinical_ingest", "clinical", "ingest", ingest_cases),
    Job("clinical_cleanse", "clinical", "cleanse", cleanse_cases),
    Job("clinical_curate", "clinical", "curate", curate_training_set),
    Job("clinical_report", "clinical", "report", report_cases),
    Job("clinical_figures", "clinical", "figures", chart_cases),
    Job("clinical_dashboard", "clinical", "dashboard", build_clinical_tab),
    Job("clinical_export", "clinical", "export", export_cases),
    Job("genomics_ingest", "genomics", "ingest", ingest_samples),
    Job("genomics_cleanse", "genomics", "cleanse", cleanse_samples),
    Job("genomics_clusters", "genomics", "curate", curate_clusters),
    Job("genomics_anomalies", "genomics", "curate", curate_anomalies),
    Job("genomics_report", "genomics", "report", report_samples),
    Job("genomics_figures", "genomics", "figures", chart_samples),
    Job("genomics_dashboard", "genomics", "dashboard", build_genomics_tab),
    Job("genomics_export", "genomics", "export", export_samples),
    Job("image_ingest", "images", "ingest", ingest_images),
    Job("image_cleanse", "images", "cleanse", cleanse_images),
    Job("image_report", "images", "report", report_images),
    Job("image_figures", "images", "figures", chart_images),
    Job("image_dashboard", "images", "dashboard", build_image_tab),
    Job("image_export", "images", "export", export_images),
    Job("image_features", "images", "pixels", curate_features),
    Job("image_lesions", "images", "pixels", measure_lesions),
)
DATASETS = ("clinical", "genomics", "images")
CURATED_TABLES = {"clinical": TRAINING_TABLE, "genomics": CLUSTER_TABLE}


class JobsFailed(RuntimeError):
    """Raised when jobs fail, after all jobs that don't depend on them have run."""

    def __init__(self, summaries: dict[str, RunSummary]):
        self.summaries = summaries
        failed_runs = (run for run in summaries.values() if run["status"] == FAILED)
        super().__init__(
            "; ".join(f"{run['job']}: {run['error_message']}" for run in failed_runs)
        )


def select_jobs(selectors: Collection[str] = ()) -> list[Job]:
    """Return the jobs whose name, dataset or stage matches a selector, or all jobs by default."""
    unknown = set(selectors) - {
        name for job in JOBS for name in (job.name, job.dataset, job.stage)
    }
    if unknown:
        raise ValueError(
            f"no job, dataset or stage is called {', '.join(sorted(unknown))}"
        )
    return [
        job
        for job in JOBS
        if not selectors or {job.name, job.dataset, job.stage} & set(selectors)
    ]


def run_lake(
    lake: Lake,
    landing: Landing | None,
    selectors: Collection[str] = (),
    force: bool = False,
    excluded: Collection[str] = (),
    max_depth: int = MAX_DEPTH,
) -> dict[str, RunSummary]:
    """Run the selected jobs (all by default), then raise ``JobsFailed`` if any failed.

    A run can be interrupted and restarted at any point: completed raw tables are kept unless
    ``force`` is set, and all downstream layers are overwritten. The ``excluded`` columns are left
    out of all genomics models, and ``max_depth`` limits tree depth in the diagnosis forest.
    """
    jobs = select_jobs(selectors)
    if landing is None and any(job.stage in ("ingest", "pixels") for job in jobs):
        raise ValueError("ingest and pixel jobs need a landing zone")
    lake.check_writable()
    options = {
        "landing": landing,
        "force": force,
        "excluded": excluded,
        "max_depth": max_depth,
    }

    def bind_options(job: Job) -> Job:
        accepted_params = options.keys() & inspect.signature(job.run).parameters.keys()
        return job._replace(
            run=partial(job.run, **{name: options[name] for name in accepted_params})
        )

    summaries = run_jobs(lake, [bind_options(job) for job in jobs])
    if any(summary["status"] == FAILED for summary in summaries.values()):
        raise JobsFailed(summaries)
    return summaries


def run_jobs(lake: Lake, jobs: Sequence[Job]) -> dict[str, RunSummary]:
    """Process the datasets concurrently. A failure is logged and blocks only downstream jobs."""

    def run_dataset(dataset: str) -> list[RunSummary]:
        dataset_jobs = [job for job in jobs if job.dataset == dataset]
        upstream = [job for job in dataset_jobs if job.stage in ("ingest", "cleanse")]
        summaries = []
        for job in upstream:
            summaries.append(_try_run_job(lake, job))
            raw_table_missing = job.stage == "ingest" and not lake.has(f"raw/{dataset}")
            if summaries[-1]["status"] == FAILED or raw_table_missing:
                return summaries
        downstream = (
            partial(_try_run_job, lake, job)
            for job in dataset_jobs
            if job not in upstream
        )
        return summaries + run_concurrently(lake.spark, *downstream)

    results = run_concurrently(
        lake.spark, *(partial(run_dataset, name) for name in DATASETS)
    )
    return {summary["job"]: summary for summaries in results for summary in summaries}


def count_rows_by_layer(lake: Lake) -> DataFrame:
    """Count rows in each dataset's raw, cleanse and curated tables. Missing tables count as 0."""
    tables = {
        (name, layer): f"{layer}/{name}"
        for name in DATASETS
        for layer in ("raw", "cleanse")
    }
    tables |= {(name, "curated"): table for name, table in CURATED_TABLES.items()}

    def count_rows(dataset: str, layer: str) -> DataFrame:
        table = tables[dataset, layer]
        df = lake.read(table) if lake.has(table) else lake.spark.range(0)
        return df.select(lit(dataset), lit(layer), count("*"))

    counts = reduce(DataFrame.union, (count_rows(*key) for key in tables))
    return counts.toDF("dataset", "layer", "row_count")


def lake_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from landing zone to reports and extracts, and return row counts by layer."""
    lake = Lake.for_query(spark)
    stages = ("ingest", "cleanse", "curate", "report", "export")
    run_lake(lake, PackedLanding(spark, data_dir), stages)
    return count_rows_by_layer(lake)


def _try_run_job(lake: Lake, job: Job) -> RunSummary:
    try:
        return job.run(lake)
    except Exception as error:
        log.exception("%s failed", job.name)
        return RunSummary(job=job.name, status=FAILED, error_message=str(error))
