"""Spark session setup and the shared directory for checkpoints and intermediate results."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from histolake.sources import storage

SHARED_DIR_SETTING = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.app.name": "histolake",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of each expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs in a run share a lot of generated code, exceeding the default cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_shared_dir_lock = threading.Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also run on any other session."""
    return SparkSession.builder.config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    ).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def ensure_shared_dir(spark: SparkSession) -> str:
    """Set up the directory shared by all executors for checkpointing, and return its path.

    On a cluster, ``spark.checkpoint.dir`` must be set. In local mode it is optional and defaults
    to a temporary directory.
    """
    sc = spark.sparkContext
    with _shared_dir_lock:
        shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
        if not shared_dir:
            if not is_local(spark):
                raise ValueError(
                    f"set {SHARED_DIR_SETTING} to a folder all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="histolake-")
        if not (sc.getCheckpointDir() or "").startswith(
            storage.qualify_path(spark, shared_dir)
        ):
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{ensure_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in a thread pool so that their Spark jobs share the cluster.

    Results are returned in input order. All steps finish before any error is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
