"""Scratch storage and checkpointing for intermediate data.

Everything is written to the shared directory configured in ``spark.checkpoint.dir``, so that results survive
executor loss.
"""

import atexit
import math
import posixpath
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
TABLE_FOLDER_SETTING = "spark.cartatlas.tableFolder"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_ROWS_PER_TASK = 400_000


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Falls back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or posixpath.dirname(
        checkpoint_dir or ""
    )
    if not shared_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        temp_dir = tempfile.mkdtemp(prefix="cartatlas-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        shared_dir = Path(temp_dir).as_uri()
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def table_folder(spark: SparkSession) -> str:
    """Return the configured directory for persistent tables, defaulting to ``tables`` in the shared directory."""
    return (
        spark.conf.get(TABLE_FOLDER_SETTING, None)
        or f"{get_shared_folder(spark).rstrip('/')}/tables"
    ).rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them when the context exits."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Return an equivalent DataFrame whose shuffle files are cleaned up after execution.

    Spark reads the setting when a DataFrame is created, so it is only overridden for that call.
    """
    conf = df.sparkSession.conf
    if conf.get(SHUFFLE_CLEANUP_SETTING).lower() == "true":
        return df.select("*")
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return df.select("*")
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, "false")


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once into a reliable checkpoint, truncating its lineage.

    Upstream shuffle files are never read again, so they are cleaned up immediately rather than at a later garbage
    collection. A multi-step job therefore needs disk space only for its largest step, not for all steps combined.
    """
    get_shared_folder(df.sparkSession)
    return _with_shuffle_cleanup(df).checkpoint()


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `df` and compute the named global aggregates in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized_df, observation.get


def estimate_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return a partition count high enough to use all cores and keep each partition small enough to fit in memory."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / _ROWS_PER_TASK)
    )


def materialize_with_partitioning(df: DataFrame) -> DataFrame:
    """Checkpoint `df`, preserving its partitioning and sort order for downstream joins and aggregations.

    AQE is disabled because checkpointing an adaptive plan loses both.
    """
    with configured(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return materialize(df)
