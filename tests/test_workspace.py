"""Tests for checkpointing and shuffle file cleanup."""

import time
from pathlib import Path

from pyspark.sql import functions as F

from cartatlas.workspace import (
    SHUFFLE_CLEANUP_SETTING,
    materialize,
    materialize_with_metrics,
)
from tests.support import assert_same_rows

COUNTS = [(key, 100) for key in range(10)]


def shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).rglob("shuffle_*.data")
    }


def wait_until(condition, timeout_seconds: float = 20) -> bool:
    deadline = time.monotonic() + timeout_seconds
    while not condition() and time.monotonic() < deadline:
        time.sleep(0.05)
    return condition()


def create_grouped_counts_df(spark):
    return spark.range(1000).groupBy(F.col("id") % 10).count()


def test_checkpoint_removes_shuffle_files_while_source_is_still_referenced(spark):
    initial_files = shuffle_files(spark)
    source_df = create_grouped_counts_df(spark)
    materialized_df, (observed_df, metrics) = materialize(
        source_df
    ), materialize_with_metrics(source_df, total=F.sum("count"))
    assert wait_until(lambda: shuffle_files(spark) <= initial_files)
    assert metrics == {"total": 1000}
    for df in (materialized_df, observed_df, source_df):
        assert_same_rows(df, COUNTS)


def test_checkpoint_preserves_shuffle_files_and_config_of_other_queries(spark):
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    initial_files = shuffle_files(spark)
    source_df = create_grouped_counts_df(spark)
    source_df.collect()
    source_shuffle_files = shuffle_files(spark) - initial_files
    materialize(source_df)
    assert source_shuffle_files
    assert wait_until(
        lambda: shuffle_files(spark) - initial_files == source_shuffle_files
    )
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_setting
