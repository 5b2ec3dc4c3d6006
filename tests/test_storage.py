"""Test versioned tables, catalog tables and the shared folder."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from cartatlas.sinks.catalog import StagedTableLoad
from cartatlas.sinks.exports import export
from cartatlas.sinks.versioned import VersionedTable, publish
from cartatlas.workspace import CHECKPOINT_SETTING, new_scratch_path, get_shared_folder
from tests.support import assert_same_rows, create_df, stopping

SCHEMA = "day int, label string"


def create_failing_df(spark):
    """Create a DataFrame with eight partitions, of which only the last fails when evaluated."""
    label = F.when(F.col("id") == 79, F.raise_error("lost")).otherwise("new")
    return spark.range(80, numPartitions=8).select(
        F.col("id").cast("int").alias("day"), label.alias("label")
    )


def test_appends_overwrites_and_metadata_persist_after_reopening(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, SCHEMA)
    assert table.read().collect() == []
    table.append(create_df(spark, [(1, "a")], SCHEMA), {"first": 1, "last": 1})
    table.append(create_df(spark, [(2, "b")], SCHEMA), {"last": 2})
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("day = 2"))

    reopened = VersionedTable(spark, tmp_path)
    assert_same_rows(reopened.read(), [(2, "b")])
    assert reopened.notes == {"first": 1, "last": 2}
    assert_same_rows(snapshot_df, [(1, "a"), (2, "b")])
    assert len(reopened.unused_paths()) == 2


def test_failed_and_uncommitted_writes_are_not_visible(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, SCHEMA)
    table.append(create_df(spark, [(1, "old")], SCHEMA))
    with pytest.raises(Exception, match="lost"):
        table.append(create_failing_df(spark))
    table.stage(create_df(spark, [(2, "never committed")], SCHEMA))
    assert_same_rows(VersionedTable(spark, tmp_path).read(), [(1, "old")])


def test_rejects_conflicting_commit_from_stale_writer(spark, tmp_path):
    first_writer = VersionedTable(spark, tmp_path, SCHEMA)
    stale_writer = VersionedTable(spark, tmp_path, SCHEMA)
    first_writer.append(create_df(spark, [(1, "faster")], SCHEMA))
    with pytest.raises(FileExistsError):
        stale_writer.append(create_df(spark, [(1, "slower")], SCHEMA))
    assert_same_rows(VersionedTable(spark, tmp_path).read(), [(1, "faster")])


def test_partition_overwrite_preserves_files_in_other_partitions(spark, tmp_path):
    table = VersionedTable(spark, tmp_path / "with space", SCHEMA, split_by="day")
    table.append(create_df(spark, [(1, "a"), (2, "b"), (None, "c")], SCHEMA))
    unchanged_parts = table.parts_of([1])
    table.replace_splits(create_df(spark, [(2, "x"), (3, "y")], SCHEMA))
    assert_same_rows(table.read(), [(1, "a"), (2, "x"), (3, "y"), (None, "c")])
    assert_same_rows(table.read(unchanged_parts), [(1, "a")])
    assert table.parts_of([1]) == unchanged_parts


def test_publish_overwrites_existing_data(spark, tmp_path):
    publish(create_df(spark, [(1, "a"), (2, "b")], SCHEMA), tmp_path, split_by="day")
    assert_same_rows(
        publish(create_df(spark, [(None, "c")], SCHEMA), tmp_path, split_by="day"),
        [(None, "c")],
    )


def test_parquet_reader_sees_only_latest_successful_export(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    rows = [(2, "b"), (None, "c")]
    export(create_df(spark, [(1, "a"), (2, "b")], SCHEMA), output_dir, "day")
    assert_same_rows(export(create_df(spark, rows, SCHEMA), output_dir, "day"), rows)
    with pytest.raises(Exception, match="lost"):
        export(create_failing_df(spark), output_dir, "day")
    assert_same_rows(spark.read.parquet(output_dir).select("day", "label"), rows)
    assert len(list(tmp_path.glob("_out.before-*"))) == 1
    with pytest.raises(ValueError, match="not an earlier export"):
        export(create_df(spark, rows, SCHEMA), str(tmp_path), "day")


def test_compaction_limits_part_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("cartatlas.sinks.versioned._WRITES_PER_MERGE", 3)
    part_counts = []
    for day in range(10):
        table = VersionedTable(spark, tmp_path, SCHEMA)
        table.append(create_df(spark, [(day, "a")], SCHEMA))
        table.merge_writes()
        part_counts.append(len(table.parts))
    assert part_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert_same_rows(
        VersionedTable(spark, tmp_path).read(), [(day, "a") for day in range(10)]
    )


def test_opening_missing_table_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, tmp_path)


def test_catalog_table_is_replaced_only_by_complete_load(spark, tmp_path):
    tmp_path = tmp_path / "it's here"
    StagedTableLoad(
        create_df(spark, [(1, "first")], SCHEMA), "published", tmp_path
    ).publish()
    StagedTableLoad(
        create_df(spark, [(2, "second")], SCHEMA), "published", tmp_path
    ).publish()
    with stopping(before_commit=1):
        StagedTableLoad(
            create_df(spark, [(3, "stopped")], SCHEMA), "published", tmp_path
        ).publish()
    with pytest.raises(Exception, match="lost"):
        StagedTableLoad(create_failing_df(spark), "published", tmp_path)
    assert_same_rows(spark.sql("SELECT * FROM published"), [(2, "second")])


def test_staged_load_rejects_managed_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("managed")
    with pytest.raises(ValueError, match="not an external table"):
        StagedTableLoad(spark.range(1), "managed", tmp_path)
    assert spark.table("managed").count() == 3


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert Path(new_scratch_path(spark, "work")).parent == Path(
        spark.conf.get(CHECKPOINT_SETTING)
    )


def create_unconfigured_session(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(create_unconfigured_session(master))


def test_local_session_defaults_to_temporary_checkpoint_dir():
    session = create_unconfigured_session("local[2]")
    checkpoint_dir = get_shared_folder(session)
    assert Path(urlparse(checkpoint_dir).path).is_dir()
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)
