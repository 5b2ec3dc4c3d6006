"""Plain Parquet exports that can be read without this library."""

import math
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from cartatlas.sinks.files import Folder
from cartatlas.workspace import configured

_MARKER_FILE = "_EXPORT"
_PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def _half_partition_size_settings(spark: SparkSession) -> dict[str, str]:
    """Return a config override that halves the session's advisory shuffle partition size."""
    as_bytes = (
        spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    )
    return {
        _PARTITION_SIZE_SETTING: str(
            math.ceil(as_bytes(spark.conf.get(_PARTITION_SIZE_SETTING)) / 2)
        )
    }


def export(
    df: DataFrame, folder: str, split_by: str, *, gathered: bool = False
) -> DataFrame:
    """Overwrite `folder` with `df`, partitioned by `split_by`, and return the exported data.

    Data is written to a sibling staging directory and then renamed, so a failed write leaves the target unchanged.
    A previous export is backed up as ``_NAME.before-ID`` in the parent folder. Raises ValueError if the target is
    non-empty and is not a previous export.

    Set `gathered` to skip the shuffle if `df` was already rebalanced by `split_by` before its rows were widened.
    Spark sizes tasks by shuffle bytes, so the advisory partition size is halved to leave room for the added data.
    """
    spark = df.sparkSession
    target = Folder(df.sparkSession, folder)
    if (existing_names := target.names(".")) and _MARKER_FILE not in existing_names:
        raise ValueError(f"{folder} holds files that are not an earlier export.")
    parent_path, name = posixpath.split(target.path)
    parent = Folder(spark, parent_path)
    export_id = uuid.uuid4().hex
    staging_dir = f"_{name}.draft-{export_id}"
    rebalanced_df = df if gathered else df.hint("rebalance", split_by)
    with configured(spark, _half_partition_size_settings(spark) if gathered else {}):
        rebalanced_df.write.parquet(
            f"{parent.path}/{staging_dir}", partitionBy=split_by
        )
    parent.create_text(f"{staging_dir}/{_MARKER_FILE}", export_id)
    if parent.has(name):
        parent.rename(name, f"_{name}.before-{export_id}")
    parent.rename(staging_dir, name)
    return spark.read.schema(df.schema).parquet(target.path).select(*df.columns)
