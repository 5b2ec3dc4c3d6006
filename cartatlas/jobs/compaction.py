"""Compaction of the small files that continuous ingestion leaves in a date-partitioned table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartatlas.operators.joins import Lookup
from cartatlas.sinks.versioned import VersionedTable

ROWS_PER_FILE = 1_000_000


def get_file_counts(table: VersionedTable) -> DataFrame:
    """Return the `row_count` and `file_count` of each table partition."""
    files = (
        table.read()
        .withColumn("_file", F.input_file_name())
        .groupBy(table.split_by, "_file")
        .count()
    )
    return files.groupBy(table.split_by).agg(
        F.sum("count").alias("row_count"), F.count("*").alias("file_count")
    )


def compact(table: VersionedTable, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Rewrite partitions that have more files than their row count requires, in a single commit.

    Other partitions are left untouched. Large partitions are written with one task per output file.
    Returns the `get_file_counts` result from before compaction.
    """
    target_files = F.ceil(F.col("row_count") / rows_per_file)
    partition_key = F.struct(table.split_by)
    needs_compaction = F.col("file_count") > F.col("_needed")
    stats = Lookup(
        get_file_counts(table)
        .withColumns({"_needed": target_files, "_split": partition_key})
        .drop(table.split_by),
        scattered=F.collect_list(
            F.when(
                needs_compaction,
                F.array(F.col("_split")[table.split_by].cast("string")),
            )
        ),
        files=F.sum(F.when(needs_compaction, F.col("_needed"))),
    )
    if old_parts := table.parts_of(value for [value] in stats.measured["scattered"]):
        row_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index")
        df = stats.join_to(
            table.read(old_parts).withColumns(
                {"_split": partition_key, "_place": row_hash}
            ),
            ["_split"],
        )
        new_parts = table.stage(
            df.repartition(
                stats.measured["files"], table.split_by, F.pmod("_place", "_needed")
            )
        )
        table.commit(table.parts_but(old_parts) + new_parts)
    return stats.rows.select("_split.*", "row_count", "file_count")
