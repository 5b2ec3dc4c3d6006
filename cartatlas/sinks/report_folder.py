"""Report tables stored as Parquet in a shared folder and queryable by name in Spark SQL."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cartatlas.sinks.catalog import AS_VIEW, register_table
from cartatlas.sinks.files import Folder
from cartatlas.sinks.report_store import CommitReceipt, ReportStore, ReportTable
from cartatlas.sinks.row_changes import (
    ChangeCounts,
    apply_requests,
    get_last_assigned_id,
)
from cartatlas.sinks.versioned import VersionedTable


class _Batch(NamedTuple):
    target: VersionedTable
    parts: list[str]
    first_id: int
    last_id: int


class FolderReportStore(ReportStore):
    """Report store backed by versioned tables, with receipts recorded in their commit metadata."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def _open(self, table: ReportTable) -> VersionedTable:
        columns = ", ".join(
            f"{name} {data_type}" for name, data_type in table.columns.items()
        )
        return VersionedTable(
            self._spark, f"{self._folder}/{table.name}", f"id bigint, {columns}"
        )

    @contextmanager
    def staged(
        self, table: ReportTable, df: DataFrame, run_id: str
    ) -> Iterator[_Batch]:
        target = self._open(table)
        observation = Observation()
        last_id = target.notes.get("last_id", 0)
        parts = target.stage(
            df.withColumn("id", F.col("place") + last_id).observe(
                observation, F.count("*").alias("n")
            )
        )
        yield _Batch(target, parts, last_id + 1, last_id + observation.get["n"])

    def publish(
        self, table: ReportTable, batch: _Batch, run_id: str, attempt: int
    ) -> CommitReceipt:
        if f"run:{run_id}" in batch.target.notes:
            raise ValueError(
                f"Run {run_id} has already stored its rows in {table.name}."
            )
        receipt = CommitReceipt(attempt, batch.first_id, batch.last_id)
        metadata = {
            "last_id": batch.last_id,
            f"run:{run_id}": asdict(receipt),
            **AS_VIEW,
        }
        batch.target.commit(batch.target.parts + batch.parts, metadata)
        batch.target.merge_writes()
        register_table(batch.target, table.name)
        return receipt

    def apply(
        self, table: ReportTable, requests: DataFrame, batch_id: str
    ) -> ChangeCounts:
        target = self._open(table)
        counts = apply_requests(target, requests, batch_id, notes=AS_VIEW)
        register_table(target, table.name)
        return counts

    def restore(self, table: ReportTable, parquet_path: str) -> None:
        """Commit an archived copy as the table's next version, preserving its ids. The archive is never modified."""
        target = self._open(table)
        archive_paths = [Folder(self._spark, parquet_path).path]
        last_id = get_last_assigned_id(
            target, target.read(archive_paths).agg(F.max("id")).first()[0]
        )
        target.commit(archive_paths, {"last_id": last_id, **AS_VIEW})
        register_table(target, table.name)

    def receipt(self, table: ReportTable, run_id: str) -> CommitReceipt | None:
        run_metadata = self._open(table).notes.get(f"run:{run_id}")
        return CommitReceipt(**run_metadata) if run_metadata else None

    def read(
        self, table: ReportTable, receipt: CommitReceipt | None = None
    ) -> DataFrame:
        df = self._open(table).read()
        return (
            df.filter(F.col("id").between(receipt.first_id, receipt.last_id))
            if receipt
            else df
        )
