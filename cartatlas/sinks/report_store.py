"""Report table definitions and the interface for their storage backends."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from cartatlas.sinks.row_changes import ChangeCounts


@dataclass(frozen=True)
class ReportTable:
    """A report table's name and schema (column name to Spark type). The store adds the `id` column."""

    name: str
    columns: Mapping[str, str]


CATEGORY_TABLE = ReportTable(
    "sales_by_category", {"category": "string", "sales_count": "bigint"}
)
PRODUCT_TABLE = ReportTable(
    "sales_by_product",
    {"category": "string", "title": "string", "sales_count": "bigint"},
)
COUNTRY_TABLE = ReportTable(
    "sales_total_by_country", {"country_id": "string", "total": "double"}
)


@dataclass(frozen=True)
class CommitReceipt:
    """Record of a run's commit to a table: the successful attempt and the assigned id range."""

    attempt: int
    first_id: int
    last_id: int


class ReportStore(ABC):
    """Base class for report stores. Executors stage the rows, which are then published atomically with a receipt."""

    def append(
        self, table: ReportTable, df: DataFrame, run_id: str, attempt: int
    ) -> CommitReceipt:
        """Append `df` atomically. Rows must have a unique, 1-based `place`; ids are assigned in that order."""
        with self.staged(table, df, run_id) as batch:
            return self.publish(table, batch, run_id, attempt)

    @abstractmethod
    def staged(
        self, table: ReportTable, df: DataFrame, run_id: str
    ) -> AbstractContextManager[Any]:
        """Write `df` to a staging location hidden from readers, and yield a batch for `publish`."""

    @abstractmethod
    def publish(
        self, table: ReportTable, batch: Any, run_id: str, attempt: int
    ) -> CommitReceipt:
        """Atomically commit a staged batch and its receipt."""

    @abstractmethod
    def apply(
        self, table: ReportTable, requests: DataFrame, batch_id: str
    ) -> ChangeCounts:
        """Apply inserts, updates and deletes atomically and idempotently, as in `row_changes.apply_requests`."""

    @abstractmethod
    def receipt(self, table: ReportTable, run_id: str) -> CommitReceipt | None:
        """Return the run's commit receipt, or None if it has not committed to the table."""

    @abstractmethod
    def read(
        self, table: ReportTable, receipt: CommitReceipt | None = None
    ) -> DataFrame:
        """Read the table, including `id`, optionally filtered to a receipt's id range."""
