"""Compute, store and print the three top-N reports sequentially."""

import itertools
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cartatlas.operators.ordering import with_global_row_number
from cartatlas.operators.ranking import DEFAULT_TOP_N, ranking_order, top_n
from cartatlas.operators.subnet_index import CountryIndex
from cartatlas.operators.tallies import (
    merge_sales_aggregates,
    aggregate_sales_by_grouping_sets,
    with_spend,
)
from cartatlas.plans import sales
from cartatlas.sinks.report_store import (
    CATEGORY_TABLE,
    COUNTRY_TABLE,
    PRODUCT_TABLE,
    ReportStore,
    ReportTable,
)
from cartatlas.sources import geography
from cartatlas.sources.purchases import read_purchase_files


@dataclass(frozen=True)
class Report:
    """Report definition. `rank` turns sales aggregated by `keys` and geography lines into ranked rows for `table`."""

    name: str
    heading: str
    table: ReportTable
    keys: tuple[str, ...]
    rank: Callable[[DataFrame, DataFrame | None, int], DataFrame]
    describe: Callable[[Iterator[Row]], Iterator[str]]


def _rank_categories(
    tallies: DataFrame, _geo_lines: DataFrame | None, top: int
) -> DataFrame:
    return top_n(tallies.drop("cents"), ranking_order("sales_count", "category"), top)


def _rank_products(
    tallies: DataFrame, _geo_lines: DataFrame | None, top: int
) -> DataFrame:
    ranked = sales.rank_top_products(tallies, top).withColumnsRenamed(
        {"good": "title", "place": "place_in_category"}
    )
    return with_global_row_number(
        ranked, [F.asc_nulls_last("category"), "place_in_category"]
    )


def _rank_countries(
    tallies: DataFrame, geo_lines: DataFrame | None, top: int
) -> DataFrame:
    geolocated = CountryIndex(geography.parse_blocks(geo_lines)).located(
        tallies, tallied=True
    )
    totals = with_spend(merge_sales_aggregates(geolocated, "country_id"))
    ranked = top_n(totals, ranking_order("spend", "country_id"), top)
    return ranked.selectExpr("string(country_id)", "spend AS total", "place")


def _format_label(name: str | None) -> str:
    return "(none)" if name is None else name


def _format_categories(rows: Iterator[Row]) -> Iterator[str]:
    for rank, row in enumerate(rows, start=1):
        yield f"{rank:4}. {_format_label(row.category)}: {row.sales_count}"


def _format_products(rows: Iterator[Row]) -> Iterator[str]:
    for category, products in itertools.groupby(rows, key=lambda row: row.category):
        yield f"  {_format_label(category)}"
        for rank, row in enumerate(products, start=1):
            yield f"{rank:6}. {_format_label(row.title)}: {row.sales_count}"


def _format_countries(rows: Iterator[Row]) -> Iterator[str]:
    for rank, row in enumerate(rows, start=1):
        yield f"{rank:4}. {row.country_id}: {row.total:.2f}"


CATEGORY_REPORT = Report(
    "category",
    "Most purchased categories",
    CATEGORY_TABLE,
    ("category",),
    _rank_categories,
    _format_categories,
)
PRODUCT_REPORT = Report(
    "product",
    "Most purchased goods",
    PRODUCT_TABLE,
    ("category", "good"),
    _rank_products,
    _format_products,
)
COUNTRY_REPORT = Report(
    "country",
    "Countries that spent most",
    COUNTRY_TABLE,
    ("ip",),
    _rank_countries,
    _format_countries,
)
ALL_REPORTS = (CATEGORY_REPORT, PRODUCT_REPORT, COUNTRY_REPORT)


@dataclass(frozen=True)
class ReportRun:
    """A resumable run of one or more reports. Rerunning with the same `run_id` writes only the missing reports."""

    store: ReportStore
    reports: Sequence[Report] = ALL_REPORTS
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    top: int = DEFAULT_TOP_N

    def execute_on_files(
        self,
        spark: SparkSession,
        purchases_path: str,
        geography_path: str | None = None,
    ) -> None:
        """Run the reports on purchase CSV files. The country report also requires a geography file."""
        geo_lines = (
            geography.read_geography_files(spark, geography_path)
            if geography_path
            else None
        )
        self.execute(read_purchase_files(spark, purchases_path), geo_lines)

    def execute(self, purchases: DataFrame, geo_lines: DataFrame | None = None) -> None:
        """Store and print the reports in order, scanning the purchases once.

        Each table write is atomic. On failure, earlier reports stay committed, later ones are skipped and the error
        propagates. Attempt numbers come from the write receipts, so attempts that wrote nothing are not counted.
        """
        if COUNTRY_REPORT in self.reports and geo_lines is None:
            raise ValueError("The country report needs geography lines.")
        receipts = {
            report.name: self.store.receipt(report.table, self.run_id)
            for report in self.reports
        }
        attempt = 1 + max(
            (receipt.attempt for receipt in receipts.values() if receipt), default=0
        )
        pending = {
            report.name: report.keys
            for report in self.reports
            if receipts[report.name] is None
        }
        aggregates = dict(
            zip(
                pending,
                aggregate_sales_by_grouping_sets(purchases, list(pending.values())),
                strict=True,
            )
        )

        for report in self.reports:
            if report.name in pending:
                rows = report.rank(aggregates[report.name], geo_lines, self.top)
                self.store.append(report.table, rows, self.run_id, attempt)
            sorted_rows = (
                self.stored_rows(report).coalesce(1).sortWithinPartitions("id")
            )
            print(report.heading)
            for line in report.describe(sorted_rows.toLocalIterator()):
                print(line)

    def stored_rows(self, report: Report) -> DataFrame:
        """Return the rows that this run wrote to the report's table."""
        receipt = self.store.receipt(report.table, self.run_id)
        if receipt is None:
            raise LookupError(
                f"Run {self.run_id} has not stored the {report.name} report."
            )
        return self.store.read(report.table, receipt)


def union_reports(read_report: Callable[[Report], DataFrame]) -> DataFrame:
    """Union all three reports, adding a `report` name column and filling missing columns with null."""
    report_dfs = (
        read_report(report).select(F.lit(report.name).alias("report"), "*")
        for report in ALL_REPORTS
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        report_dfs,
    )
