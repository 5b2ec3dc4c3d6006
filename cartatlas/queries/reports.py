"""End-to-end report jobs that read input files, then store and print top-ten rankings."""

from pyspark.sql import DataFrame, SparkSession

from cartatlas.jobs.reports import (
    CATEGORY_REPORT,
    COUNTRY_REPORT,
    PRODUCT_REPORT,
    Report,
    ReportRun,
    union_reports,
)
from cartatlas.queries import inputs
from cartatlas.sinks.session_store import get_report_store


def sales_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and print all three reports from the delivery and the geography file; return the inserted rows."""
    run = ReportRun(get_report_store(spark))
    run.execute_on_files(
        spark,
        inputs.prepare_delivery_files(spark, data_dir),
        inputs.prepare_geography_files(spark, data_dir),
    )
    inserted_rows = union_reports(run.stored_rows)
    return inserted_rows.select(
        "report", "id", "category", "title", "country_id", "sales_count", "total"
    )


def _run_single_report(spark: SparkSession, report: Report, *paths: str) -> DataFrame:
    run = ReportRun(get_report_store(spark), [report])
    run.execute_on_files(spark, *paths)
    return run.stored_rows(report)


def category_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delivery's ten most purchased categories to sales_by_category; return the inserted rows."""
    return _run_single_report(
        spark, CATEGORY_REPORT, inputs.prepare_delivery_files(spark, data_dir)
    )


def product_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each category's ten most purchased products to sales_by_product; return the inserted rows."""
    return _run_single_report(
        spark, PRODUCT_REPORT, inputs.prepare_delivery_files(spark, data_dir)
    )


def country_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the ten countries that spent most to sales_total_by_country; return the rows added."""
    paths = inputs.prepare_delivery_files(
        spark, data_dir
    ), inputs.prepare_geography_files(spark, data_dir)
    return _run_single_report(spark, COUNTRY_REPORT, *paths)
