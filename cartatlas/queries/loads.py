"""Purchase ingestion, validation and data quality queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartatlas.jobs.purchase_loads import (
    DailySummary,
    ValidatedLoad,
    merge_delivery,
    open_history,
)
from cartatlas.operators.tallies import with_spend
from cartatlas.plans import quality
from cartatlas.queries import inputs
from cartatlas.sinks.versioned import publish
from cartatlas.sources.purchases import read_purchase_files
from cartatlas.sources.tables import read_table, table_path
from cartatlas.workspace import new_scratch_path


def purchases_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivery's CSV files into typed rows without failing on malformed lines."""
    return read_purchase_files(spark, inputs.prepare_delivery_files(spark, data_dir))


def purchases_validated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery into a table partitioned by day, quarantine invalid lines, and reconcile all input lines."""
    loader = ValidatedLoad(spark, new_scratch_path(spark, "validated"))
    loader.load(read_table(spark, data_dir, "purchase_lines"))
    return loader.account()


def purchases_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated copy of the history, with each event's occurrence count and earliest arrival time."""
    return publish(
        quality.deduplicate_events(inputs.purchases(spark, data_dir)),
        new_scratch_path(spark, "events"),
    )


def delivery_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivery into a copy of the history, inserting only new events; return the inserted rows."""
    history = open_history(spark, new_scratch_path(spark, "history"))
    history.start_from(table_path(data_dir, "purchases"))
    return merge_delivery(history, inputs.read_delivery(spark, data_dir))


def daily_sales_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history's daily category summary, then incrementally refresh the days affected by the delivery."""
    summary = DailySummary(spark, new_scratch_path(spark, "daily-sales"))
    summary.add(inputs.purchases(spark, data_dir), "history")
    summary.add(inputs.read_delivery(spark, data_dir), "latest")
    daily_sales = with_spend(summary.table.read())
    return daily_sales.withColumn(
        "is_refreshed", F.col("delivery_id") == "latest"
    ).drop("delivery_id")


def purchases_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, invalid, valid and distinct values of the five purchase fields."""
    return quality.profile_purchases(inputs.purchases(spark, data_dir))


def arrival_delay_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival delays per sale date, to determine when a daily report can be considered complete."""
    return quality.arrival_delays(inputs.purchases(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases that cost over twenty times their product's median price."""
    return quality.price_outliers(inputs.purchases(spark, data_dir))
