"""Ingest batches of purchase lines into persistent tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartatlas.functions import money, times
from cartatlas.operators.joins import Lookup
from cartatlas.operators.tallies import merge_sales_aggregates, aggregate_sales
from cartatlas.sinks.versioned import VersionedTable
from cartatlas.sources.purchases import (
    EVENT_FIELDS,
    EVENT_SCHEMA,
    LOADED,
    with_sale_dates,
    validate_purchase_lines,
)
from cartatlas.workspace import materialize, materialize_with_metrics


class ValidatedLoad:
    """Load typed purchases into a date-partitioned table and quarantine lines that fail validation."""

    def __init__(self, spark: SparkSession, folder: str):
        lineage = "line_id bigint, file_name string, file_digest bigint"
        self.loaded = VersionedTable(
            spark,
            f"{folder}/purchases",
            f"{lineage}, {EVENT_SCHEMA}, sale_date date",
            split_by="sale_date",
        )
        self.quarantine = VersionedTable(
            spark,
            f"{folder}/quarantine",
            f"{lineage}, line_text string, outcome string",
        )

    def load(self, lines: DataFrame) -> None:
        """Load complete files idempotently. Each table skips files it already has, so a rerun resumes a partial load.

        Files are identified by name and content hash, so new content under an existing file name is still loaded.
        """
        digest = F.xxhash64(
            F.sum(F.xxhash64("line_text").cast("decimal(38, 0)"))
        ).alias("file_digest")
        validated = validate_purchase_lines(
            Lookup(lines.groupBy("file_name").agg(digest)).join_to(lines, ["file_name"])
        )
        valid_rows = _filter_new_files(
            validated.filter(F.col("outcome") == LOADED), self.loaded
        )
        self.loaded.append(with_sale_dates(valid_rows).hint("rebalance", "sale_date"))
        self.quarantine.append(
            _filter_new_files(
                validated.filter(F.col("outcome") != LOADED), self.quarantine
            )
        )

    def account(self) -> DataFrame:
        """Return the stored line count and first line ID per file and outcome."""
        loaded = self.loaded.read().select(
            "file_name", F.lit(LOADED).alias("outcome"), "line_id"
        )
        return (
            loaded.unionByName(self.quarantine.read().select(loaded.columns))
            .groupBy("file_name", "outcome")
            .agg(
                F.count("*").alias("line_count"),
                F.min("line_id").alias("first_line_id"),
            )
        )


def _filter_new_files(df: DataFrame, table: VersionedTable) -> DataFrame:
    if not table.parts:
        return df
    join_keys = ["file_name", "file_digest"]
    return Lookup(table.read().select(join_keys).distinct()).join_to(
        df, join_keys, "left_anti"
    )


def open_history(spark: SparkSession, folder: str) -> VersionedTable:
    """Open the purchase history table. `first_line_id` is populated for rows added by `merge_delivery`."""
    return VersionedTable(
        spark,
        folder,
        f"{EVENT_SCHEMA}, received_at timestamp_ntz, first_line_id bigint",
    )


def _event_hour() -> Column:
    """Return the event's epoch hour, or -1 for invalid timestamps. There are about a million possible values."""
    return F.when(
        times.is_valid_time("event_ts"), times.period_number("event_ts", times.HOUR)
    ).otherwise(-1)


def find_new_events(incoming: DataFrame, history: DataFrame) -> DataFrame:
    """Return the deduplicated incoming events that are not in the history, each with its `first_line_id`.

    Only history rows from the hours in the batch are shuffled, and partial aggregation deduplicates them first.
    """
    events = materialize(
        incoming.groupBy(*EVENT_FIELDS).agg(F.min("line_id").alias("first_line_id"))
    )
    hours = events.select(_event_hour().alias("hour")).distinct()
    existing = history.join(
        F.broadcast(hours), _event_hour() == F.col("hour"), "left_semi"
    )
    return (
        events.unionByName(existing.select(*EVENT_FIELDS), allowMissingColumns=True)
        .groupBy(*EVENT_FIELDS)
        .agg(
            F.min("first_line_id").alias("first_line_id"),
            F.bool_or(F.isnull("first_line_id")).alias("is_held"),
        )
        .filter("NOT is_held")
        .select("first_line_id", *EVENT_FIELDS)
    )


def merge_delivery(history: VersionedTable, incoming: DataFrame) -> DataFrame:
    """Atomically append the incoming events that are not in the history and return them as stored."""
    now = F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.localtimestamp())
    new_parts = history.stage(
        find_new_events(incoming, history.read()).withColumn("received_at", now)
    )
    history.commit(history.parts + new_parts)
    return history.read(new_parts).select("first_line_id", *EVENT_FIELDS)


class DailySummary:
    """Daily sales aggregates per category, partitioned by date. `delivery_id` is the last batch to update the date."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"sale_date date, category string, sales_count bigint, cents {money.CENTS_TYPE}, delivery_id string"
        self.table = VersionedTable(spark, folder, schema, split_by="sale_date")

    def add(self, purchases: DataFrame, delivery_id: str) -> None:
        """Merge a batch of purchases, rewriting only the affected partitions. Skip batches that were already added."""
        delivery_key = f"delivery:{delivery_id}"
        if delivery_key in self.table.notes:
            return
        totals = aggregate_sales(with_sale_dates(purchases), "sale_date", "category")
        if self.table.parts:
            totals, metrics = materialize_with_metrics(
                totals, dates=F.collect_set("sale_date")
            )
            existing = self.table.read(self.table.parts_of(metrics["dates"]))
            totals = merge_sales_aggregates(
                totals.unionByName(existing.select(totals.columns)),
                "sale_date",
                "category",
            )
        num_partitions = purchases.sparkSession.sparkContext.defaultParallelism
        totals = totals.withColumn("delivery_id", F.lit(delivery_id)).repartition(
            num_partitions, "sale_date"
        )
        self.table.replace_splits(totals, {delivery_key: True})
