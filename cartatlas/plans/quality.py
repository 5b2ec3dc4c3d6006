"""Data quality checks on the purchase history: missing values, duplicate events, late arrivals and price outliers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartatlas.functions import ipv4, money, text, times
from cartatlas.operators.grouping import aggregate_by_keys
from cartatlas.operators.joins import Lookup
from cartatlas.operators.ordering import cumulative_histogram, exact_percentile
from cartatlas.sources.purchases import EVENT_FIELDS, with_sale_dates


def _is_nonblank_and_trimmed(name: str) -> Column:
    return text.is_non_empty(name) & (F.trim(name) == F.col(name))


_FIELD_VALIDATORS = {
    "good": _is_nonblank_and_trimmed,
    "amount": money.is_finite,
    "event_ts": times.is_valid_time,
    "category": _is_nonblank_and_trimmed,
    "ip": ipv4.is_address,
}


def _count_rows_where(condition: Column) -> Column:
    """Count the source rows matching the condition by summing the pre-aggregated `copies` column."""
    return F.coalesce(F.sum(F.when(condition, F.col("copies"))), F.lit(0))


def _field_profile(name: str) -> Column:
    is_valid = _FIELD_VALIDATORS[name](name)
    return F.struct(
        F.lit(name).alias("column_name"),
        _count_rows_where((F.col("field") == name) & F.isnull(name)).alias(
            "null_count"
        ),
        _count_rows_where(~is_valid).alias("unusable_count"),
        _count_rows_where(is_valid).alias("usable_count"),
        F.count_if(is_valid).alias("distinct_count"),
    )


def profile_purchases(purchases: DataFrame) -> DataFrame:
    """Count null, invalid and valid rows, and distinct valid values, for each of the five event fields.

    A single scan computes value counts for all five fields; each distinct value is then validated once.
    """
    field_name = F.coalesce(
        *(F.when(F.grouping(name) == 0, name) for name in EVENT_FIELDS)
    )
    value_counts = purchases.groupingSets(
        [[name] for name in EVENT_FIELDS], *EVENT_FIELDS
    ).agg(field_name.alias("field"), F.count("*").alias("copies"))
    return value_counts.agg(
        F.array(*map(_field_profile, EVENT_FIELDS)).alias("fields")
    ).select(F.inline("fields"))


def _aggregate_duplicates(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy(*EVENT_FIELDS).agg(
        F.count("*").alias("copy_count"),
        times.epoch_seconds(F.min("received_at")).alias("first_received_ts"),
    )


def deduplicate_events(purchases: DataFrame) -> DataFrame:
    """Return one row per event, with its occurrence count and earliest arrival time in epoch seconds."""
    # Spark normalises the amount when grouping, so partitioning by the raw amount would cause a second shuffle.
    return aggregate_by_keys(
        purchases,
        [name for name in EVENT_FIELDS if name != "amount"],
        _aggregate_duplicates,
    )


def arrival_delays(purchases: DataFrame) -> DataFrame:
    """Per sale date, count rows arriving early or over a day late, and compute the exact median, p99 and max delay."""
    delays = with_sale_dates(purchases).withColumn(
        "delay", times.epoch_seconds("received_at") - F.col("event_ts")
    )
    return (
        cumulative_histogram(delays, ["sale_date"], "delay")
        .groupBy("sale_date")
        .agg(
            F.sum("copies").alias("sales_count"),
            _count_rows_where(F.col("delay") < 0).alias("early_count"),
            _count_rows_where(F.col("delay") > times.DAY).alias("late_count"),
            exact_percentile("delay", 50).alias("median_delay"),
            exact_percentile("delay", 99).alias("p99_delay"),
            F.max("delay").alias("max_delay"),
        )
    )


def price_outliers(purchases: DataFrame, factor: int = 20) -> DataFrame:
    """Return purchases that cost more than `factor` times their product's exact median price, `usual_amount`."""

    def is_outlier(amount_col: str) -> Column:
        amount_cents = money.to_cents(amount_col)
        median_cents = money.to_cents("usual_amount")
        excess_cents = (
            money.round_cents(amount_cents) - money.round_cents(median_cents) * factor
        )
        return (
            excess_cents.cast("double") / 100 + amount_cents["vast"]
            > median_cents["vast"] * factor
        )

    valid_purchases = purchases.filter(
        F.isnotnull("good") & money.is_finite("amount") & (F.col("amount") > 0)
    )
    products_with_outliers = (
        cumulative_histogram(valid_purchases, ["good"], "amount")
        .groupBy("good")
        .agg(
            exact_percentile("amount", 50).alias("usual_amount"),
            F.max("amount").alias("highest_amount"),
        )
        .filter(is_outlier("highest_amount"))
    )
    candidates = Lookup(products_with_outliers).join_to(valid_purchases, ["good"])
    return candidates.filter(is_outlier("amount")).select(
        "good", "amount", "event_ts", "ip", "usual_amount"
    )
