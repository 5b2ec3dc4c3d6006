"""Approximate queries with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from cartatlas.plans import estimates
from cartatlas.queries import inputs
from cartatlas.sinks.versioned import publish
from cartatlas.workspace import new_scratch_path


def approx_buyers_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's distinct buyers, with a standard error of about one percent."""
    return estimates.buyers_per_country(
        inputs.purchases(spark, data_dir), inputs.load_country_index(spark, data_dir)
    )


def approx_rolling_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per category and day, then use them to estimate distinct buyers over a rolling 28-day window."""
    sketches = estimates.daily_buyer_sketches(inputs.purchases(spark, data_dir))
    return estimates.rolling_buyers(
        publish(sketches, new_scratch_path(spark, "buyer-sketches"))
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of the amounts in each category."""
    return estimates.amount_quantiles(inputs.purchases(spark, data_dir))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best-selling products and their approximate counts without keeping a count for every product."""
    return estimates.frequent_products(inputs.purchases(spark, data_dir))


def sampled_country_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate purchase counts and spend by country from a 10% random sample of the history."""
    return estimates.sampled_country_spend(
        inputs.purchases(spark, data_dir), inputs.load_country_index(spark, data_dir)
    )
