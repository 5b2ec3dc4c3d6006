"""Buyer spend, activity and retention queries."""

from pyspark.sql import DataFrame, SparkSession

from cartatlas.plans import buyers, countries
from cartatlas.queries import inputs


def spend_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases by IP, returning the numeric address, purchase count and total spend."""
    return countries.spend_by_ip(inputs.purchases(spark, data_dir))


def buyer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize purchases by IP with a 30-minute inactivity timeout."""
    return buyers.sessionize(inputs.purchases(spark, data_dir))


def purchase_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the IPs that made ten or more purchases within one minute."""
    return buyers.bursts(inputs.purchases(spark, data_dir))


def buyer_cohorts_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly buyer retention by country and first-purchase cohort."""
    return countries.buyer_cohorts(
        inputs.purchases(spark, data_dir), inputs.load_country_index(spark, data_dir)
    )
