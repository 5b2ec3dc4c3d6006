"""Spend by country, with one country per purchase."""

from pyspark.sql import DataFrame, SparkSession

from cartatlas.plans import countries, ipv6_spend
from cartatlas.queries import inputs
from cartatlas.sinks.exports import export
from cartatlas.sources.tables import read_table
from cartatlas.workspace import table_folder


def geo_sum_one_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all countries by spend, attributing each purchase to at most one country."""
    return countries.rank_countries(
        inputs.purchases(spark, data_dir), inputs.load_country_index(spark, data_dir)
    )


def merge_country_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the country totals stored by previous runs to the spend in the purchase history."""
    stored_totals = read_table(spark, data_dir, "stored_country_totals")
    purchases = inputs.purchases(spark, data_dir)
    index = inputs.load_country_index(spark, data_dir)
    return countries.merge_country_totals(stored_totals, purchases, index)


def geo_enriched_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export all purchases with country ID and name, partitioned by country, replacing the previous export."""
    purchases = inputs.purchases(spark, data_dir)
    index = inputs.load_country_index(spark, data_dir)
    enriched = countries.enrich_purchases(
        purchases, index, inputs.read_countries(spark, data_dir)
    )
    return export(
        enriched,
        folder or f"{table_folder(spark)}/enriched_purchases",
        split_by="country_id",
        gathered=True,
    )


def top_products_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten most purchased products in each country."""
    return countries.top_products(
        inputs.purchases(spark, data_dir), inputs.load_country_index(spark, data_dir)
    )


def top_countries_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten countries by spend for each category, with country names."""
    purchases = inputs.purchases(spark, data_dir)
    index = inputs.load_country_index(spark, data_dir)
    return countries.top_markets(
        purchases, index, inputs.read_countries(spark, data_dir)
    )


def top_networks_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten networks by spend in each country."""
    return countries.top_networks(
        inputs.purchases(spark, data_dir), inputs.load_country_index(spark, data_dir)
    )


def spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up purchases, buyers and spend overall, by continent, by country and by category within a country."""
    purchases = inputs.purchases(spark, data_dir)
    index = inputs.load_country_index(spark, data_dir)
    return countries.spend_rollup(
        purchases, index, inputs.read_countries(spark, data_dir)
    )


def daily_country_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily spend per country, with a seven-day rolling sum and a running total."""
    return countries.daily_spend(
        inputs.purchases(spark, data_dir), inputs.load_country_index(spark, data_dir)
    )


def geo_sum_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum monthly spend by country, geolocating each purchase with the release in effect at its event time."""
    old_index = inputs.load_country_index(spark, data_dir)
    new_index = inputs.load_country_index(spark, data_dir, inputs.NEXT_RELEASE)
    return countries.monthly_spend_as_of(
        inputs.purchases(spark, data_dir),
        old_index,
        new_index,
        inputs.NEXT_RELEASE_DATE,
    )


def geo_release_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the purchases and spend that would change country under the next geography release."""
    old_index = inputs.load_country_index(spark, data_dir)
    new_index = inputs.load_country_index(spark, data_dir, inputs.NEXT_RELEASE)
    return countries.release_impact(
        inputs.purchases(spark, data_dir), old_index, new_index
    )


def geo_registered_vs_used(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare spend by the country where a network is registered with the country where it is used."""
    return countries.spend_by_registered_and_used_country(
        inputs.purchases(spark, data_dir), inputs.read_geo_blocks(spark, data_dir)
    )


def geo_sum_ipv6(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum spend by country for purchases from IPv6 addresses."""
    return ipv6_spend.spend_by_country(
        inputs.purchases(spark, data_dir), inputs.read_geo_entries(spark, data_dir)
    )
