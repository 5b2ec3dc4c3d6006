"""Queries that match buyer IPs to containing or nearby network blocks."""

from pyspark.sql import DataFrame, SparkSession

from cartatlas.plans import matches, sql_access
from cartatlas.queries import inputs


def ip_in_subnet(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the blocks containing each IP and flag whether each pair passes the host and first-character rules."""
    return matches.classify_subnet_matches(
        inputs.purchases(spark, data_dir), inputs.read_geo_blocks(spark, data_dir)
    )


def ip_in_any_subnet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases made through proxy or satellite networks, where geolocation is unreliable."""
    return matches.filter_proxy_or_satellite_purchases(
        inputs.purchases(spark, data_dir), inputs.read_geo_blocks(spark, data_dir)
    )


def geo_enriched_all_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each purchase with every block that matches its IP."""
    return matches.purchase_block_pairs(
        inputs.purchases(spark, data_dir), inputs.read_geo_blocks(spark, data_dir)
    )


def geo_sum_all_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by spend, counting each purchase once per matching block."""
    return matches.top_countries(
        inputs.purchases(spark, data_dir), inputs.read_geo_blocks(spark, data_dir)
    )


def geo_sum_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register purchases, subnets and an IP-in-subnet predicate in Spark SQL, then query the top ten countries."""
    return sql_access.top_countries(
        inputs.purchases(spark, data_dir), inputs.read_geo_entries(spark, data_dir)
    )


def geo_joined_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a view of purchases joined with geolocation data and aggregate it by country and category."""
    sql_access.register_joined_view(
        inputs.purchases(spark, data_dir), inputs.read_geo_blocks(spark, data_dir)
    )
    return spark.sql(sql_access.COUNTRY_CATEGORY_QUERY)


def geo_sum_ranked_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all purchase-block pairs into a single list of countries and their spend, highest first."""
    return matches.country_ranking_list(
        inputs.purchases(spark, data_dir), inputs.read_geo_blocks(spark, data_dir)
    )


def geo_double_counting(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the countries that are overcounted when using every matching block instead of one country per purchase."""
    return matches.find_overcounted_countries(
        inputs.purchases(spark, data_dir), inputs.read_geo_blocks(spark, data_dir)
    )


def geo_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the purchases and spend excluded from the country report, by reason."""
    return matches.geolocation_coverage(
        inputs.purchases(spark, data_dir), inputs.read_geo_blocks(spark, data_dir)
    )


def geo_nearest_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the nearest block to suggest a country for IPs not covered by the geolocation file."""
    return matches.nearest_blocks(
        inputs.purchases(spark, data_dir), inputs.read_geo_blocks(spark, data_dir)
    )
