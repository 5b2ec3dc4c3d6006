"""Input readers shared by most queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartatlas.operators.subnet_index import CountryIndex
from cartatlas.sources import geography
from cartatlas.sources.purchases import parse_purchase_lines, unpack_purchase_lines
from cartatlas.sources.tables import read_table
from cartatlas.workspace import new_scratch_path

CURRENT_RELEASE = "geo_lines"
NEXT_RELEASE = "geo_next_lines"
NEXT_RELEASE_DATE = date(2024, 4, 1)


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the purchase history."""
    return read_table(spark, data_dir, "purchases")


def read_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the purchases in the new delivery, keeping their `line_id`."""
    return parse_purchase_lines(read_table(spark, data_dir, "purchase_lines"))


def prepare_delivery_files(spark: SparkSession, data_dir: str) -> str:
    """Write the new delivery as CSV files to a scratch directory and return its path."""
    return unpack_purchase_lines(
        read_table(spark, data_dir, "purchase_lines"),
        new_scratch_path(spark, "delivery"),
    )


def prepare_geography_files(
    spark: SparkSession, data_dir: str, release: str = CURRENT_RELEASE
) -> str:
    """Write a geography release as text files to a scratch directory and return its path."""
    return geography.unpack_geography_lines(
        read_table(spark, data_dir, release), new_scratch_path(spark, "geography")
    )


def geo_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the current geography release."""
    return read_table(spark, data_dir, CURRENT_RELEASE)


def read_geo_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the entries of the current geography release."""
    return geography.parse_entries(geo_lines(spark, data_dir))


def read_geo_blocks(
    spark: SparkSession, data_dir: str, release: str = CURRENT_RELEASE
) -> DataFrame:
    """Read and parse the IPv4 blocks of a geography release."""
    return geography.parse_blocks(read_table(spark, data_dir, release))


def load_country_index(
    spark: SparkSession, data_dir: str, release: str = CURRENT_RELEASE
) -> CountryIndex:
    """Build the IP-to-country index from a geography release."""
    return CountryIndex(read_geo_blocks(spark, data_dir, release))


def read_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup table of country names and continents."""
    return read_table(spark, data_dir, "countries")
