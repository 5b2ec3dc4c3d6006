"""Loading, auditing and compacting geography releases."""

from pyspark.sql import DataFrame, SparkSession

from cartatlas.jobs.geography_loads import (
    BLOCKS_TABLE,
    RangeHistory,
    load_blocks_table,
    load_geography_file,
    stage_blocks_table,
)
from cartatlas.operators.ranking import ranking_order, top_n
from cartatlas.operators.subnet_index import CountryIndex
from cartatlas.operators.tallies import with_spend
from cartatlas.plans import networks
from cartatlas.plans.countries import aggregate_sales_by_country
from cartatlas.queries import inputs
from cartatlas.sinks.versioned import publish
from cartatlas.sources import geography
from cartatlas.workspace import new_scratch_path


def geo_blocks_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the geography file into the catalog table geo_blocks, with each network's address range."""
    return load_blocks_table(inputs.geo_lines(spark, data_dir))


def _rank_countries_from_catalog(
    spark: SparkSession, data_dir: str, stage: str
) -> DataFrame:
    blocks = spark.sql(f"SELECT * FROM {BLOCKS_TABLE}")
    totals = with_spend(
        aggregate_sales_by_country(
            inputs.purchases(spark, data_dir), CountryIndex(blocks)
        )
    )
    return top_n(totals, ranking_order("spend", "country_id")).selectExpr(
        f"'{stage}' AS stage",
        "int(place)",
        "country_id",
        "spend",
        f"{blocks.count()}L AS entry_count",
    )


def geo_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries from geo_blocks after a load, after a staged but uncommitted reload, and after its rerun."""
    load_geography_file(spark, inputs.prepare_geography_files(spark, data_dir))
    initial_ranks = _rank_countries_from_catalog(spark, data_dir, "loaded")
    next_release_path = inputs.prepare_geography_files(
        spark, data_dir, inputs.NEXT_RELEASE
    )
    stage_blocks_table(geography.read_geography_files(spark, next_release_path))
    ranks_after_staging = _rank_countries_from_catalog(spark, data_dir, "stopped")
    load_geography_file(spark, next_release_path)
    return initial_ranks.union(ranks_after_staging).union(
        _rank_countries_from_catalog(spark, data_dir, "replaced")
    )


def geo_blocks_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine geography lines that cannot be used for IPv4 geolocation, with the rejection reason."""
    return publish(
        geography.rejected_lines(inputs.geo_lines(spark, data_dir)),
        new_scratch_path(spark, "geo-quarantine"),
    )


def subnets_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the geography file into one sorted list of networks per country."""
    return networks.networks_by_country(inputs.read_geo_entries(spark, data_dir))


def subnet_chunks_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each country's sorted list of networks into chunks of 1,000 to keep row size bounded."""
    return networks.network_chunks(inputs.read_geo_entries(spark, data_dir))


def geo_block_nesting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the geography file for duplicate and nested blocks."""
    return networks.find_nested_ranges(inputs.read_geo_blocks(spark, data_dir))


def geo_flat_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested blocks and write a lookup table of disjoint address ranges with one country each."""
    return publish(
        networks.flatten_ranges(inputs.read_geo_blocks(spark, data_dir)),
        new_scratch_path(spark, "geo-ranges"),
    )


def geo_blocks_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact each country's networks into the fewest CIDR blocks that cover the same addresses."""
    return networks.compact_blocks(inputs.read_geo_blocks(spark, data_dir))


def geo_release_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the next release into a table seeded with the current one, keeping each range's history."""
    history = RangeHistory(spark, new_scratch_path(spark, "geo-history"))
    history.start_with(inputs.read_geo_blocks(spark, data_dir))
    history.merge(
        inputs.read_geo_blocks(spark, data_dir, inputs.NEXT_RELEASE),
        inputs.NEXT_RELEASE_DATE,
    )
    return history.table.read()
