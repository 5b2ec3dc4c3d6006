"""Network analysis of a geography release: per-country lists, overlap detection, flattening and CIDR aggregation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartatlas.functions import ipv4
from cartatlas.operators.intervals import (
    split_ranges_into_chunks,
    split_into_cidr_blocks,
    merge_address_ranges,
)
from cartatlas.operators.ordering import RunningAggregate, with_running_aggregates
from cartatlas.operators.subnets import join_containing_blocks
from cartatlas.workspace import materialize


def distinct_ranges(blocks: DataFrame) -> DataFrame:
    """Deduplicate blocks by address range, regardless of notation, keeping the lowest country ID."""
    return blocks.groupBy("first_addr", "prefix_len", "last_addr").agg(
        F.min("country_id").alias("country_id")
    )


def networks_by_country(entries: DataFrame) -> DataFrame:
    """Return one row per country with a sorted array of its networks, including duplicates.

    Duplicates are shuffled as counts and expanded last. Each country's array is a single value and must fit in memory;
    use `network_chunks` if it might not.
    """
    network_counts = entries.groupBy("country_id", "network").agg(
        F.count("*").alias("copies")
    )
    sorted_networks = F.sort_array(F.collect_list(F.struct("network", "copies")))
    networks = F.flatten(
        F.transform(
            sorted_networks,
            lambda entry: F.array_repeat(entry.network, entry.copies.cast("int")),
        )
    )
    return network_counts.groupBy("country_id").agg(
        F.sum("copies").alias("network_count"), networks.alias("networks")
    )


def network_chunks(entries: DataFrame, chunk_size: int = 1000) -> DataFrame:
    """Return the `networks_by_country` arrays in chunks of at most `chunk_size`, numbered from 1 in `chunk_no`."""
    row_number = RunningAggregate("place", "sum", F.lit(1))
    numbered = with_running_aggregates(
        entries.select("country_id", "network"),
        ["network"],
        row_number,
        within=["country_id"],
    )
    chunks = numbered.groupBy(
        "country_id", F.expr(f"(place - 1) DIV {chunk_size} + 1 AS chunk_no")
    )
    return chunks.agg(F.sort_array(F.collect_list("network")).alias("networks"))


def find_nested_ranges(blocks: DataFrame) -> DataFrame:
    """Find ranges that are duplicated or nested in a wider range, with their nesting depth and parent."""
    ranges = materialize(
        blocks.groupBy("first_addr", "prefix_len").agg(
            F.count("*").alias("line_count"),
            F.countDistinct("country_id").alias("country_count"),
            F.min("country_id").alias("country_id"),
        )
    )
    # Every range contains its own first address, so this self-join drops no ranges.
    pairs = join_containing_blocks(
        ranges.select(F.col("first_addr").alias("addr"), F.struct("*").alias("own")),
        ranges.select("first_addr", "prefix_len", "country_id"),
    )
    supernet_prefix_len = F.when(
        F.col("prefix_len") < F.col("own.prefix_len"), F.col("prefix_len")
    )
    return (
        pairs.groupBy(*(f"own.{name}" for name in ranges.columns))
        .agg(
            F.count(supernet_prefix_len).cast("int").alias("nesting_depth"),
            F.max(supernet_prefix_len).alias("parent_prefix_len"),
            F.max_by("country_id", supernet_prefix_len).alias("parent_country_id"),
        )
        .filter("line_count > 1 OR nesting_depth > 0")
    )


def flatten_ranges(blocks: DataFrame) -> DataFrame:
    """Flatten blocks into maximal disjoint host address ranges (`range_start`, `range_end`) with one country each.

    The address space is split at the boundaries of each block's host range. The longest prefix match cannot change
    between consecutive boundaries, so each segment needs only one lookup.
    """
    ranges = materialize(
        distinct_ranges(
            blocks.filter(F.col("prefix_len") <= ipv4.MAX_PREFIX_WITH_HOSTS)
        )
    )
    host_ranges = split_ranges_into_chunks(
        ranges.selectExpr("first_addr + 1 AS range_start", "last_addr - 1 AS range_end")
    )
    boundaries = host_ranges.selectExpr(
        "chunk", "explode(array(range_start, range_end + 1)) AS addr"
    ).distinct()
    next_boundary = F.lead("addr").over(Window.partitionBy("chunk").orderBy("addr"))
    segments = boundaries.select("addr", (next_boundary - 1).alias("range_end")).filter(
        F.isnotnull("range_end")
    )
    country_segments = (
        join_containing_blocks(segments, ranges)
        .filter(ipv4.is_host("addr", "first_addr", "last_addr"))
        .groupBy(F.col("addr").alias("range_start"), "range_end")
        .agg(F.max_by("country_id", "prefix_len").alias("country_id"))
    )
    return merge_address_ranges(country_segments, ["country_id"]).select(
        "range_start", "range_end", "country_id"
    )


def compact_blocks(blocks: DataFrame) -> DataFrame:
    """Compact each country's blocks independently into the fewest CIDR blocks covering exactly the same addresses."""
    ranges = blocks.selectExpr(
        "country_id", "first_addr AS range_start", "last_addr AS range_end"
    ).distinct()
    cidr_blocks = split_into_cidr_blocks(
        merge_address_ranges(ranges, ["country_id"]), ["country_id"]
    )
    return cidr_blocks.withColumn(
        "network",
        F.concat_ws(
            "/", ipv4.format_address("first_addr"), F.col("prefix_len").cast("string")
        ),
    )
