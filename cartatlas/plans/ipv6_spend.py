"""Spend by country for IPv6 buyers, who are excluded from the IPv4 reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartatlas.functions import ipv6
from cartatlas.operators.columns import with_computed
from cartatlas.operators.joins import Lookup
from cartatlas.operators.ranking import top_name_by_metric
from cartatlas.operators.tallies import (
    merge_sales_aggregates,
    aggregate_sales,
    with_spend,
)


def _distinct_ipv6_networks(entries: DataFrame) -> DataFrame:
    """Deduplicate IPv6 ranges, keeping the lowest country ID. The join key `stem` holds the prefix's whole bytes."""
    candidates = entries.filter(F.col("network").contains(":")).select(
        "network", "country_id"
    )
    parsed = with_computed(
        candidates,
        digits=ipv6.expand_network_address("network"),
        prefix_len=ipv6.prefix_length("network"),
    )
    prefix_key = ipv6.leading_bytes("digits", F.shiftright("prefix_len", 3)).alias(
        "stem"
    )
    ranges = parsed.dropna().groupBy(
        prefix_key,
        "prefix_len",
        ipv6.partial_byte_bits("digits", "prefix_len").alias("odd_bits"),
    )
    return ranges.agg(F.min("country_id").alias("country_id"))


def spend_by_country(purchases: DataFrame, entries: DataFrame) -> DataFrame:
    """Aggregate purchase count and spend by country using longest prefix match, breaking ties by lowest country ID.

    Ranges include their first and last addresses. Addresses are equi-joined to networks on whole prefix bytes. At most
    255 ranges share a join key, and the remaining bits are compared after the join.
    """
    networks = Lookup(
        _distinct_ipv6_networks(entries),
        stem_sizes=F.collect_set(F.shiftright("prefix_len", 3)),
    )
    prefix_byte_counts = F.lit(sorted(networks.measured["stem_sizes"])).cast(
        "array<int>"
    )
    buyers = with_computed(
        aggregate_sales(purchases.filter(F.col("ip").contains(":")), "ip"),
        digits=ipv6.expand_address("ip"),
    ).dropna()
    prefix_keys = F.transform(
        prefix_byte_counts, lambda byte_count: ipv6.leading_bytes("digits", byte_count)
    )
    matches = networks.join_to(
        buyers.withColumn("stem", F.explode(prefix_keys)), ["stem"]
    ).filter(ipv6.partial_byte_bits("digits", "prefix_len") == F.col("odd_bits"))
    best_match_country = top_name_by_metric("country_id", "prefix_len").alias(
        "country_id"
    )
    return with_spend(
        merge_sales_aggregates(
            matches.groupBy("ip", "sales_count", "cents").agg(best_match_country),
            "country_id",
        )
    )
