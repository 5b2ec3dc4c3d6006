"""Join purchases to all matching blocks and compare the results with single-country attribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartatlas.functions import ipv4, money
from cartatlas.operators.joins import Lookup
from cartatlas.operators.ordering import (
    RunningAggregate,
    WindowFrame,
    with_running_aggregates,
)
from cartatlas.operators.ranking import (
    DEFAULT_TOP_N,
    ranking_order,
    top_name_by_metric,
    top_n,
)
from cartatlas.operators.subnet_index import SubnetIndex
from cartatlas.operators.subnets import (
    join_blocks_with_match_flags,
    join_matching_blocks,
)
from cartatlas.operators.tallies import (
    merge_sales_aggregates,
    aggregate_sales,
    with_spend,
)
from cartatlas.sources.purchases import EVENT_FIELDS
from cartatlas.workspace import materialize, materialize_with_metrics

_RANGE_COLUMNS = ("network", "prefix_len", "first_addr", "last_addr")
_COPY_STEP = 10_000


def classify_subnet_matches(purchases: DataFrame, blocks: DataFrame) -> DataFrame:
    """Left join each distinct IP to every block containing it, with `is_host` and `is_match` flags for each pair."""
    ips = materialize(purchases.select("ip").filter(F.isnotnull("ip")).distinct())
    pairs = join_blocks_with_match_flags(ips, blocks.select("line_id", *_RANGE_COLUMNS))
    match_flags = ips.join(
        pairs.select("ip", "line_id", "network", "is_host", "is_match"), "ip", "left"
    )
    return match_flags.fillna(False, ["is_host", "is_match"])


def with_network_flags(df: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add `in_proxy` and `in_satellite` flags, set when any block of that type matches the row's `ip`."""
    flags = {
        "in_proxy": F.when(F.col("is_proxy"), True),
        "in_satellite": F.when(F.col("is_satellite"), True),
    }
    index = SubnetIndex.of(
        blocks.filter("is_proxy OR is_satellite").withColumns(flags), list(flags)
    )
    return index.attach(df).fillna(False, list(flags))


def filter_proxy_or_satellite_purchases(
    purchases: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Return one row per purchase made through a proxy or satellite network."""
    return with_network_flags(purchases.select(*EVENT_FIELDS), blocks).filter(
        "in_proxy OR in_satellite"
    )


def purchase_block_pairs(purchases: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return one row per purchase and matching block."""
    blocks = blocks.select("line_id", "country_id", *_RANGE_COLUMNS)
    pairs = join_matching_blocks(purchases.select(*EVENT_FIELDS), blocks, repeated=True)
    return pairs.select(*EVENT_FIELDS, "line_id", "network", "country_id")


def purchases_with_geography(purchases: DataFrame, blocks: DataFrame) -> DataFrame:
    """Left join each purchase to the `network` and `country_id` of every matching block.

    `is_chosen` flags one row per purchase, selected by longest prefix, then lowest country ID, then lowest line ID.
    Distinct IPs are matched to distinct blocks first, so each purchase is joined once. Duplicate blocks are expanded last.
    """
    distinct_blocks = blocks.groupBy("country_id", *_RANGE_COLUMNS).agg(
        F.min("line_id").alias("line_id"), F.count("*").alias("copies")
    )
    ranked_blocks = F.sort_array(
        F.collect_list(
            F.expr("struct(-prefix_len, country_id, line_id, network, copies)")
        )
    )
    blocks_by_ip = (
        join_matching_blocks(purchases.select("ip").distinct(), distinct_blocks)
        .groupBy("ip")
        .agg(ranked_blocks.alias("_blocks"))
    )
    joined = Lookup(blocks_by_ip).join_to(purchases, ["ip"], "left")
    # Explode duplicates in two stages to keep the arrays small, even for heavily duplicated blocks.
    return (
        joined.select(
            *purchases.columns, F.posexplode_outer("_blocks").alias("_rank", "_block")
        )
        .selectExpr(
            "*", f"explode_outer(sequence(1, _block.copies, {_COPY_STEP})) AS _first"
        )
        .selectExpr(
            "*",
            f"explode_outer(sequence(_first, least(_first + {_COPY_STEP - 1}, _block.copies))) AS _copy",
        )
        .withColumn("is_chosen", F.expr("_block IS NULL OR _rank = 0 AND _copy = 1"))
        .select(*purchases.columns, "_block.network", "_block.country_id", "is_chosen")
    )


def _weighted_pairs(purchases: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join per-IP sales aggregates to all matching blocks, counting duplicate blocks in `copies` to limit fan-out."""
    distinct_blocks = blocks.groupBy("country_id", *_RANGE_COLUMNS).agg(
        F.count("*").alias("copies")
    )
    return join_matching_blocks(aggregate_sales(purchases, "ip"), distinct_blocks)


def spend_over_all_matches(purchases: DataFrame, blocks: DataFrame) -> DataFrame:
    """Aggregate spend by country, counting each purchase once per matching block."""
    cents = money.total(money.multiply_cents("cents", "copies")).alias("cents")
    return with_spend(
        _weighted_pairs(purchases, blocks).groupBy("country_id").agg(cents)
    )


def top_countries(
    purchases: DataFrame, blocks: DataFrame, top: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top countries by `spend_over_all_matches`, with their rank in `place`."""
    return top_n(
        spend_over_all_matches(purchases, blocks),
        ranking_order("spend", "country_id"),
        top,
    )


def country_ranking_list(purchases: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return `spend_over_all_matches` as a single row with an array of countries sorted by descending spend."""
    entries = F.collect_list(
        F.struct(-F.col("spend"), F.struct("country_id", "spend").alias("country"))
    )
    return spend_over_all_matches(purchases, blocks).agg(
        F.count("*").cast("int").alias("country_count"),
        F.sort_array(entries)["country"].alias("ranking"),
    )


def find_overcounted_countries(purchases: DataFrame, blocks: DataFrame) -> DataFrame:
    """Find countries with more purchases when counting all matching blocks than when counting only the best match."""
    pairs = _weighted_pairs(purchases, blocks)
    best_match_country = top_name_by_metric("country_id", "prefix_len").alias(
        "country_id"
    )
    best_matches = (
        pairs.groupBy(
            "ip", F.expr("sales_count AS one_count"), F.expr("cents AS one_cents")
        )
        .agg(best_match_country)
        .drop("ip")
    )
    all_cents = money.multiply_cents("cents", "copies").alias("all_cents")
    all_matches = pairs.select(
        "country_id", F.expr("sales_count * copies AS all_count"), all_cents
    )
    return (
        best_matches.unionByName(all_matches, allowMissingColumns=True)
        .groupBy("country_id")
        .agg(
            F.sum("one_count").alias("one_count"),
            money.total("one_cents").alias("one_spend"),
            F.sum("all_count").alias("all_count"),
            money.total("all_cents").alias("all_spend"),
        )
        .withColumns(
            {name: money.to_money(name) for name in ("one_spend", "all_spend")}
        )
        .fillna(0)
        .filter("all_count > one_count")
    )


def geolocation_coverage(purchases: DataFrame, blocks: DataFrame) -> DataFrame:
    """Aggregate all purchases and spend by `outcome`: either "located" or the reason geolocation failed."""
    buyers, metrics = materialize_with_metrics(
        aggregate_sales(purchases, "ip"), all_sales=F.sum("sales_count")
    )
    match_flags = (
        join_blocks_with_match_flags(buyers, blocks.select(*_RANGE_COLUMNS).distinct())
        .groupBy("ip")
        .agg(F.max("is_host").alias("is_host"), F.max("is_match").alias("is_match"))
    )
    outcome = (
        F.when(F.isnull("ip") | (F.col("ip") == ""), "missing")
        .when(~ipv4.is_address("ip"), "not_ipv4")
        .when(F.col("is_match"), "located")
        .when(F.col("is_host"), "first_character")
        .when(F.isnotnull("is_host"), "border")
        .otherwise("unlisted")
    )
    outcomes = merge_sales_aggregates(
        buyers.join(match_flags, "ip", "left"),
        outcome.alias("outcome"),
        ip_count=F.count("ip"),
    )
    return with_spend(outcomes).withColumn(
        "sales_share", F.col("sales_count") / metrics["all_sales"]
    )


def nearest_blocks(purchases: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the nearest block's distance and country for each address outside all blocks.

    Uses a sweep line over block starts and addresses in sorted order. The running maximum block end either covers an
    address or is the nearest boundary below it, and the next block start is the nearest boundary above.
    """
    block_starts = blocks.groupBy(F.col("first_addr").alias("addr")).agg(
        F.max(
            F.struct("last_addr", -F.col("country_id").cast("long"), "country_id")
        ).alias("block_end"),
        F.min(F.struct("first_addr", "country_id")).alias("block_start"),
    )
    buyers = with_spend(aggregate_sales(purchases, "ip")).withColumn(
        "addr", ipv4.parse_address("ip")
    )
    with_bounds = with_running_aggregates(
        block_starts.unionByName(buyers, allowMissingColumns=True),
        ["addr", F.asc_nulls_first("ip")],
        RunningAggregate("below", "max", "block_end"),
        RunningAggregate("above", "min", "block_start", WindowFrame.FROM_HERE),
    )
    uncovered_ips = with_bounds.filter(
        "ip IS NOT NULL AND addr > coalesce(below.last_addr, -1)"
    )
    candidates = (
        F.when(
            F.isnotnull(side),
            F.struct(F.expr(distance).alias("addr_distance"), f"{side}.country_id"),
        )
        for side, distance in (
            ("below", "addr - below.last_addr"),
            ("above", "above.first_addr - addr"),
        )
    )
    return uncovered_ips.withColumn("nearest", F.least(*candidates)).select(
        "ip", "nearest.*", "sales_count", "spend"
    )
