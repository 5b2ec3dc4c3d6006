"""Sales by country, attributing each purchase to at most one country.

Purchases with no matching block are excluded unless stated otherwise. Purchases are pre-aggregated by IP wherever that
reduces the row count, so fewer addresses are parsed and looked up, and shared gateways are no longer hot keys.
"""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartatlas.functions import ColumnOrName, ipv4, money
from cartatlas.operators.codes import Codebook
from cartatlas.operators.joins import Lookup
from cartatlas.operators.ordering import with_global_row_number
from cartatlas.operators.ranking import DEFAULT_TOP_N, ranking_order, top_n_per_group
from cartatlas.operators.subnet_index import CountryIndex
from cartatlas.operators.tallies import (
    merge_sales_aggregates,
    count_sales,
    aggregate_sales,
    with_spend,
)
from cartatlas.sources.purchases import EVENT_FIELDS, with_sale_dates


def with_country_details(
    df: DataFrame, countries: DataFrame, *detail_cols: str
) -> DataFrame:
    """Left join `detail_cols` from `countries` on `country_id`, matching only IDs in canonical decimal form."""
    country_id = F.col("country_id").try_cast(df.schema["country_id"].dataType)
    canonical_countries = countries.filter(
        country_id.cast("string") == F.col("country_id")
    )
    country_lookup = Lookup(
        canonical_countries.select(country_id.alias("country_id"), *detail_cols)
    )
    return country_lookup.join_to(df, ["country_id"], "left").select(
        *df.columns, *detail_cols
    )


def spend_by_ip(purchases: DataFrame) -> DataFrame:
    """Return the purchase count and spend for each distinct IP string, with its numeric address if it is valid IPv4."""
    return with_spend(aggregate_sales(purchases, "ip")).select(
        "ip", ipv4.parse_address("ip").alias("addr"), "sales_count", "spend"
    )


def enrich_purchases(
    purchases: DataFrame, index: CountryIndex, countries: DataFrame
) -> DataFrame:
    """Add `country_id`, `prefix_len` and `country_name`, returning one row per purchase, including unmatched ones.

    The output is rebalanced by country. Frequent products are dictionary-encoded during shuffles, and names are added
    after the last shuffle.
    """
    codebook = Codebook(purchases, ["good", "category"])
    rebalanced = index.locate(codebook.encode(purchases.select(*EVENT_FIELDS))).hint(
        "rebalance", "country_id"
    )
    return with_country_details(codebook.decode(rebalanced), countries, "country_name")


def geolocate_buyers(
    purchases: DataFrame, index: CountryIndex, *keys: ColumnOrName
) -> DataFrame:
    """Aggregate sales by matched IP and any low-cardinality `keys`, adding its block's `country_id` and `prefix_len`."""
    return index.located(aggregate_sales(purchases, "ip", *keys), tallied=True)


def aggregate_sales_by_country(purchases: DataFrame, index: CountryIndex) -> DataFrame:
    """Return `sales_count` and `cents` for each `country_id`."""
    return merge_sales_aggregates(geolocate_buyers(purchases, index), "country_id")


def rank_countries(purchases: DataFrame, index: CountryIndex) -> DataFrame:
    """Return each country's purchase count, spend and rank by spend (`place`)."""
    return with_global_row_number(
        with_spend(aggregate_sales_by_country(purchases, index)),
        ranking_order("spend", "country_id"),
    )


def merge_country_totals(
    stored_totals: DataFrame, purchases: DataFrame, index: CountryIndex
) -> DataFrame:
    """Merge partial totals from previous runs with new purchases into all-time totals per country ID string."""
    stored_spend = stored_totals.select(
        "country_id",
        money.to_cents("total").alias("cents"),
        F.lit(False).alias("is_new"),
    )
    new_spend = geolocate_buyers(purchases, index).selectExpr(
        "string(country_id)", "cents", "true AS is_new"
    )
    conditions = {
        "stored_total": ~F.col("is_new"),
        "new_total": F.col("is_new"),
        "total": F.lit(True),
    }
    sums = (
        money.total(F.when(condition, F.col("cents"))).alias(name)
        for name, condition in conditions.items()
    )
    merged = stored_spend.unionByName(new_spend).groupBy("country_id").agg(*sums)
    return merged.select(
        "country_id",
        *(
            F.coalesce(money.to_money(name), F.lit(0.0)).alias(name)
            for name in conditions
        )
    )


def top_products(
    purchases: DataFrame, index: CountryIndex, top: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the most purchased products in each country, across all categories.

    If the index is too large to broadcast, frequent products are dictionary-encoded for the shuffle.
    """
    if index.fits_broadcast:
        geolocated = index.located(purchases)
    else:
        codebook = Codebook(purchases, ["good"])
        geolocated = codebook.decode(index.located(codebook.encode(purchases)))
    counts = count_sales(geolocated, "country_id", "good")
    ranked = top_n_per_group(
        counts, ["country_id"], ranking_order("sales_count", "good"), top
    )
    return ranked.select("country_id", "place", "good", "sales_count")


def top_markets(
    purchases: DataFrame,
    index: CountryIndex,
    countries: DataFrame,
    top: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return the top countries by spend for each category, including country names."""
    markets = with_spend(
        merge_sales_aggregates(
            geolocate_buyers(purchases, index, "category"), "category", "country_id"
        )
    )
    ranked = top_n_per_group(
        markets, ["category"], ranking_order("spend", "country_id"), top
    )
    enriched = with_country_details(ranked, countries, "country_name")
    return enriched.select(
        "category", "place", "country_id", "country_name", "sales_count", "spend"
    )


def _buyers_with_network(purchases: DataFrame, index: CountryIndex) -> DataFrame:
    """Aggregate sales by matched IP, with its block's address range (`first_addr`, `prefix_len`)."""
    buyers = geolocate_buyers(purchases, index)
    return buyers.withColumn(
        "first_addr", ipv4.first_address(ipv4.parse_address("ip"), "prefix_len")
    )


def top_networks(
    purchases: DataFrame, index: CountryIndex, top: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top address ranges by spend for each country."""
    buyers = _buyers_with_network(purchases, index)
    networks = with_spend(
        merge_sales_aggregates(
            buyers, "country_id", "first_addr", "prefix_len", ip_count=F.count("*")
        )
    )
    ranked = top_n_per_group(
        networks,
        ["country_id"],
        ranking_order("spend", "first_addr", "prefix_len"),
        top,
    )
    return ranked.select(
        "country_id",
        "place",
        "first_addr",
        "prefix_len",
        "sales_count",
        "ip_count",
        "spend",
    )


def spend_by_registered_and_used_country(
    purchases: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Aggregate spend by the network's country of registration and country of use.

    When several blocks tie, the one with the lowest `line_id` determines the country of use.
    """
    keys = ["country_id", "first_addr", "prefix_len"]
    networks = merge_sales_aggregates(
        _buyers_with_network(purchases, CountryIndex(blocks)),
        *keys,
        F.ascii("ip").alias("initial")
    )
    usage_countries = blocks.groupBy(*keys, F.ascii("network").alias("initial")).agg(
        F.min_by("used_country_id", "line_id").alias("used_country_id")
    )
    return with_spend(
        merge_sales_aggregates(
            networks.join(usage_countries, [*keys, "initial"], "left"),
            "country_id",
            "used_country_id",
        )
    )


def spend_rollup(
    purchases: DataFrame, index: CountryIndex, countries: DataFrame
) -> DataFrame:
    """Roll up purchases, buyers and spend at the overall, continent, country and country-category grains.

    Unmatched purchases are included. Each IP has one country, so distinct IP counts are additive across countries.
    """
    ip_sales = purchases.groupingSets(
        [["ip", "category"], ["ip"]], "ip", "category"
    ).agg(
        (F.grouping("category") == 0).alias("by_category"),
        F.count("*").alias("sales_count"),
        money.total(money.to_cents("amount")).alias("cents"),
    )
    ip_sales = index.locate(ip_sales, tallied=True)
    country_sales = merge_sales_aggregates(
        ip_sales, "by_category", "country_id", "category", ip_count=F.count("ip")
    )
    grain_expr = "explode(if(by_category, array('category'), array('country', 'continent', 'all'))) AS grain"
    exploded = with_country_details(country_sales, countries, "continent").selectExpr(
        "*", grain_expr
    )
    continent = F.expr("if(grain != 'all', continent, NULL) AS continent")
    country_id = F.expr(
        "if(grain IN ('country', 'category'), country_id, NULL) AS country_id"
    )
    return with_spend(
        merge_sales_aggregates(
            exploded,
            "grain",
            continent,
            country_id,
            "category",
            ip_count=F.sum("ip_count"),
        )
    )


def daily_spend(purchases: DataFrame, index: CountryIndex) -> DataFrame:
    """Return each country's daily spend, rolling spend over seven calendar days, and cumulative spend."""
    daily_sales = merge_sales_aggregates(
        geolocate_buyers(with_sale_dates(purchases), index, "sale_date"),
        "country_id",
        "sale_date",
    )
    date_window = Window.partitionBy("country_id").orderBy(F.unix_date("sale_date"))
    windows = {
        "spend_7d": date_window.rangeBetween(-6, 0),
        "spend_to_date": date_window,
    }
    totals = daily_sales.withColumns(
        {name: money.total("cents", window) for name, window in windows.items()}
    )
    return with_spend(totals).withColumns(
        {name: money.to_money(name) for name in windows}
    )


def monthly_spend_as_of(
    purchases: DataFrame,
    old_index: CountryIndex,
    new_index: CountryIndex,
    cutover_date: date,
) -> DataFrame:
    """Aggregate spend by month and country, using the geography release in effect at the time of each purchase."""
    cutover_ts = int(datetime.combine(cutover_date, time(), UTC).timestamp())
    before_cutover = geolocate_buyers(
        with_sale_dates(purchases).filter(F.col("event_ts") < cutover_ts),
        old_index,
        "month_start",
    )
    after_cutover = geolocate_buyers(
        with_sale_dates(purchases).filter(F.col("event_ts") >= cutover_ts),
        new_index,
        "month_start",
    )
    return with_spend(
        merge_sales_aggregates(
            before_cutover.unionByName(after_cutover), "month_start", "country_id"
        )
    )


def release_impact(
    purchases: DataFrame, old_index: CountryIndex, new_index: CountryIndex
) -> DataFrame:
    """Aggregate the purchases, IPs and spend whose country changes in a new release. A null country means unmatched."""
    with_old_country = old_index.locate(
        aggregate_sales(purchases, "ip"), tallied=True
    ).withColumnRenamed("country_id", "old_country_id")
    with_both_countries = new_index.locate(
        with_old_country.drop("prefix_len"), tallied=True
    ).withColumnRenamed("country_id", "new_country_id")
    reassigned = with_both_countries.filter(
        "old_country_id IS DISTINCT FROM new_country_id"
    )
    return with_spend(
        merge_sales_aggregates(
            reassigned, "old_country_id", "new_country_id", ip_count=F.count("*")
        )
    )


def buyer_cohorts(purchases: DataFrame, index: CountryIndex) -> DataFrame:
    """Compute monthly active buyers, spend and retention for cohorts defined by country and first purchase month."""
    buyer_months = geolocate_buyers(with_sale_dates(purchases), index, "month_start")
    buyer_months = buyer_months.withColumn(
        "cohort_month", F.min("month_start").over(Window.partitionBy("ip"))
    )
    months_since = F.expr(
        "12 * (year(month_start) - year(cohort_month)) + month(month_start) - month(cohort_month)"
    )
    cohorts = merge_sales_aggregates(
        buyer_months,
        "country_id",
        "cohort_month",
        months_since.alias("months_since"),
        buyer_count=F.count("*"),
    )
    cohort_size = F.first("buyer_count").over(
        Window.partitionBy("country_id", "cohort_month").orderBy("months_since")
    )
    return with_spend(cohorts.drop("sales_count")).withColumn(
        "retention", F.col("buyer_count") / cohort_size
    )
