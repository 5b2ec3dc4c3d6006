"""Approximate aggregations with known error, computed from fixed-size sketches or random samples."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartatlas.functions import money, times
from cartatlas.operators.subnet_index import CountryIndex
from cartatlas.plans.buyers import filter_valid_buyer_events
from cartatlas.plans.countries import aggregate_sales_by_country

# HyperLogLog with 2**13 registers: about 4 kB, with a standard error of 1.2%.
_HLL_LOG_REGISTERS = 13
# A KLL sketch of this size takes about 400 kB, with a normalized rank error below 0.02% at 99% confidence.
_QUANTILE_SKETCH_SIZE = 16_384
# This many counters keep the count error below 1/2,500 of all purchases.
_MAX_TRACKED_PRODUCTS = 10_000
_SKETCH_MERGE_BUCKETS = 256


def _sketch_merge_bucket() -> Column:
    """Return a bucket key for merging partial sketches in two stages, so no single task has to merge them all."""
    return (F.spark_partition_id() % _SKETCH_MERGE_BUCKETS).alias("lane")


def buyers_per_country(purchases: DataFrame, index: CountryIndex) -> DataFrame:
    """Return each country's exact purchase count and approximate distinct buyer count."""
    partial_sketches = (
        index.located(purchases.select("ip"))
        .groupBy("country_id", _sketch_merge_bucket())
        .agg(
            F.count("*").alias("sales_count"),
            F.hll_sketch_agg("ip", _HLL_LOG_REGISTERS).alias("buyers"),
        )
    )
    # Force a union: only then is the estimate computed from the registers alone, making it independent of row order.
    buyer_estimate = F.hll_sketch_estimate(
        F.hll_union(F.hll_union_agg("buyers"), F.hll_union_agg("buyers"))
    )
    return partial_sketches.groupBy("country_id").agg(
        F.sum("sales_count").alias("sales_count"),
        buyer_estimate.alias("buyer_estimate"),
    )


def daily_buyer_sketches(purchases: DataFrame) -> DataFrame:
    """Return the purchase count and a mergeable HyperLogLog sketch of buyers for each category and date."""
    return (
        filter_valid_buyer_events(purchases)
        .groupBy("category", times.utc_date("event_ts").alias("sale_date"))
        .agg(
            F.count("*").alias("sales_count"),
            F.hll_sketch_agg("ip", _HLL_LOG_REGISTERS).alias("buyers"),
        )
    )


def rolling_buyers(sketches: DataFrame, days: int = 28) -> DataFrame:
    """Estimate distinct buyers per category and date over the trailing `days` days, using only `daily_buyer_sketches`."""
    rolling_window = (
        Window.partitionBy("category")
        .orderBy(F.unix_date("sale_date"))
        .rangeBetween(1 - days, 0)
    )
    buyer_estimate = F.hll_sketch_estimate(
        F.hll_union_agg("buyers").over(rolling_window)
    )
    return sketches.select(
        "category", "sale_date", "sales_count", buyer_estimate.alias("buyer_estimate")
    )


def amount_quantiles(purchases: DataFrame) -> DataFrame:
    """Count the finite amounts in each category and estimate their median, 90th and 99th percentiles."""
    partial_sketches = (
        purchases.filter(money.is_finite("amount"))
        .groupBy("category", _sketch_merge_bucket())
        .agg(F.kll_sketch_agg_double("amount", _QUANTILE_SKETCH_SIZE).alias("amounts"))
    )
    merged = partial_sketches.groupBy("category").agg(
        F.kll_merge_agg_double("amounts", _QUANTILE_SKETCH_SIZE).alias("amounts")
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantile_cols = (
        F.kll_sketch_get_quantile_double("amounts", F.lit(quantile)).alias(name)
        for name, quantile in quantiles.items()
    )
    return merged.select(
        "category",
        F.kll_sketch_get_n_double("amounts").alias("amount_count"),
        *quantile_cols,
    )


def frequent_products(purchases: DataFrame) -> DataFrame:
    """Use a frequent-items sketch to return every product with at least 0.2% of purchases and none below 0.1%."""
    partial_sketches = (
        purchases.filter(F.isnotnull("good"))
        .groupBy(_sketch_merge_bucket())
        .agg(
            F.expr(f"approx_top_k_accumulate(good, {_MAX_TRACKED_PRODUCTS}) AS sketch"),
            F.count("*").alias("sales_count"),
        )
    )
    # At most 1,000 products can each have a 0.1% share. Group by a constant so Spark skips the combine on empty input.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {_MAX_TRACKED_PRODUCTS}), 1000) AS leaders"
        ),
        F.sum("sales_count").alias("total_count"),
    )
    top_products = merged.select(
        F.inline("leaders").alias("good", "count_estimate"), "total_count"
    )
    return top_products.filter("count_estimate >= total_count * 0.0015")


def sampled_country_spend(
    purchases: DataFrame,
    index: CountryIndex,
    downsample_factor: int = 10,
    seed: int = 2024,
) -> DataFrame:
    """Estimate purchase count and spend by country from a Bernoulli sample with probability `1 / downsample_factor`."""
    sampled_sales = aggregate_sales_by_country(
        purchases.sample(1 / downsample_factor, seed=seed), index
    )
    return sampled_sales.select(
        "country_id",
        (F.col("sales_count") * downsample_factor).alias("count_estimate"),
        money.to_money(money.multiply_cents("cents", F.lit(downsample_factor))).alias(
            "spend_estimate"
        ),
    )
