"""Compute buyer anomaly scores, so that scripted or fraudulent traffic can be excluded from the rankings.

The model is unsupervised: it uses shop-wide rates to estimate the expected behaviour for a given purchase count.
A *lift* is the ratio of observed to expected, so a gateway with a million ordinary purchases has lifts near 1. The
score is the L2 norm of the logs of the lifts above 1, and the largest lift is reported as the main reason.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartatlas.functions import money, text, times
from cartatlas.operators.grouping import aggregate_by_keys
from cartatlas.operators.joins import Lookup
from cartatlas.operators.subnet_index import SubnetIndex
from cartatlas.plans.buyers import bursts
from cartatlas.workspace import materialize_with_metrics

# Reached by a single lift of 5, or by several smaller lifts combined.
SUSPICION_THRESHOLD = math.log(5)

_OVERPAID_FACTOR = 20
_HIDDEN_NETWORK_LIFT = 2.0
_UNLOCATED_LIFT = 1.5

# Events whose counts scale linearly with an ordinary buyer's purchase count.
_COUNTED_EVENTS = ("refund", "overpaid", "same_good")


def _aggregate_by_buyer_and_product(purchases: DataFrame) -> DataFrame:
    log_price = F.when(money.is_finite("amount"), F.log("amount"))
    valid_ts = F.when(times.is_valid_time("event_ts"), F.col("event_ts"))
    per_category = purchases.groupBy("ip", "good", "category").agg(
        F.count("*").alias("bought"),
        F.count_if(F.col("amount") < 0).alias("refunds"),
        F.count(log_price).alias("priced"),
        F.sum(log_price).alias("log_total"),
        F.max(log_price).alias("max_log_price"),
        F.min(valid_ts).alias("first_ts"),
    )
    return per_category.groupBy("ip", "good").agg(
        F.sum("bought").alias("bought"),
        F.sum("refunds").alias("refunds"),
        F.try_divide(F.sum("log_total"), F.sum("priced")).alias("mean_log_price"),
        F.max("max_log_price").alias("max_log_price"),
        F.min("first_ts").alias("first_ts"),
        F.collect_list(
            F.expr("struct(category, try_divide(log_total, priced) AS log_price)")
        ).alias("categories"),
    )


class BuyerProductStats:
    """Materialized purchase aggregates per buyer and product.

    Each row of `rows` includes the mean `log_price` for each of its `categories`. `open_minutes` estimates the
    duration of the shop's sales history.
    """

    def __init__(self, purchases: DataFrame):
        # Use the width of a uniform distribution with the same standard deviation, which a few outliers barely affect.
        open_minutes = F.greatest(
            F.stddev_pop("first_ts") * math.sqrt(12) / times.MINUTE, F.lit(1.0)
        )
        buyer_products = aggregate_by_keys(
            purchases.filter(text.is_non_empty("ip")),
            ["ip"],
            _aggregate_by_buyer_and_product,
        )
        self.rows, metrics = materialize_with_metrics(
            buyer_products, open_minutes=open_minutes
        )
        self.open_minutes = metrics["open_minutes"]


def _count_buyer_events(buyer_products: DataFrame) -> DataFrame:
    """Count each buyer's purchases, refunds, products bought far above average price and repeats of their top product."""
    avg_prices = Lookup(
        buyer_products.groupBy("good").agg(
            F.avg("mean_log_price").alias("usual_log_price")
        )
    )
    is_overpaid = F.col("max_log_price") > F.col("usual_log_price") + math.log(
        _OVERPAID_FACTOR
    )
    return (
        avg_prices.join_to_pinned(buyer_products, ["good"], "left")
        .groupBy("ip")
        .agg(
            F.sum("bought").alias("sales_count"),
            F.sum("refunds").alias("refund"),
            F.count_if(is_overpaid).alias("overpaid"),
            (F.max("bought") - 1).alias("same_good"),
        )
    )


def _smoothed_lift(observed: str, expected: Column) -> Column:
    """Return observed / expected with add-one smoothing, so a single event cannot flag a low-volume buyer."""
    return (F.col(observed) + 1) / (expected + 1)


def compute_buyer_lifts(
    purchases: DataFrame, blocks: DataFrame, stats: BuyerProductStats | None = None
) -> DataFrame:
    """Return each buyer's `sales_count`, `peak_per_minute` and lifts for bursts, refunds, prices, repeats and network.

    Pass `stats` to reuse aggregates already computed from the same purchases.
    """
    stats = stats or BuyerProductStats(purchases)
    all_bursts = aggregate_by_keys(purchases, ["ip"], partial(bursts, min_count=1))
    peaks = all_bursts.select("ip", F.col("peak_count").alias("peak_per_minute"))
    buyers, baselines = materialize_with_metrics(
        _count_buyer_events(stats.rows)
        .join(peaks, "ip", "left")
        .fillna({"peak_per_minute": 0}),
        peak=F.avg("peak_per_minute"),
        **{event: F.sum(event) / F.sum("sales_count") for event in _COUNTED_EVENTS},
    )

    purchases_per_minute = F.col("sales_count") / stats.open_minutes
    network_lift = F.when(F.isnull("is_plain"), _UNLOCATED_LIFT).when(
        ~F.col("is_plain"), _HIDDEN_NETWORK_LIFT
    )
    subnet_index = SubnetIndex.of(
        blocks.withColumn("is_plain", F.expr("NOT (is_proxy OR is_satellite)")),
        ["is_plain"],
    )
    return subnet_index.attach(buyers, tallied=True).select(
        "ip",
        "sales_count",
        "peak_per_minute",
        _smoothed_lift(
            "peak_per_minute", purchases_per_minute + baselines["peak"]
        ).alias("burst_lift"),
        *(
            _smoothed_lift(event, F.col("sales_count") * baselines[event]).alias(
                f"{event}_lift"
            )
            for event in _COUNTED_EVENTS
        ),
        network_lift.otherwise(1.0).alias("network_lift"),
    )


def score_buyers(
    purchases: DataFrame, blocks: DataFrame, threshold: float = SUSPICION_THRESHOLD
) -> DataFrame:
    """Return `compute_buyer_lifts` with `score`, `main_reason` (null if no lift exceeds 1) and `is_suspicious`."""
    buyers = compute_buyer_lifts(purchases, blocks)
    lifts = {
        name.removesuffix("_lift"): F.col(name)
        for name in buyers.columns
        if name.endswith("_lift")
    }
    score = F.sqrt(
        sum(F.log(F.greatest(lift, F.lit(1.0))) ** 2 for lift in lifts.values())
    )
    max_lift = F.greatest(
        *(
            F.struct(lift.alias("lift"), F.lit(name).alias("name"))
            for name, lift in lifts.items()
        )
    )
    scored = buyers.withColumns(
        {"score": score, "main_reason": F.when(max_lift["lift"] > 1, max_lift["name"])}
    )
    return scored.withColumn("is_suspicious", F.col("score") >= threshold)


def exclude_suspicious_buyers(purchases: DataFrame, blocks: DataFrame) -> DataFrame:
    """Filter out purchases from buyers that `score_buyers` flags as suspicious."""
    suspicious_buyers = Lookup(
        score_buyers(purchases, blocks).filter("is_suspicious").select("ip")
    )
    return suspicious_buyers.join_to(purchases, ["ip"], "left_anti").select(
        *purchases.columns
    )
