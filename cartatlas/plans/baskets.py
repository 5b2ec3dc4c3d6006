"""Market basket and purchase sequence analysis.

A *transition* is a pair of consecutive purchases of different products by the same buyer, at most 30 minutes apart.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartatlas.functions import text, times
from cartatlas.operators.graph import connected_components, page_rank
from cartatlas.operators.joins import Lookup, find_hot_keys
from cartatlas.operators.ranking import DEFAULT_TOP_N, ranking_order, top_n_per_group
from cartatlas.plans.buyers import (
    SESSION_GAP,
    filter_valid_buyer_events,
    with_overlapping_periods,
)
from cartatlas.workspace import materialize

_TRANSITION_PERIOD = 4 * times.HOUR


def _pair_consecutive_purchases(events: DataFrame) -> DataFrame:
    """Pair each `is_own` purchase (`next_good`) with the previous `good` in its IP and `period`; `pause` is the gap."""
    period_window = Window.partitionBy("ip", "period").orderBy("event_ts", "good")
    pairs = events.select(
        "is_own",
        F.lag("good").over(period_window).alias("good"),
        F.col("good").alias("next_good"),
        (F.col("event_ts") - F.lag("event_ts").over(period_window)).alias("pause"),
    )
    return pairs.filter("is_own").drop("is_own")


def _pair_consecutive_hot_ip_purchases(events: DataFrame) -> DataFrame:
    """Pair consecutive purchases within each minute, then link minutes using only their first and last purchases."""
    events = events.withColumns(
        {"period": times.period_number("event_ts", times.MINUTE), "is_own": F.lit(True)}
    )
    purchase = F.struct("event_ts", "good")
    minute_bounds = events.groupBy("ip", "period").agg(
        F.min(purchase).alias("opening"), F.max(purchase).alias("closing")
    )
    lagged = minute_bounds.withColumn(
        "before", F.lag("closing").over(Window.partitionBy("ip").orderBy("period"))
    )
    boundary_pairs = lagged.selectExpr(
        "before.good", "opening.good AS next_good", "opening.event_ts - before.event_ts"
    )
    return _pair_consecutive_purchases(events).union(boundary_pairs)


def count_transitions(purchases: DataFrame) -> DataFrame:
    """Count transitions from each `good` to each `next_good`. Duplicate purchase rows do not affect the result."""
    events = (
        filter_valid_buyer_events(purchases)
        .filter(text.is_non_empty("good"))
        .select("ip", "event_ts", "good")
    )
    is_hot_ip = find_hot_keys(events, ["ip"])
    regular_events = events if is_hot_ip is None else events.filter(~is_hot_ip)
    # Duplicates sort next to each other and add no transitions, so deduplication is only worth a shuffle for hot IPs.
    pairs = _pair_consecutive_purchases(
        with_overlapping_periods(regular_events, _TRANSITION_PERIOD, SESSION_GAP)
    )
    if is_hot_ip is not None:
        pairs = pairs.union(
            _pair_consecutive_hot_ip_purchases(events.filter(is_hot_ip).distinct())
        )
    transitions = pairs.filter(f"good != next_good AND pause <= {SESSION_GAP}")
    return transitions.groupBy("good", "next_good").agg(
        F.count("*").alias("step_count")
    )


def top_next_products(purchases: DataFrame, top: int = DEFAULT_TOP_N) -> DataFrame:
    """Return each product's most frequent next products, with their share of its outgoing transitions."""
    transitions = count_transitions(purchases)
    outgoing_totals = transitions.groupBy("good").agg(
        F.sum("step_count").alias("all_steps")
    )
    ranked = top_n_per_group(
        transitions, ["good"], ranking_order("step_count", "next_good"), top
    ).join(outgoing_totals, "good")
    return ranked.selectExpr(
        "good",
        "place",
        "next_good",
        "step_count",
        "step_count / all_steps AS step_share",
    )


def _filter_strong_edges(
    transitions: DataFrame, min_transitions: int, share_denominator: int
) -> DataFrame:
    """Keep undirected edges with at least `min_transitions` and `1 / share_denominator` of each endpoint's transitions.

    The share threshold limits each product to `share_denominator` edges.
    """
    both_directions = "inline(array(struct(good, next_good AS other), struct(next_good AS good, good AS other)))"
    edges = (
        transitions.selectExpr(both_directions, "step_count")
        .groupBy("good", "other")
        .agg(F.sum("step_count").alias("steps"))
    )
    totals = edges.groupBy("good").agg(F.sum("steps").alias("all_steps"))
    top_edges = top_n_per_group(
        edges, ["good"], ranking_order("steps", "other"), share_denominator
    ).join(totals, "good")
    return (
        top_edges.filter(
            f"steps >= {min_transitions} AND steps * {share_denominator} >= all_steps"
        )
        .groupBy(
            F.least("good", "other").alias("source"),
            F.greatest("good", "other").alias("target"),
        )
        .agg(F.count("*").alias("agreeing_ends"))
        .filter("agreeing_ends = 2")
    )


def product_families(
    purchases: DataFrame, min_transitions: int = 2, share_denominator: int = 10
) -> DataFrame:
    """Label products linked by strong edges with their connected component's smallest `good` and its size."""
    members = connected_components(
        _filter_strong_edges(
            count_transitions(purchases), min_transitions, share_denominator
        )
    )
    families = members.groupBy("component").agg(
        F.min("node").alias("family_good"), F.count("*").alias("family_size")
    )
    return (
        Lookup(families)
        .join_to(members, ["component"])
        .selectExpr("node AS good", "family_good", "family_size")
    )


def product_page_rank(purchases: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each product's PageRank `score` in the transition graph, weighted by transition count."""
    edges = count_transitions(purchases).toDF("source", "target", "weight")
    return page_rank(edges, iterations).withColumnRenamed("node", "good")


def _mine_frequent_itemsets(baskets: DataFrame, min_buyers: int) -> Iterator[DataFrame]:
    """Yield the itemsets with at least `min_buyers` buyers, one size at a time, from sorted baskets in `rest`.

    Each row counts the `buyers` who share a frequent prefix (`items`) and the same suffix (`rest`). Extending the
    prefix with one suffix item generates the next size's candidates. Identical rows are merged, and no stage needs
    all of an item's rows in one task.
    """
    projected = baskets.withColumn("items", F.expr("slice(rest, 1, 0)"))
    while True:
        projected = materialize(
            projected.filter("size(rest) > 0")
            .groupBy("items", "rest")
            .agg(F.sum("buyers").alias("buyers"))
        )
        candidates = projected.selectExpr("*", "posexplode(rest)").selectExpr(
            "concat(items, array(col)) AS items",
            "slice(rest, pos + 2, size(rest)) AS rest",
            "buyers",
        )
        support_counts = candidates.groupBy("items").agg(
            F.sum("buyers").alias("buyer_count")
        )
        frequent_itemsets = Lookup(
            support_counts.filter(F.col("buyer_count") >= min_buyers),
            set_count=F.count("*"),
        )
        yield frequent_itemsets.rows
        if frequent_itemsets.measured["set_count"] < 2:
            return
        projected = frequent_itemsets.join_to(candidates, ["items"], "left_semi")


def frequent_category_sets(
    purchases: DataFrame, min_support: float = 0.02
) -> DataFrame:
    """Find category sets of any size that at least a `min_support` fraction of buyers have purchased from.

    Baskets contain only frequent categories, sorted by ascending frequency, to reduce the number of candidates.
    """
    valid_purchases = purchases.filter(
        text.is_non_empty("ip") & text.is_non_empty("category")
    )
    buyer_categories = materialize(valid_purchases.select("ip", "category").distinct())
    total_buyers = buyer_categories.select("ip").distinct().count()
    min_buyers = max(1, math.ceil(Fraction(str(min_support)) * total_buyers))
    frequent_categories = Lookup(
        buyer_categories.groupBy("category")
        .count()
        .filter(F.col("count") >= min_buyers)
    )
    sorted_items = F.sort_array(F.collect_list(F.struct("count", "category")))[
        "category"
    ].alias("rest")
    baskets = (
        frequent_categories.join_to(buyer_categories, ["category"])
        .groupBy("ip")
        .agg(sorted_items, F.lit(1).alias("buyers"))
    )
    return reduce(DataFrame.union, _mine_frequent_itemsets(baskets, min_buyers)).select(
        F.sort_array("items").alias("categories"),
        F.size("items").alias("set_size"),
        "buyer_count",
        (F.col("buyer_count") / total_buyers).alias("buyer_share"),
    )
