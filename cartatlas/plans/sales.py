"""Sales rankings for categories and products.

Every row counts as one purchase, including duplicates and refunds. Strings match exactly and null is a distinct value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartatlas.functions import money, text
from cartatlas.operators.joins import Lookup
from cartatlas.operators.ordering import (
    RunningAggregate,
    WindowFrame,
    with_global_row_number,
    with_running_aggregates,
)
from cartatlas.operators.ranking import (
    DEFAULT_TOP_N,
    ranking_order,
    top_name_by_metric,
    top_n_per_group,
)
from cartatlas.operators.tallies import count_sales, aggregate_sales
from cartatlas.sources.purchases import with_sale_dates
from cartatlas.workspace import materialize


def rank_categories(counts: DataFrame) -> DataFrame:
    """Add each category's global rank by `sales_count` as the `place` column."""
    return with_global_row_number(counts, ranking_order("sales_count", "category"))


def rank_top_products(counts: DataFrame, top: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the `top` products per category by `sales_count`, with their rank in `place`."""
    ranked = top_n_per_group(
        counts, ["category"], ranking_order("sales_count", "good"), top
    )
    return ranked.select("category", "place", "good", "sales_count")


def top_categories(purchases: DataFrame, top: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the most purchased categories in descending order of sales count."""
    return (
        count_sales(purchases, "category")
        .orderBy(ranking_order("sales_count", "category"))
        .limit(top)
    )


def top_products(purchases: DataFrame, top: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the most purchased products in each category, one row per category and rank (`place`)."""
    return rank_top_products(count_sales(purchases, "category", "good"), top)


def top_product_lists(purchases: DataFrame, top: int = DEFAULT_TOP_N) -> DataFrame:
    """Return one row per category with its most purchased products in a `products` array sorted by rank."""
    entries = F.collect_list(
        F.struct("place", F.struct("good", "sales_count").alias("product"))
    )
    return (
        top_products(purchases, top)
        .groupBy("category")
        .agg(F.sort_array(entries)["product"].alias("products"))
    )


def accumulate_category_counts(
    stored_counts: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Compute all-time counts per category by adding new purchases to the partial counts stored by previous runs."""
    previous_counts = stored_counts.selectExpr(
        "category", "coalesce(sales_count, 0) AS stored_count", "0L AS new_count"
    )
    new_counts = purchases.selectExpr(
        "category", "0L AS stored_count", "1L AS new_count"
    )
    sums = (F.sum(name).alias(name) for name in ("stored_count", "new_count"))
    merged = previous_counts.unionByName(new_counts).groupBy("category").agg(*sums)
    return merged.withColumn("sales_count", F.col("stored_count") + F.col("new_count"))


def normalized_category_counts(purchases: DataFrame) -> DataFrame:
    """Count purchases per category, merging spellings that differ only in case, surrounding spaces or Unicode form."""
    return (
        count_sales(purchases, "category")
        .withColumn("folded_category", text.normalize_text("category"))
        .groupBy("folded_category")
        .agg(
            top_name_by_metric("category", "sales_count").alias("usual_spelling"),
            F.count("category").alias("spelling_count"),
            F.sum("sales_count").alias("sales_count"),
        )
    )


def monthly_rank_changes(purchases: DataFrame, top: int = DEFAULT_TOP_N) -> DataFrame:
    """Return each month's top products per category, with their rank and sales count in the previous month.

    A previous rank may fall far outside the top N. Instead of ranking entire categories, it is computed by counting
    the products that outranked each of the few top products, which allows partial aggregation before any shuffle.
    """
    counts = materialize(
        count_sales(with_sale_dates(purchases), "month_start", "category", "good")
    )
    top_ranked = top_n_per_group(
        counts, ["month_start", "category"], ranking_order("sales_count", "good"), top
    )
    # Wrap the join keys in structs to make the joins null-safe for categories and products.
    group_key = F.struct("month_start", "category").alias("list_key")
    product_key = F.struct("good").alias("good_key")
    top_ranked = top_ranked.select("*", group_key, product_key)
    prev_month = counts.withColumn("month_start", F.add_months("month_start", 1))

    prev_counts = prev_month.select(
        group_key, product_key, F.col("sales_count").alias("previous_count")
    )
    top_ranked = Lookup(top_ranked.join(prev_counts, ["list_key", "good_key"], "left"))
    candidates = prev_month.select(
        group_key,
        F.col("good").alias("rival"),
        F.col("sales_count").alias("rival_count"),
    )
    ranks_at_or_above = "rival_count > previous_count OR rival_count = previous_count AND (rival <= good OR good IS NULL)"
    prev_ranks = (
        top_ranked.join_to(candidates, ["list_key"])
        .filter(ranks_at_or_above)
        .groupBy("list_key", "place")
        .agg(F.count("*").alias("previous_place"))
    )
    return (
        top_ranked.rows.join(prev_ranks, ["list_key", "place"], "left")
        .select(
            "month_start",
            "category",
            "place",
            "good",
            "sales_count",
            "previous_place",
            "previous_count",
        )
        .fillna({"previous_count": 0})
    )


def abc_classes(purchases: DataFrame) -> DataFrame:
    """Rank products with positive revenue by revenue and assign ABC classes covering 80, 15 and 5 percent of it."""
    revenue_columns = {
        "spend": money.to_money("cents"),
        "whole": money.round_cents("cents"),
        "vast": F.col("cents.vast"),
    }
    product_revenue = (
        aggregate_sales(purchases.filter(F.isnotnull("good")), "good")
        .withColumns(revenue_columns)
        .drop("cents")
        .filter("spend > 0")
    )
    ranked = with_running_aggregates(
        product_revenue,
        [F.desc("spend"), *ranking_order("whole", "good")],
        RunningAggregate("place", "sum", F.lit(1)),
        *(
            RunningAggregate(f"{part}_so_far", "sum", part)
            for part in ("whole", "vast")
        ),
        *(
            RunningAggregate(f"all_{part}", "sum", part, WindowFrame.WHOLE)
            for part in ("whole", "vast")
        ),
    )

    def is_preceding_share_below(percent: int) -> Column:
        """Check whether higher-ranked products total less than `percent` of revenue, subtracting in exact cents."""
        scaled_diff = F.expr(f"(whole_so_far - whole) * 100 - all_whole * {percent}")
        return (
            scaled_diff.cast("double") / 100**2
            + F.expr(f"vast_so_far - vast - all_vast * {percent / 100}D")
            < 0
        )

    share = F.expr(
        "(double(whole_so_far) / 100 + vast_so_far) / (double(all_whole) / 100 + all_vast) AS running_share"
    )
    abc_class = (
        F.when(is_preceding_share_below(80), "A")
        .when(is_preceding_share_below(95), "B")
        .otherwise("C")
        .alias("abc_class")
    )
    return ranked.select("good", "spend", "place", share, abc_class)
