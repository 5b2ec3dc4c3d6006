"""Recommend products to each buyer and evaluate the recommendations against later purchases.

The model assumes that a buyer picks a category in proportion to the products they own in it, then picks a product by
its popularity within that category. A prior of a few pseudo-purchases from the whole catalog smooths the estimate.
The best offers within a category are therefore its most popular products. If a buyer owns n products of a popularity
list, its first n + 10 entries contain their top ten, so joining on list rank gives the exact top ten without scoring
every buyer-product pair.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartatlas.functions import text
from cartatlas.operators.joins import Lookup
from cartatlas.operators.ordering import (
    RunningAggregate,
    WindowFrame,
    with_global_row_number,
    with_running_aggregates,
)
from cartatlas.operators.ranking import DEFAULT_TOP_N, ranking_order, top_n_per_group
from cartatlas.plans.buyers import filter_valid_buyer_events
from cartatlas.workspace import (
    materialize_with_metrics,
    materialize_with_partitioning,
    estimate_partition_count,
)

_PRIOR_PURCHASES = 3
# A category list's ID is the overall rank of its top product, which leaves 0 for the global list.
_GLOBAL_LIST_ID = 0
_PAGE_SIZE = 64


@dataclass(frozen=True)
class HitCounts:
    """Number of offers that were later purchased, for the model and for the popularity baseline."""

    model: int
    baseline: int


def split_by_time(purchases: DataFrame, cutoff_ts: int) -> tuple[DataFrame, DataFrame]:
    """Split purchases with a buyer, a product and a valid timestamp into those before the cutoff and the rest."""
    valid_purchases = filter_valid_buyer_events(purchases).filter(
        text.is_non_empty("good")
    )
    is_before_cutoff = F.col("event_ts") < cutoff_ts
    return valid_purchases.filter(is_before_cutoff), valid_purchases.filter(
        ~is_before_cutoff
    )


def _build_popularity_lists(buyer_products: DataFrame, pair_count: int) -> DataFrame:
    """Compute each product's rank and buyer share, overall and within its most frequent category."""
    products = (
        buyer_products.groupBy("good", "category")
        .count()
        .groupBy("good")
        .agg(
            F.sum("count").alias("buyers"),
            F.max(F.struct("count", "category"))["category"].alias("category"),
        )
    )
    return with_running_aggregates(
        with_global_row_number(
            products, ranking_order("buyers", "good"), "overall_rank"
        ),
        ["overall_rank"],
        RunningAggregate("list_id", "min", "overall_rank"),
        RunningAggregate("list_rank", "sum", F.lit(1)),
        RunningAggregate("list_buyers", "sum", "buyers", WindowFrame.WHOLE),
        within=["category"],
    ).select(
        "good",
        "overall_rank",
        "list_id",
        "list_rank",
        (F.col("buyers") / pair_count).alias("overall_share"),
        (F.col("buyers") / F.col("list_buyers")).alias("list_share"),
    )


def _page_index() -> Column:
    return F.expr(f"(list_rank - 1) DIV {_PAGE_SIZE}")


def _get_candidate_pages(
    owned_entries: DataFrame, top: int, num_partitions: int
) -> DataFrame:
    """Return, per buyer and list, the 64-position pages guaranteed to contain the first `top` unowned products.

    `owned_bits` is a bitmap of the page positions that the buyer owns, so even a gateway that owns most of the catalog
    produces many small rows rather than one large set. The result is partitioned by buyer, so the much larger set of
    candidate products can be ranked without a shuffle.
    """
    bit_mask = F.expr(f"1L << int((list_rank - 1) % {_PAGE_SIZE})")
    page_bitmaps = owned_entries.groupBy(
        "ip", "list_id", _page_index().alias("marked")
    ).agg(F.bit_or(bit_mask).alias("bits"))
    list_window = Window.partitionBy("ip", "list_id")
    running_window = list_window.orderBy("marked")
    owned_count = F.sum(F.bit_count("bits"))
    # Each bitmap row also covers the following pages with no owned products; the first also covers the preceding ones.
    page_ranges = page_bitmaps.repartition(num_partitions, "ip").select(
        "*",
        owned_count.over(running_window).alias("owned_so_far"),
        F.when(F.row_number().over(running_window) == 1, 0)
        .otherwise(F.col("marked"))
        .alias("first_page"),
        F.lead("marked").over(running_window).alias("next_marked"),
        owned_count.over(list_window).alias("owned_count"),
    )
    return (
        page_ranges.withColumn(
            "last_page",
            F.expr(
                f"least(next_marked - 1, (owned_so_far + {top} - 1) DIV {_PAGE_SIZE})"
            ),
        )
        .filter("first_page <= last_page")
        .withColumn("page", F.explode(F.sequence("first_page", "last_page")))
        .selectExpr(
            "ip",
            "list_id",
            "page",
            "owned_count",
            "if(page = marked, bits, 0) AS owned_bits",
        )
        .filter("~owned_bits != 0")
    )


class OfferModel:
    """Recommends `top` products per buyer, based on product ownership and popularity in `train_purchases`."""

    def __init__(self, train_purchases: DataFrame, top: int = DEFAULT_TOP_N):
        # Hash the category: only its identity matters here, and numeric values aggregate without a sort.
        buyer_products = train_purchases.groupBy("ip", "good").agg(
            F.max(F.xxhash64("category")).alias("category")
        )
        buyer_products, metrics = materialize_with_metrics(
            buyer_products, pair_count=F.count("*")
        )
        products = _build_popularity_lists(buyer_products, metrics["pair_count"])
        global_list_columns = {
            "list_id": F.lit(_GLOBAL_LIST_ID),
            "list_rank": F.col("overall_rank"),
            "list_share": F.lit(0.0),
        }
        self._top = top
        entries = Lookup(
            products.unionByName(products.withColumns(global_list_columns))
        )
        num_partitions = estimate_partition_count(
            train_purchases.sparkSession, metrics["pair_count"]
        )
        self._pages = materialize_with_partitioning(
            _get_candidate_pages(
                entries.join_to_pinned(buyer_products, ["good"]), top, num_partitions
            )
        )
        # Offers come from the leading pages of each list, so this lookup stays small however long the lists grow.
        candidate_pages = Lookup(self._pages.select("list_id", "page").distinct())
        candidate_entries = candidate_pages.join_to(
            entries.rows.withColumn("page", _page_index()),
            ["list_id", "page"],
            "left_semi",
        )
        self._entries = Lookup(candidate_entries.drop("page"))

    def offers(self) -> DataFrame:
        """Return each buyer's top unowned products with their rank in `place`, breaking ties by popularity."""
        score = F.col("owned_count") * F.col("list_share") + _PRIOR_PURCHASES * F.col(
            "overall_share"
        )
        scored = self._unowned(self._pages).select(
            "ip", "good", "overall_rank", score.alias("score")
        )
        order = ranking_order("score", "overall_rank")
        # Each product is on two lists, so keeping twice as many entries leaves enough after deduplication.
        shortlist = top_n_per_group(scored, ["ip"], order, 2 * self._top)
        deduplicated = shortlist.groupBy("ip", "good", "overall_rank").agg(
            F.max("score").alias("score")
        )
        return top_n_per_group(deduplicated, ["ip"], order, self._top).select(
            "ip", "place", "good"
        )

    def popular_offers(self) -> DataFrame:
        """Return the popularity baseline: each buyer's top unowned products by number of buyers."""
        candidates = self._unowned(
            self._pages.filter(F.col("list_id") == _GLOBAL_LIST_ID)
        )
        return top_n_per_group(candidates, ["ip"], ["overall_rank"], self._top).select(
            "ip", "place", "good"
        )

    def _unowned(self, pages: DataFrame) -> DataFrame:
        """Return the list entries at the first `top` unowned positions of each page."""
        last_bit = f"least(bit_count(owned_bits) + {self._top}, {_PAGE_SIZE}) - 1"
        unowned_rank = f"bit_count(~owned_bits << ({_PAGE_SIZE} - 1 - bit))"
        unowned_positions = (
            pages.withColumn("bit", F.expr(f"explode(sequence(0, {last_bit}))"))
            .filter(f"bit_get(owned_bits, bit) = 0 AND {unowned_rank} <= {self._top}")
            .withColumn("list_rank", F.expr(f"page * {_PAGE_SIZE} + bit + 1"))
        )
        return self._entries.join_to(unowned_positions, ["list_id", "list_rank"])


def count_hits(
    model_offers: DataFrame, baseline_offers: DataFrame, test_purchases: DataFrame
) -> HitCounts:
    """Count the model and baseline offers that the buyer later purchased."""
    all_offers = model_offers.withColumn("is_model", F.lit(True)).unionByName(
        baseline_offers.withColumn("is_model", F.lit(False))
    )
    hits = all_offers.join(
        test_purchases.select("ip", "good").distinct(), ["ip", "good"]
    )
    return HitCounts(
        *hits.agg(F.count_if("is_model"), F.count_if(~F.col("is_model"))).first()
    )
