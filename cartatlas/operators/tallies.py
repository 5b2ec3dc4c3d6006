"""Sales aggregations that reduce groups of purchases to `sales_count` and `cents`.

Both measures are exact and additive, so fine-grained aggregates can be joined, rolled up, or stored and merged later.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartatlas.functions import ColumnOrName, money
from cartatlas.workspace import materialize


def _alias_aggregates(aggregates: dict[str, Column]) -> list[Column]:
    return [expr.alias(name) for name, expr in aggregates.items()]


def _sales_aggregates(extra_aggs: dict[str, Column]) -> list[Column]:
    return _alias_aggregates(
        {
            "sales_count": F.count("*"),
            **extra_aggs,
            "cents": money.total(money.to_cents("amount")),
        }
    )


def count_sales(purchases: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Count purchases by `keys`, returning the key columns and `sales_count`."""
    return purchases.groupBy(*keys).agg(F.count("*").alias("sales_count"))


def aggregate_sales(
    purchases: DataFrame, *keys: ColumnOrName, **extra_aggs: Column
) -> DataFrame:
    """Group by `keys` and compute `sales_count`, any `extra_aggs`, and `cents` (the sum of finite amounts)."""
    return purchases.groupBy(*keys).agg(*_sales_aggregates(extra_aggs))


def merge_sales_aggregates(
    sales: DataFrame, *keys: ColumnOrName, **extra_aggs: Column
) -> DataFrame:
    """Merge partial sales aggregates by `keys`, with the same column order as `aggregate_sales`."""
    aggregates = {
        "sales_count": F.sum("sales_count"),
        **extra_aggs,
        "cents": money.total("cents"),
    }
    return sales.groupBy(*keys).agg(*_alias_aggregates(aggregates))


def with_spend(sales: DataFrame) -> DataFrame:
    """Replace the `cents` column with `spend`, rounded to the nearest cent."""
    spend = money.to_money("cents").alias("spend")
    return sales.select(*(spend if name == "cents" else name for name in sales.columns))


def aggregate_sales_by_grouping_sets(
    purchases: DataFrame, grouping_sets: Sequence[Sequence[str]]
) -> list[DataFrame]:
    """Return one sales aggregate per grouping set, scanning the purchases only once.

    The grouping sets must be distinct. A subset of another set is rolled up from that set's aggregate.
    """
    if len(grouping_sets) <= 1:
        return [aggregate_sales(purchases, *keys) for keys in grouping_sets]

    maximal_sets = [
        sorted(keys)
        for keys in grouping_sets
        if not any(set(keys) < set(other) for other in grouping_sets)
    ]
    all_keys = sorted({key for keys in maximal_sets for key in keys})
    set_label = F.concat_ws(
        ",", *(F.when(F.grouping(key) == 0, key) for key in all_keys)
    )
    sales = materialize(
        purchases.groupingSets(maximal_sets, *all_keys).agg(
            *_sales_aggregates({"key_set": set_label})
        )
    )

    def roll_up_to(keys: Sequence[str]) -> DataFrame:
        source_keys = next(
            candidate for candidate in maximal_sets if set(keys) <= set(candidate)
        )
        source_sales = sales.filter(F.col("key_set") == ",".join(source_keys)).select(
            *keys, "sales_count", "cents"
        )
        return (
            source_sales
            if len(keys) == len(source_keys)
            else merge_sales_aggregates(source_sales, *keys)
        )

    return [roll_up_to(keys) for keys in grouping_sets]
