"""Tests that approximate aggregations stay within their documented error bounds, compared with exact results."""

import bisect
import math
import random

from cartatlas.operators.subnet_index import CountryIndex
from cartatlas.plans import estimates
from cartatlas.queries import approximate
from cartatlas.queries.catalogue import with_shared_ctes
from tests.conftest import LARGE_TABLE_SETTINGS
from tests.support import (
    assert_same_rows,
    create_geo_blocks_df,
    create_df,
    make_purchase,
    run_sql,
)


def get_exact_rows(data_dir, query):
    return run_sql(data_dir, with_shared_ctes(query))[1]


def test_buyers_per_country(spark, either_route, larger_sample_dir):
    query = "SELECT country_id, count(*), count(DISTINCT ip) FROM located GROUP BY country_id"
    expected = sorted(get_exact_rows(larger_sample_dir, query))
    actual = (
        approximate.approx_buyers_per_country(spark, larger_sample_dir)
        .orderBy("country_id")
        .collect()
    )
    for row, (country_id, sales_count, buyer_count) in zip(
        actual, expected, strict=True
    ):
        assert (row.country_id, row.sales_count) == (country_id, sales_count)
        assert row.buyer_estimate >= 1
        assert abs(row.buyer_estimate - buyer_count) <= max(2, buyer_count / 10)


def test_buyer_estimates_do_not_depend_on_join_strategy(spark, configure):
    purchases_df = spark.range(90_000).selectExpr(
        "printf('10.%d.%d.%d', id % 3, id % 251, id % 256) AS ip"
    )
    geo_blocks_df = create_geo_blocks_df(
        spark, "10.0.0.0/8,,1", "10.1.0.0/16,,2", "10.2.0.0/20,,3"
    )
    broadcast_result = estimates.buyers_per_country(
        purchases_df.coalesce(1), CountryIndex(geo_blocks_df)
    ).collect()
    configure(LARGE_TABLE_SETTINGS)
    assert_same_rows(
        estimates.buyers_per_country(purchases_df, CountryIndex(geo_blocks_df)),
        broadcast_result,
    )


def test_rolling_buyers(spark, larger_sample_dir):
    query = """
        SELECT DISTINCT category, sale_date, count(*) OVER (PARTITION BY category, sale_date),
               count(DISTINCT ip) OVER (PARTITION BY category ORDER BY sale_date RANGE INTERVAL 27 DAYS PRECEDING)
        FROM sales WHERE ip <> '' AND sale_date IS NOT NULL"""
    expected = {row[:3]: row[3] for row in get_exact_rows(larger_sample_dir, query)}
    actual = {
        row[:3]: row[3]
        for row in approximate.approx_rolling_buyers(spark, larger_sample_dir).collect()
    }
    assert actual.keys() == expected.keys()
    assert all(
        abs(actual[key] - buyer_count) <= max(2, buyer_count / 20)
        for key, buyer_count in expected.items()
    )


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    purchases_df = spark.range(300_000).selectExpr(
        "string(id % 200000) AS ip", "1 + id AS event_ts", "'Toys' AS category"
    )
    sketches_df = estimates.daily_buyer_sketches(purchases_df)
    assert max(len(row.buyers) for row in sketches_df.collect()) < 10_000
    latest = estimates.rolling_buyers(sketches_df).orderBy("sale_date").collect()[-1]
    assert abs(latest.buyer_estimate - 200_000) <= 10_000


def test_amount_quantiles(spark):
    rng = random.Random(8)
    amounts = {
        None: [-1.0],
        "few": [0.0, 2.0, 2.0],
        "many": sorted(rng.expovariate(1) for _ in range(60_000)),
    }
    rows = [
        (category, amount) for category, values in amounts.items() for amount in values
    ]
    rows += [
        (category, amount)
        for category in ("few", "none")
        for amount in (None, math.nan, math.inf)
    ]
    actual = estimates.amount_quantiles(
        create_df(spark, rows, "category string, amount double")
    ).collect()
    assert {row.category: row.amount_count for row in actual} == {
        name: len(values) for name, values in amounts.items()
    }
    for row in actual:
        values = amounts[row.category]
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = range(
                bisect.bisect_left(values, value) + 1,
                bisect.bisect_right(values, value) + 1,
            )
            assert any(
                abs(rank - quantile * len(values)) <= len(values) / 1000 + 1
                for rank in ranks
            )


def test_frequent_products_when_cardinality_exceeds_sketch_capacity(
    spark, either_route
):
    product_expr = """CASE WHEN id < 399 THEN 'too rare' WHEN id >= 399200 THEN 'just enough'
                   WHEN id % 3 = 0 THEN 'hot' ELSE string(id) END"""
    purchases_df = (
        spark.range(400_000)
        .selectExpr(f"{product_expr} AS good")
        .union(spark.range(9000).selectExpr("NULL"))
    )
    actual = {
        row.good: row for row in estimates.frequent_products(purchases_df).collect()
    }
    assert actual.keys() == {"hot", "just enough"}
    assert {row.total_count for row in actual.values()} == {400_000}
    assert abs(actual["just enough"].count_estimate - 800) <= 400
    assert abs(actual["hot"].count_estimate - len(range(399, 399_200, 3))) <= 400


def test_frequent_products_are_exact_for_small_input(spark):
    purchases_df = create_df(
        spark, [make_purchase(good) for good in ("", "a", "a", None)], "purchases"
    )
    assert_same_rows(
        estimates.frequent_products(purchases_df), [("", 1, 3), ("a", 2, 3)]
    )


def test_sampled_country_spend(spark, larger_sample_dir):
    query = "SELECT country_id, count(*), sum(money)::DOUBLE, sum(money::DOUBLE ** 2) FROM located GROUP BY 1"
    actual = {
        row[0]: row[1:]
        for row in approximate.sampled_country_spend(spark, larger_sample_dir).collect()
    }

    def is_within_bounds(country_id, count, spend, sum_squares):
        count_estimate, spend_estimate = actual.get(country_id, (0, 0))
        return (
            abs(count_estimate - count) <= 12 * count**0.5
            and abs(spend_estimate - spend) <= 12 * sum_squares**0.5
        )

    within_bounds = [
        is_within_bounds(*row) for row in get_exact_rows(larger_sample_dir, query)
    ]
    assert sum(within_bounds) >= 0.9 * len(within_bounds)
    assert all(count % 10 == 0 for count, _ in actual.values())
