"""Tests for sessions, bursts and baskets, covering boundary conditions and data skew from a gateway IP."""

import itertools
import random

import pytest

from cartatlas.operators.joins import find_hot_keys
from cartatlas.plans import baskets, buyers
from cartatlas.queries import inputs
from cartatlas.queries.catalogue import all_queries, get_reference_sql
from tests.support import (
    NEW_YEAR_TS,
    assert_same_rows,
    create_df,
    make_purchase,
    run_sql,
    write_tables,
)


@pytest.fixture(scope="module")
def gateway_dir(tmp_path_factory):
    rng = random.Random(6)
    gap_seconds = rng.choices(
        [0, 3, 59, 60, 1800, 1801, 9000], [30, 30, 5, 5, 2, 2, 1], k=24_000
    )
    rows = [
        make_purchase(
            rng.choice("abcd"),
            0.1,
            ts,
            rng.choice([None, *"uvwxyz"]),
            rng.choice(["gateway", f"ip {ts % 40}"]),
        )
        for ts in itertools.accumulate(gap_seconds, initial=NEW_YEAR_TS)
    ]
    return write_tables(
        tmp_path_factory.mktemp("gateway"),
        purchases=rows + [make_purchase(ip="copies")] * 12_000,
    )


@pytest.mark.parametrize(
    "name", ["buyer_sessions", "purchase_bursts", "goods_bought_next"]
)
def test_queries_with_hot_keys_match_reference_sql(spark, gateway_dir, name):
    assert find_hot_keys(inputs.purchases(spark, gateway_dir), ["ip"]) is not None
    assert_same_rows(
        all_queries()[name](spark, gateway_dir),
        run_sql(gateway_dir, get_reference_sql(name))[1],
    )


def test_session_splits_only_when_gap_exceeds_thirty_minutes(spark):
    rows = [make_purchase(event_ts=ts) for ts in (1000, 1000, 2800, 4601)]
    sessions_df = buyers.sessionize(create_df(spark, rows, "purchases")).drop("ip")
    assert_same_rows(
        sessions_df, [(1000, 2800, 1, 3, 1, 3.0), (4601, 4601, 2, 1, 1, 1.0)]
    )


def test_burst_window_crosses_midnight_and_excludes_sixty_second_boundary(spark):
    rows = [
        make_purchase(ip=ip, event_ts=NEW_YEAR_TS - offset)
        for ip, offset in (("quick", 59), ("slow", 60))
    ]
    rows += [make_purchase(ip="quick"), make_purchase(ip="slow")] * 9
    assert_same_rows(
        buyers.bursts(create_df(spark, rows, "purchases")),
        [("quick", 10, NEW_YEAR_TS, 10)],
    )


def test_category_set_with_exactly_two_percent_support_is_frequent(spark):
    buyer_counts = {"common": 300, "just enough": 7, "too few": 6}
    rows = [
        make_purchase(ip=f"ip {n}", category=category)
        for category, count in buyer_counts.items()
        for n in range(count)
    ]
    rows += [make_purchase(ip=f"ip {n}", category=f"own {n}") for n in range(300, 350)]
    result_df = baskets.frequent_category_sets(
        create_df(spark, rows, "purchases")
    ).select("categories", "buyer_count")
    assert_same_rows(
        result_df,
        [(["common"], 300), (["just enough"], 7), (["common", "just enough"], 7)],
    )
