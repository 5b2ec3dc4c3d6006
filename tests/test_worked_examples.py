"""Test queries against hand-calculated results on a small synthetic shop dataset."""

from datetime import date, datetime, timedelta

import pytest

from cartatlas.queries.catalogue import all_queries
from tests.support import GEO_HEADER, NEW_YEAR_TS, assert_same_rows, write_tables

SECONDS_PER_DAY = 86_400
JANUARY, FEBRUARY, APRIL = (date(2024, month, 1) for month in (1, 2, 4))

# IP ranges: country 1 covers 0-255, country 2 covers the nested 16-31 (listed twice), and country 3 covers 512-767.
RELEASE = ["0.0.0.0/24,1,1", "0.0.0.16/28,9,2", "0.0.0.16/28,8,2", "0.0.2.0/24,3,3"]
NEXT_RELEASE = ["0.0.0.0/24,1,1", "0.0.1.0/24,4,4"]

# Fields: good, amount, event time (seconds since NEW_YEAR_TS), category, ip, arrival delay (seconds).
SALES = [
    ("pot", 1.0, 0, "Kitchen", "0.0.0.1", 10),
    ("pan", 10.0, 60, "Kitchen", "0.0.0.1", 30),
    ("pot", 1.0, 120, "Kitchen", "0.0.0.17", -5),
    ("lid", 5.0, 1920, "Kitchen", "0.0.0.17", SECONDS_PER_DAY + 1),
    ("pan", 5.0, 31 * SECONDS_PER_DAY, "Kitchen", "0.0.0.1", 0),
    ("pot", 78.0, 91 * SECONDS_PER_DAY, "Kitchen", "0.0.0.17", 0),
]
UNDATED_SALES = [
    (None, 2.0, "0.0.1.250"),
    (None, 3.0, "0.0.0.255"),
    (" ", None, None),
    (None, 4.0, "::1"),
]

EXPECTED = {
    "geo_block_nesting": [(16, 28, 2, 1, 2, 1, 24, 1)],
    "geo_flat_ranges": [(1, 16, 1), (17, 30, 2), (31, 254, 1), (513, 766, 3)],
    "geo_nearest_block": [("0.0.1.250", 6, 3, 1, 2.0)],
    "geo_match_coverage": [
        ("located", 6, 2, 100.0, 0.6),
        ("unlisted", 1, 1, 2.0, 0.1),
        ("border", 1, 1, 3.0, 0.1),
        ("missing", 1, 0, 0.0, 0.1),
        ("not_ipv4", 1, 1, 4.0, 0.1),
    ],
    "geo_double_counting": [(1, 3, 16.0, 6, 100.0), (2, 3, 84.0, 6, 168.0)],
    "geo_joined_view": [
        (1, "Kitchen", 6, 100.0, 3, 16.0),
        (2, "Kitchen", 6, 168.0, 3, 84.0),
        (None, None, 4, 9.0, 4, 9.0),
    ],
    "geo_registered_vs_used": [(1, 1, 3, 16.0), (2, 9, 3, 84.0)],
    "geo_release_impact": [(2, 1, 3, 1, 84.0), (None, 4, 1, 1, 2.0)],
    "geo_sum_as_of": [
        (JANUARY, 1, 2, 11.0),
        (JANUARY, 2, 2, 6.0),
        (FEBRUARY, 1, 1, 5.0),
        (APRIL, 1, 1, 78.0),
    ],
    "spend_rollup": [
        ("all", None, None, None, 10, 5, 109.0),
        ("continent", "Europe", None, None, 6, 2, 100.0),
        ("continent", None, None, None, 4, 3, 9.0),
        ("country", "Europe", 1, None, 3, 1, 16.0),
        ("country", "Europe", 2, None, 3, 1, 84.0),
        ("country", None, None, None, 4, 3, 9.0),
        ("category", "Europe", 1, "Kitchen", 3, 1, 16.0),
        ("category", "Europe", 2, "Kitchen", 3, 1, 84.0),
        ("category", None, None, None, 4, 3, 9.0),
    ],
    "daily_country_spend": [
        (1, JANUARY, 2, 11.0, 11.0, 11.0),
        (1, FEBRUARY, 1, 5.0, 5.0, 16.0),
        (2, JANUARY, 2, 6.0, 6.0, 6.0),
        (2, APRIL, 1, 78.0, 78.0, 84.0),
    ],
    "buyer_cohorts_by_country": [
        (1, JANUARY, 0, 1, 11.0, 1.0),
        (1, JANUARY, 1, 1, 5.0, 1.0),
        (2, JANUARY, 0, 1, 6.0, 1.0),
        (2, JANUARY, 3, 1, 78.0, 1.0),
    ],
    "monthly_top_product_moves": [
        (JANUARY, "Kitchen", 1, "pot", 2, None, 0),
        (JANUARY, "Kitchen", 2, "lid", 1, None, 0),
        (JANUARY, "Kitchen", 3, "pan", 1, None, 0),
        (FEBRUARY, "Kitchen", 1, "pan", 1, 3, 1),
        (APRIL, "Kitchen", 1, "pot", 1, None, 0),
    ],
    "product_abc_classes": [
        ("pot", 80.0, 1, 0.8, "A"),
        ("pan", 15.0, 2, 0.95, "B"),
        ("lid", 5.0, 3, 1.0, "C"),
    ],
    "price_outliers": [
        ("pot", 78.0, NEW_YEAR_TS + 91 * SECONDS_PER_DAY, "0.0.0.17", 1.0)
    ],
    "arrival_delay_by_day": [
        (JANUARY, 4, 1, 1, 10, SECONDS_PER_DAY + 1, SECONDS_PER_DAY + 1),
        (FEBRUARY, 1, 0, 0, 0, 0, 0),
        (APRIL, 1, 0, 0, 0, 0, 0),
    ],
    "purchases_profile": [
        ("good", 3, 1, 6, 3),
        ("amount", 1, 0, 9, 7),
        ("event_ts", 0, 4, 6, 6),
        ("category", 4, 0, 6, 1),
        ("ip", 1, 1, 8, 4),
    ],
    "goods_bought_next": [("pot", 1, "lid", 1, 0.5), ("pot", 2, "pan", 1, 0.5)],
}


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory) -> str:
    base_time = datetime(2024, 1, 1)
    purchases = [
        (
            good,
            amount,
            NEW_YEAR_TS + offset,
            category,
            ip,
            base_time + timedelta(seconds=offset + delay),
        )
        for good, amount, offset, category, ip, delay in SALES
    ]
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        purchases=purchases
        + [
            (good, amount, 0, None, ip, base_time) for good, amount, ip in UNDATED_SALES
        ],
        geo_lines=list(enumerate([GEO_HEADER, *RELEASE])),
        geo_next_lines=list(enumerate([GEO_HEADER, *NEXT_RELEASE])),
        countries=[("1", "Oneland", "Europe"), ("2", "Twoland", "Europe")],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_calculated_result(spark, shop_dir, name):
    assert_same_rows(all_queries()[name](spark, shop_dir), EXPECTED[name])
