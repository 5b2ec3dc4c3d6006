"""Tests for the money, time and text functions, using synthetic values that include deliberately malformed ones."""

import math
import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from cartatlas.functions import money, text, times
from cartatlas.plans.sql_access import register_functions
from tests.support import assert_same_rows, create_df


def total(spark, amounts):
    amounts_df = create_df(spark, [(amount,) for amount in amounts], "amount double")
    total_df = amounts_df.agg(money.total(money.to_cents("amount")).alias("cents"))
    register_functions(spark)
    sql_expr = "to_money(cents.whole, cents.fraction, cents.vast)"
    column_result, sql_result = total_df.select(
        money.to_money("cents"), F.expr(sql_expr)
    ).first()
    assert column_result == sql_result
    return column_result


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        ([0.1, 0.2], 0.3),
        ([None, math.nan, math.inf, -math.inf], 0.0),
        ([5.0, -7.25], -2.25),
        ([0.004] * 3, 0.01),
        ([-0.125], -0.13),
        ([2.0**200, 1.0], 2.0**200),
        ([1e307, 0.01], 1e307),
        ([1e307, 0.01, -1e307], 0.01),
    ],
)
def test_finite_amounts_are_summed_and_then_rounded(spark, amounts, expected):
    assert total(spark, amounts) == expected


def test_large_total_preserves_small_amounts(spark):
    amounts = [2e13, *[0.01] * 5000]
    random.Random(0).shuffle(amounts)
    assert total(spark, amounts) == 2e13 + 50


def test_total_is_order_independent_beyond_double_precision(spark):
    gains = [8e13] * 400
    small_amounts = [0.01] * 1000
    losses = [-8e13] * 400
    assert (
        total(spark, gains + small_amounts + losses)
        == total(spark, gains + losses + small_amounts)
        == 10.0
    )


def test_dates_use_utc_and_are_null_for_invalid_timestamps(spark):
    cases = [
        (1, date(1970, 1, 1), date(1970, 1, 1)),
        (1_709_251_199, date(2024, 2, 29), date(2024, 2, 1)),
        (1_709_251_200, date(2024, 3, 1), date(2024, 3, 1)),
        (4_102_444_799, date(2099, 12, 31), date(2099, 12, 1)),
        *((ts, None, None) for ts in (None, 0, -1, 4_102_444_800, 2**63 - 1)),
    ]
    assert_same_rows(
        create_df(spark, cases, "ts bigint").select(
            "ts", times.utc_date("ts"), times.utc_month("ts")
        ),
        cases,
    )


def test_timestamp_in_session_timezone_dst_gap_is_read_as_utc(spark):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 999_999)
    seconds = (
        create_df(spark, [(timestamp,)], "moment timestamp_ntz")
        .select(times.epoch_seconds("moment"))
        .first()[0]
    )
    assert seconds == int(timestamp.replace(tzinfo=UTC).timestamp())


def test_numbers_are_parsed_strictly(spark):
    cases = [
        ("5", 5, 5.0),
        ("+005", 5, 5.0),
        ("-2147483648", -(2**31), -(2.0**31)),
        ("2147483648", None, 2.0**31),
    ]
    cases += [("5.", None, 5.0), ("-.5e1", None, -5.0)]
    cases += [
        (invalid, None, None)
        for invalid in (
            None,
            "",
            " 5",
            "5\n",
            "5d",
            "0x5",
            "5,2",
            "$5",
            "NaN",
            "５",
            "-",
            "1e",
        )
    ]
    fields_df = create_df(spark, cases, "field string")
    assert_same_rows(
        fields_df.select(
            "field", text.parse_integer("field"), text.parse_decimal("field")
        ),
        cases,
    )


def test_normalize_text_preserves_accents_and_inner_spaces(spark):
    cases = [
        (" CAFÉ  X ", "café  x"),
        ("ΟΔΟΣ", "οδος"),
        ("Straße", "straße"),
        ("\tA", "\ta"),
        ("  ", None),
    ]
    cases.append((None, None))
    assert_same_rows(
        create_df(spark, cases, "name string").select(
            "name", text.normalize_text("name")
        ),
        cases,
    )
