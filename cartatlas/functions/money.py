"""Monetary sums that are independent of row order.

Amounts are summed as a *cents* struct with three fields. `whole` is an exact decimal, so partial sums of any size
can be merged in any order. The other two are 0 for typical amounts: `fraction` holds fractional cents until the sum
is rounded, and `vast` holds amounts, in currency units, that are too large for a double to represent to the cent.
"""

import math

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from cartatlas.functions import ColumnOrName, as_column

CENTS_TYPE = "struct<whole: decimal(38, 0), fraction: double, vast: double>"
LARGE_AMOUNT_THRESHOLD = 2**53 / 100

_CENTS_FIELDS = ("whole", "fraction", "vast")


def is_finite(amount: ColumnOrName) -> Column:
    """Return whether the amount is finite, or null for null. NaN is false, as Spark orders it above infinity."""
    return F.abs(amount) < math.inf


def _make_cents_struct(*cols: Column) -> Column:
    return F.struct(
        *(col.alias(name) for col, name in zip(cols, _CENTS_FIELDS, strict=True))
    )


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to a cents struct, treating null and non-finite values as 0."""
    amount = as_column(amount)
    is_below_threshold = F.abs(amount) < LARGE_AMOUNT_THRESHOLD
    scaled = amount * 100
    rounded = F.rint(scaled)
    return _make_cents_struct(
        F.when(is_below_threshold, rounded)
        .otherwise(0.0)
        .cast("long")
        .cast("decimal(38, 0)"),
        F.when(
            is_below_threshold & (rounded / 100 != amount), scaled - rounded
        ).otherwise(0.0),
        F.when(~is_below_threshold & is_finite(amount), amount).otherwise(0.0),
    )


def total(cents: ColumnOrName, window: WindowSpec | None = None) -> Column:
    """Sum cents structs over a group or window."""
    field_sums = (F.sum(as_column(cents)[name]) for name in _CENTS_FIELDS)
    return _make_cents_struct(
        *(field_sum.over(window) if window else field_sum for field_sum in field_sums)
    )


def multiply_cents(cents: ColumnOrName, count: ColumnOrName) -> Column:
    """Multiply a cents struct by an integer count."""
    return _make_cents_struct(
        *(as_column(cents)[name] * as_column(count) for name in _CENTS_FIELDS)
    )


def round_cents(cents: ColumnOrName) -> Column:
    """Round half away from zero to an exact number of cents, excluding the `vast` field."""
    whole = as_column(cents)["whole"]
    fraction = as_column(cents)["fraction"]
    rounded = F.when(whole + fraction < 0, F.ceil(fraction - 0.5)).otherwise(
        F.floor(fraction + 0.5)
    )
    return F.when(fraction == 0, whole).otherwise(whole + rounded)


def to_money(cents: ColumnOrName) -> Column:
    """Convert a cents struct to a monetary amount rounded to two decimal places."""
    return round_cents(cents).cast("double") / 100 + as_column(cents)["vast"]
