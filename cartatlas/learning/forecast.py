"""Forecast daily purchases per category using a linear trend and weekly seasonality.

The least-squares fit of one slope and seven weekday intercepts has a closed form in which days without purchases
contribute nothing to any sum. Two aggregations therefore fit all categories at once, without filling in missing dates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartatlas.functions import times
from cartatlas.operators.tallies import count_sales

_DAYS_PER_WEEK = 7
_MIN_HISTORY_DAYS = 2 * _DAYS_PER_WEEK


def _get_history_range(purchases: DataFrame) -> range:
    """Return the range of epoch days from the earliest to the latest `received_at`, inclusive."""
    received_day = F.unix_date(F.col("received_at").cast("date"))
    first_day, last_day = purchases.agg(
        F.min(received_day), F.max(received_day)
    ).first()
    return range(0) if first_day is None else range(first_day, last_day + 1)


def forecast_category_sales(purchases: DataFrame, horizon_days: int = 14) -> DataFrame:
    """Forecast each category's daily `expected_count` after the history. Return no rows if it spans under two weeks."""
    history = _get_history_range(purchases)
    if len(history) < _MIN_HISTORY_DAYS:
        purchases, history = purchases.filter(F.lit(False)), range(_MIN_HISTORY_DAYS)

    days_by_weekday = [
        range(weekday, len(history), _DAYS_PER_WEEK)
        for weekday in range(_DAYS_PER_WEEK)
    ]
    mean_days = [(days[0] + days[-1]) / 2 for days in days_by_weekday]
    sum_squares = sum(
        (day - mean) ** 2
        for days, mean in zip(days_by_weekday, mean_days, strict=True)
        for day in days
    )
    weekday = F.col("day") % _DAYS_PER_WEEK
    centered_day = F.col("day") - F.lit(mean_days)[weekday]

    train_df = purchases.filter(
        F.col("event_ts").between(
            history.start * times.DAY, history.stop * times.DAY - 1
        )
    )
    day = times.period_number(
        F.col("event_ts") - history.start * times.DAY, times.DAY
    ).cast("int")
    slope = F.sum(centered_day * F.col("sales_count")) / sum_squares
    weekday_means = (
        F.sum(F.when(weekday == weekday_index, F.col("sales_count")).otherwise(0))
        / len(days)
        for weekday_index, days in enumerate(days_by_weekday)
    )
    return (
        count_sales(train_df, "category", day.alias("day"))
        .groupBy("category")
        .agg(slope.alias("slope"), F.array(*weekday_means).alias("means"))
        .withColumn(
            "day",
            F.explode(F.lit(list(range(len(history), len(history) + horizon_days)))),
        )
        .select(
            "category",
            F.date_from_unix_date(F.col("day") + history.start).alias("forecast_date"),
            F.round(F.col("means")[weekday] + F.col("slope") * centered_day, 8).alias(
                "expected_count"
            ),
        )
    )
