"""Buyer behaviour over time. Buyers are keyed by IP string, so one shared gateway can account for a third of sales."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartatlas.functions import money, text, times
from cartatlas.operators.intervals import assign_interval_groups
from cartatlas.operators.joins import find_hot_keys
from cartatlas.operators.tallies import (
    merge_sales_aggregates,
    count_sales,
    aggregate_sales,
    with_spend,
)

SESSION_GAP = 30 * times.MINUTE


def filter_valid_buyer_events(purchases: DataFrame) -> DataFrame:
    """Keep purchases with a non-empty IP and a valid timestamp."""
    return purchases.filter(text.is_non_empty("ip") & times.is_valid_time("event_ts"))


def with_overlapping_periods(
    df: DataFrame, period_seconds: int, lookback_seconds: int
) -> DataFrame:
    """Add the `period` of `event_ts`, so windows can be partitioned by IP and period instead of IP alone.

    Rows in the last `lookback_seconds` of a period are replicated into the next period with `is_own` set to false.
    """
    event_period = times.period_number("event_ts", period_seconds)
    last_period = times.period_number(
        F.col("event_ts") + lookback_seconds, period_seconds
    )
    return df.withColumn(
        "period", F.explode(F.sequence(event_period, last_period))
    ).withColumn("is_own", F.col("period") == event_period)


def time_range_aggregates(
    start_col: str = "start_ts", end_col: str = "end_ts"
) -> dict[str, Column]:
    """Return aggregate expressions for a group's earliest start (`start_ts`) and latest end (`end_ts`)."""
    return {"start_ts": F.min(start_col), "end_ts": F.max(end_col)}


def aggregate_by_time_slot(purchases: DataFrame, gap: int, *keys: str) -> DataFrame:
    """Aggregate sales by IP, `slot` of `gap` seconds and `keys`. A slot is too short to span two sessions."""
    slot = times.period_number("event_ts", gap).alias("slot")
    return aggregate_sales(
        purchases, "ip", slot, *keys, **time_range_aggregates("event_ts", "event_ts")
    )


def _number_sessions(intervals: DataFrame, gap: int) -> DataFrame:
    return assign_interval_groups(
        intervals, ["ip"], "start_ts", "end_ts", gap, "session_no"
    )


def _aggregate_sessions(sessionized: DataFrame) -> DataFrame:
    sessions = with_spend(
        merge_sales_aggregates(
            sessionized,
            "ip",
            "session_no",
            **time_range_aggregates(),
            category_count=F.countDistinct("category")
        )
    )
    return sessions.select(
        "ip",
        "start_ts",
        "end_ts",
        "session_no",
        "sales_count",
        "category_count",
        "spend",
    )


def _sessionize_regular_ips(purchases: DataFrame, gap: int) -> DataFrame:
    """Sessionize purchases with a single shuffle by IP."""
    interval_bounds = {"start_ts": F.col("event_ts"), "end_ts": F.col("event_ts")}
    intervals = purchases.withColumns(
        {**interval_bounds, "sales_count": F.lit(1), "cents": money.to_cents("amount")}
    )
    return _aggregate_sessions(_number_sessions(intervals, gap))


def _sessionize_hot_ips(purchases: DataFrame, gap: int) -> DataFrame:
    """Sessionize pre-aggregated time slots, so an IP's window size is bounded by its time span, not its traffic."""
    slot_sessions = _number_sessions(
        aggregate_by_time_slot(purchases, gap), gap
    ).select("ip", "slot", "session_no")
    return _aggregate_sessions(
        aggregate_by_time_slot(purchases, gap, "category").join(
            slot_sessions, ["ip", "slot"]
        )
    )


def sessionize(purchases: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Group each buyer's purchases into sessions that end after more than `gap` seconds of inactivity."""
    events = filter_valid_buyer_events(purchases)
    is_hot_ip = find_hot_keys(events, ["ip"])
    if is_hot_ip is None:
        return _sessionize_regular_ips(events, gap)
    hot_ip_sessions = _sessionize_hot_ips(events.filter(is_hot_ip), gap)
    return _sessionize_regular_ips(events.filter(~is_hot_ip), gap).unionByName(
        hot_ip_sessions
    )


def bursts(
    purchases: DataFrame, seconds: int = times.MINUTE, min_count: int = 10
) -> DataFrame:
    """Find buyers with at least `min_count` purchases within `seconds`, and the end of their first peak window."""
    counts_per_second = count_sales(
        filter_valid_buyer_events(purchases), "ip", "event_ts"
    )
    rolling_window = (
        Window.partitionBy("ip", "period")
        .orderBy("event_ts")
        .rangeBetween(1 - seconds, 0)
    )
    peak = F.max(F.struct("recent_count", -F.col("event_ts"), "event_ts"))
    return (
        with_overlapping_periods(counts_per_second, times.DAY, seconds - 1)
        .withColumn("recent_count", F.sum("sales_count").over(rolling_window))
        .filter("is_own")
        .groupBy("ip")
        .agg(
            peak["recent_count"].alias("peak_count"),
            peak["event_ts"].alias("peak_ts"),
            F.sum("sales_count").alias("sales_count"),
        )
        .filter(F.col("peak_count") >= min_count)
    )
