"""Merge overlapping or nearby time intervals and IPv4 address ranges."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartatlas.functions.ipv4 import ADDRESS_BITS

_CHUNK_SIZE = 2**16


def assign_interval_groups(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: int,
    output_col: str,
) -> DataFrame:
    """Number each key's interval groups from 1, starting a new group after any gap larger than `max_gap`.

    A single task processes all intervals of a key, so filter or pre-aggregate them to bound their number per key.
    """
    window = Window.partitionBy(*keys).orderBy(start_col)
    max_previous_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_group = F.when(F.col(start_col) - max_previous_end <= max_gap, 0).otherwise(
        1
    )
    return intervals.withColumn(output_col, starts_group).withColumn(
        output_col, F.sum(output_col).over(window)
    )


def split_ranges_into_chunks(ranges: DataFrame) -> DataFrame:
    """Split address ranges (`range_start`, `range_end`) at /16 boundaries, with the /16 index in `chunk`."""
    chunks = F.expr(
        f"explode(sequence(range_start DIV {_CHUNK_SIZE}, range_end DIV {_CHUNK_SIZE}))"
    )
    return ranges.withColumn("chunk", chunks).withColumns(
        {
            "range_start": F.expr(f"greatest(range_start, chunk * {_CHUNK_SIZE})"),
            "range_end": F.expr(f"least(range_end, (chunk + 1) * {_CHUNK_SIZE} - 1)"),
        }
    )


def _merge_contiguous_ranges(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    groups = assign_interval_groups(
        ranges, keys, "range_start", "range_end", 1, "_run"
    ).groupBy(*keys, "_run")
    return groups.agg(
        F.min("range_start").alias("range_start"), F.max("range_end").alias("range_end")
    ).drop("_run")


def merge_address_ranges(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's distinct address ranges into maximal contiguous ranges.

    Ranges are merged within each /16 first. Only those that then touch a /16 boundary can merge further. A key has
    at most 131,072 of them, which bounds the window partition size even if one key covers the whole address space.
    """
    merged_per_chunk = _merge_contiguous_ranges(
        split_ranges_into_chunks(ranges), [*keys, "chunk"]
    )
    is_interior = F.expr(
        f"range_start % {_CHUNK_SIZE} > 0 AND (range_end + 1) % {_CHUNK_SIZE} > 0"
    )
    regrouped = merged_per_chunk.withColumn(
        "chunk", F.when(is_interior, F.col("chunk"))
    )
    return _merge_contiguous_ranges(regrouped, [*keys, "chunk"]).drop("chunk")


def split_into_cidr_blocks(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split each address range into the fewest CIDR blocks (`first_addr`, `prefix_len`) that cover it exactly.

    Among the aligned blocks of a given size within a range, only the first and last can have a sibling outside it.
    """
    block_bounds = ranges.selectExpr(
        "*", f"explode(sequence(0, {ADDRESS_BITS})) AS bits"
    ).selectExpr(
        *keys,
        "bits",
        "(range_start + (1L << bits) - 1) >> bits AS lowest",
        "((range_end + 1) >> bits) - 1 AS highest",
    )
    unpaired_blocks_sql = (
        "array(if(lowest % 2 = 1, lowest, NULL), if(highest % 2 = 0, highest, NULL))"
    )
    return (
        block_bounds.filter("lowest <= highest")
        .selectExpr(*keys, "bits", f"explode({unpaired_blocks_sql}) AS number")
        .filter("number IS NOT NULL")
        .selectExpr(
            *keys,
            "number << bits AS first_addr",
            f"{ADDRESS_BITS} - bits AS prefix_len",
        )
    )
