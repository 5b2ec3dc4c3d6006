"""Paginate a table in id order, at any offset, without a full sort.

The ids near each page boundary are found by counting: every pass splits a shrinking id range into equal-width buckets
and reads only the id column. Six passes are enough for any 64-bit ids, and one or two for uniformly distributed ones.
Only the rows between the two boundaries are then read in full.
"""

import functools
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartatlas.operators.ranking import top_n

_NUM_BUCKETS = 4096
_MAX_OVERFETCH_ROWS = 1000


class _IdRange(NamedTuple):
    low: int
    high: int
    row_count: int


def _id_range_aggregates() -> list[Column]:
    return [F.min("id"), F.max("id"), F.count("*")]


def _split_id_range(table: DataFrame, span: _IdRange) -> list[_IdRange]:
    """Split an id range into buckets and return the non-empty ones in id order."""
    bucket = F.shiftright("id", ((span.high - span.low) // _NUM_BUCKETS).bit_length())
    bucket_stats = (
        table.filter(F.col("id").between(span.low, span.high))
        .groupBy(bucket)
        .agg(*_id_range_aggregates())
    )
    return sorted(_IdRange(*stats) for _, *stats in bucket_stats.collect())


def _find_range_at_position(
    span: _IdRange, position: int, split_range: Callable[[_IdRange], list[_IdRange]]
) -> tuple[_IdRange, int]:
    """Return a small id range containing the row at zero-based `position`, and the row count before that range."""
    rows_before = 0
    while span.row_count > _MAX_OVERFETCH_ROWS:
        for bucket in split_range(span):
            if rows_before + bucket.row_count > position:
                break
            rows_before += bucket.row_count
        span = bucket
    return span, rows_before


def get_page(table: DataFrame, page_size: int = 100, offset: int = 0) -> DataFrame:
    """Return up to `page_size` rows after the first `offset`, ordered by unique `id` and numbered in `row_no`."""
    if page_size < 0 or offset < 0:
        raise ValueError("Page size and offset must not be negative.")
    full_range = _IdRange(*table.agg(*_id_range_aggregates()).first())
    end = min(offset + page_size, full_range.row_count)
    if end <= offset:
        return table.filter(F.lit(False)).select(
            F.lit(0).cast("long").alias("row_no"), "*"
        )

    split_range = functools.cache(functools.partial(_split_id_range, table))
    (first_range, rows_before), (last_range, _) = _find_range_at_position(
        full_range, offset, split_range
    ), _find_range_at_position(full_range, end - 1, split_range)
    candidates = top_n(
        table.filter(F.col("id").between(first_range.low, last_range.high)),
        ["id"],
        end - rows_before,
    )
    return candidates.select(
        (F.col("place") + rows_before).alias("row_no"), *table.columns
    ).filter(F.col("row_no") > offset)
