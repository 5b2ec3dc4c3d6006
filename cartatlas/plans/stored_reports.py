"""Queries against the stored report tables, run in batches instead of row by row."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartatlas.operators.joins import Lookup


def filter_requests_by_kind(requests: DataFrame, *kinds: str) -> DataFrame:
    """Return the requests whose `request_kind` exactly matches one of `kinds`."""
    return requests.filter(F.col("request_kind").isin(*kinds))


def find_by_id(table: DataFrame, lookups: DataFrame) -> DataFrame:
    """Left-join the lookups to the table on `id`; `is_found` indicates whether a matching row exists."""
    matched_rows = table.join(lookups.select("id").distinct(), "id", "left_semi")
    rows_by_id = Lookup(matched_rows.select(F.lit(True).alias("is_found"), "*"))
    results = rows_by_id.join_to(lookups, ["id"], "left").fillna({"is_found": False})
    return results.select(
        *lookups.columns, "is_found", *(name for name in table.columns if name != "id")
    )


def count_rows(
    table: DataFrame, conditions: Mapping[str, Column] | None = None
) -> DataFrame:
    """Compute `row_count` for the whole table (`filter_name` "all") and for each named condition in a single scan."""
    counts = {
        "all": F.count("*"),
        **{
            name: F.count_if(condition)
            for name, condition in (conditions or {}).items()
        },
    }
    wide_counts = table.agg(*(count.alias(name) for name, count in counts.items()))
    return wide_counts.unpivot([], list(counts), "filter_name", "row_count")
