"""Helpers for evaluating expensive columns only once and naming temporary columns without collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that none of the DataFrames uses, ignoring case."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name += "_"
    return name


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but evaluate expensive columns (regexes, parsing, long expressions) only once per row.

    Spark pushes predicates, including those inferred from joins, down to the scan by inlining column expressions.
    These are then evaluated several times per row, and before any aggregation. A generator blocks that pushdown.
    """
    computed = F.inline(
        F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
    )
    return df.select(*(name for name in df.columns if name not in columns), computed)
