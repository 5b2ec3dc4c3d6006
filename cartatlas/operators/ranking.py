"""Top-N selection with deterministic tie-breaking, so results are reproducible."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartatlas.functions import ColumnOrName

DEFAULT_TOP_N = 10


def ranking_order(metric_col: str, *tie_breakers: str) -> list[Column]:
    """Return the standard ranking order: metric descending, then tie-breakers ascending with nulls last."""
    return [F.desc(metric_col), *(F.asc_nulls_last(column) for column in tie_breakers)]


def top_name_by_metric(name_col: str, metric_col: str) -> Column:
    """Return an aggregate for the non-null name with the highest metric, breaking ties by the smallest name."""
    return F.min(F.when(F.isnotnull(name_col), F.struct(-F.col(metric_col), name_col)))[
        name_col
    ]


def top_n(
    df: DataFrame, order_by: Sequence[ColumnOrName], n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top `n` rows, sorted and ranked in `place`. Each task emits only its local top `n`."""
    top_rows = (
        df.orderBy(*order_by).limit(n).coalesce(1).sortWithinPartitions(*order_by)
    )
    return top_rows.withColumn("place", F.monotonically_increasing_id() + 1)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return the top `n` rows of each group, ranked in `place`.

    Spark applies a limit of up to 1000 both before and after the shuffle, so a task sends at most `n` rows
    per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)
