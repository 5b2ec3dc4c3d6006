"""High-cardinality aggregations whose task size does not grow with the table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from cartatlas.operators.joins import find_hot_keys
from cartatlas.workspace import estimate_partition_count


def aggregate_by_keys(
    df: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute `aggregate(df)`. Every grouping and window partitioning in `aggregate` must include `keys`.

    By default Spark partially aggregates each input split in memory, which gains nothing if few rows share a key, and
    shuffles again for every further grouping. This instead shuffles the raw rows once, with a partition count based
    on the row count. Only hot keys use the default plan, which aggregates their rows before the shuffle.
    """
    is_hot = find_hot_keys(df, keys)
    non_hot_df = df if is_hot is None else df.filter(~is_hot)
    aggregated = aggregate(
        non_hot_df.repartition(
            estimate_partition_count(df.sparkSession, df.count()), *keys
        )
    )
    return (
        aggregated
        if is_hot is None
        else aggregated.unionByName(aggregate(df.filter(is_hot)))
    )
