"""Global row numbers and running aggregates, without sending a whole table or group to one task.

The rows are sorted into range partitions of similar size and checkpointed. Each partition is then processed
independently and adjusted by an offset from the other partitions. Only groups that cross a partition boundary need
one, so there are at most two offset rows per partition, regardless of table or group size.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cartatlas.functions import ColumnOrName
from cartatlas.workspace import materialize_with_metrics

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_IN_RANGE_MASK = 2**33 - 1

_AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max}
_MERGE_FUNCTIONS = {
    "sum": lambda a, b: F.coalesce(a + b, a, b),
    "min": F.least,
    "max": F.greatest,
}


class WindowFrame(Enum):
    """The rows of a group that an aggregate covers. All three frames include the current row."""

    SO_FAR = auto()
    FROM_HERE = auto()
    WHOLE = auto()


@dataclass(frozen=True)
class RunningAggregate:
    """An output column holding the "sum", "min" or "max" of `value` over a window frame."""

    name: str
    function: str
    value: ColumnOrName
    span: WindowFrame = WindowFrame.SO_FAR

    def over(
        self, value: ColumnOrName, window: WindowSpec, order_by: str, frame_end: int
    ) -> Column:
        """Aggregate `value` over `window`. A running frame ends `frame_end` rows after the current row."""
        if self.span is not WindowFrame.WHOLE:
            direction = F.asc if self.span is WindowFrame.SO_FAR else F.desc
            window = window.orderBy(direction(order_by)).rowsBetween(
                Window.unboundedPreceding, frame_end
            )
        return _AGGREGATES[self.function](value).over(window)

    def corrected(self, local_value: Column) -> Column:
        """Merge the partition-local value with the cross-partition offset stored in the column `self.name`."""
        merge = (
            F.coalesce
            if self.span is WindowFrame.WHOLE
            else _MERGE_FUNCTIONS[self.function]
        )
        return merge(F.col(self.name), local_value)


def _range_partition_with_offsets(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    within: Sequence[str],
    aggregates: Sequence[RunningAggregate],
) -> DataFrame:
    """Sort the rows and add `_range` (partition id), `_slot` (row id) and an offset named after each aggregate."""
    helper_columns = {
        "_table": F.lit(0),
        "_range": F.spark_partition_id(),
        "_slot": F.monotonically_increasing_id(),
    }
    partitioned, metrics = materialize_with_metrics(
        df.orderBy(*within, *order_by).withColumns(helper_columns),
        last_range=F.max("_range"),
    )
    if not metrics["last_range"]:
        return partitioned.withColumns({agg.name: F.lit(None) for agg in aggregates})

    partitioned = partitioned.withColumn("_group", F.struct("_table", *within))
    subtotals = partitioned.groupBy("_group", "_range").agg(
        *(_AGGREGATES[agg.function](agg.value).alias(agg.name) for agg in aggregates)
    )
    group_window = Window.partitionBy("_group")
    offsets = subtotals.select(
        "_group",
        "_range",
        F.count("*").over(group_window).alias("_range_count"),
        *(
            agg.over(agg.name, group_window, "_range", -1).alias(agg.name)
            for agg in aggregates
        ),
    ).filter("_range_count > 1")
    return partitioned.join(F.broadcast(offsets), ["_group", "_range"], "left")


def with_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str = "place"
) -> DataFrame:
    """Sort the rows and number them from 1. `order_by` should leave no ties between distinct rows."""
    partitioned = _range_partition_with_offsets(
        df, order_by, (), [RunningAggregate(output_col, "sum", F.lit(1))]
    )
    row_number = (
        F.coalesce(output_col, F.lit(0))
        + F.col("_slot").bitwiseAND(_ROW_IN_RANGE_MASK)
        + 1
    )
    return partitioned.select(*df.columns, row_number.alias(output_col))


def with_running_aggregates(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    *aggregates: RunningAggregate,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add running aggregates ordered by `order_by`, over the whole table or per group of the `within` columns."""
    partitioned = _range_partition_with_offsets(df, order_by, within, aggregates)
    local_window = Window.partitionBy("_range", *within)
    return partitioned.select(
        *df.columns,
        *(
            agg.corrected(agg.over(agg.value, local_window, "_slot", 0)).alias(agg.name)
            for agg in aggregates
        ),
    )


def cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Count rows per group and value (`copies`), with the ascending cumulative `rows_so_far` and group `row_total`."""
    histogram = df.groupBy(*keys, value_col).agg(F.count("*").alias("copies"))
    cumulative_count = RunningAggregate("rows_so_far", "sum", "copies")
    total_count = RunningAggregate("row_total", "sum", "copies", WindowFrame.WHOLE)
    return with_running_aggregates(
        histogram, [value_col], cumulative_count, total_count, within=keys
    )


def exact_percentile(value_col: str, percent: int) -> Column:
    """Aggregate a `cumulative_histogram` to its nearest-rank percentile, the value at ``ceil(n * percent / 100)``."""
    return F.min(
        F.when(F.expr(f"rows_so_far * 100 >= row_total * {percent}"), F.col(value_col))
    )
