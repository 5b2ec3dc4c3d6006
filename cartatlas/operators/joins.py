"""Joins that broadcast based on measured size and salt hot keys to handle skew."""

import copy
import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from cartatlas.operators.columns import unique_column_name
from cartatlas.workspace import (
    materialize_with_metrics,
    materialize_with_partitioning,
    estimate_partition_count,
)

BROADCAST_SETTING = "spark.cartatlas.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024

_FIELD_BYTES = 8
_ROW_OVERHEAD_BYTES = 32
_CONSERVATIVE_BUDGET_FRACTION = 1 / 16

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 50
_MAX_HOT_KEYS = 10_000


def _estimated_size_sql(value: str, data_type: DataType) -> str:
    """Build SQL that estimates a value's size in bytes within a broadcast row."""
    if isinstance(data_type, StringType | BinaryType):
        payload_size = f"octet_length({value})"
    elif isinstance(data_type, StructType):
        payload_size = " + ".join(
            _estimated_size_sql(f"{value}.`{field.name}`", field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        payload_size = f"aggregate({value}, 0L, (total, item) -> total + {_estimated_size_sql('item', data_type.elementType)})"
    elif isinstance(data_type, MapType):
        keys_type = ArrayType(data_type.keyType)
        values_type = ArrayType(data_type.valueType)
        payload_size = f"{_estimated_size_sql(f'map_keys({value})', keys_type)} + {_estimated_size_sql(f'map_values({value})', values_type)}"
    else:
        payload_size = "0"
    return f"{_FIELD_BYTES}L + coalesce({payload_size}, 0)"


def _digest(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{key}`' for key in keys)})"


def _key_hash_in_sql(keys: Sequence[str], key_hashes: Iterable[int]) -> str:
    return (
        f"{_digest(keys)} IN ({', '.join(f'{key_hash}L' for key_hash in key_hashes)})"
    )


def _estimate_hot_key_fractions(df: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Map each hot key's hash to its fraction of the sampled rows. Only the key columns are read."""
    counts = (
        df.select(F.expr(_digest(keys)).alias("digest"))
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy("digest")
        .count()
    )
    counts, metrics = materialize_with_metrics(counts, total=F.sum("count"))
    threshold = max(_MIN_SAMPLED_ROWS, (metrics["total"] or 0) / _MAX_HOT_KEYS)
    return {
        key_hash: count / metrics["total"]
        for key_hash, count in counts.filter(F.col("count") >= threshold).collect()
    }


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate for keys with thousands of rows and at least 0.01% of all rows, or None if there are none.

    There are at most 10,000 hot keys. They are estimated from a sample, so use the predicate only to choose between
    two execution paths that give the same result.
    """
    hot_key_fractions = _estimate_hot_key_fractions(df, keys)
    return (
        F.expr(_key_hash_in_sql(keys, hot_key_fractions)) if hot_key_fractions else None
    )


def _salt_bucket_counts(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return each key's salt count so that no bucket exceeds half a partition, or None if no key needs salting."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashes_by_salt_count = defaultdict(list)
    for key_hash, fraction in _estimate_hot_key_fractions(df, keys).items():
        hashes_by_salt_count[
            2 ** math.ceil(math.log2(2 * fraction * num_partitions))
        ].append(key_hash)
    cases = " ".join(
        f"WHEN {_key_hash_in_sql(keys, hashes)} THEN {salt_count}"
        for salt_count, hashes in hashes_by_salt_count.items()
        if salt_count > 1
    )
    return F.expr(f"CASE {cases} ELSE 1 END") if cases else None


class Lookup:
    """The smaller side of a join, materialized once. Its size and any extra `aggregates` are stored in `measured`."""

    def __init__(self, df: DataFrame, **aggregates: Column):
        row_bytes = " + ".join(
            _estimated_size_sql(f"`{field.name}`", field.dataType)
            for field in df.schema
        )
        size = F.expr(f"sum({_ROW_OVERHEAD_BYTES} + {row_bytes})")
        self.rows, self.measured = materialize_with_metrics(df, size=size, **aggregates)
        self._budget = int(
            df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
        )
        self.fits_broadcast = (self.measured["size"] or 0) <= self._budget

    def frugal(self) -> Self:
        """Return a copy with 1/16 of the broadcast budget, for repeated joins or joins where both sides are small."""
        lookup = copy.copy(self)
        lookup.fits_broadcast = (
            self.measured["size"] or 0
        ) <= self._budget * _CONSERVATIVE_BUDGET_FRACTION
        return lookup

    def resident(self, keys: Sequence[str]) -> Self:
        """Return a `frugal` lookup for repeated joins on `keys`, pre-partitioned and sorted unless it is broadcast."""
        lookup = self.frugal()
        if not lookup.fits_broadcast:
            num_partitions = estimate_partition_count(
                self.rows.sparkSession, self.rows.count()
            )
            lookup.rows = materialize_with_partitioning(
                self.rows.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
            )
        return lookup

    def join_to(
        self, left: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join `left` with this lookup; `how` is "inner", "left", "left_semi" or "left_anti".

        A lookup that fits the budget is broadcast. Otherwise the join keys of `left` are sampled, and it is then read
        and shuffled once, with hot keys salted and their lookup rows replicated for every salt value. Skew in the
        lookup itself is left to Spark's adaptive skew join.
        """
        keys = list(keys)
        if any(dict(left.dtypes)[key] != dict(self.rows.dtypes)[key] for key in keys):
            raise TypeError(
                f"The keys {keys} must have the same types on both sides, or they would hash differently."
            )
        salt_count = None if self.fits_broadcast else _salt_bucket_counts(left, keys)
        if salt_count is None:
            return left.join(self.hinted(), keys, how)
        salt_col = unique_column_name("lane", left, self.rows)
        # Salt by partition id: unlike a row position or a random number, it is stable across task retries.
        salted = left.withColumn(salt_col, F.spark_partition_id() % salt_count)
        replicated = self.rows.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), salt_count - 1))
        )
        return salted.join(replicated.hint("merge"), [*keys, salt_col], how).drop(
            salt_col
        )

    def join_to_pinned(
        self, left: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Like `join_to`, for a heavily skewed `left` that is cheap to read twice.

        Hot-key rows are broadcast-joined with their few matching lookup rows, so only the long tail is shuffled.
        """
        lookup = self.frugal()
        is_hot = None if lookup.fits_broadcast else find_hot_keys(left, keys)
        if is_hot is None:
            return self.join_to(left, keys, how)
        hot_joined = Lookup(self.rows.filter(is_hot)).join_to(
            left.filter(is_hot), keys, how
        )
        return hot_joined.unionByName(
            left.filter(~is_hot).join(lookup.hinted(), list(keys), how)
        )

    def hinted(self) -> DataFrame:
        """Return the rows hinted for broadcast if within budget, else for sort-merge, overriding Spark's estimate."""
        return (
            F.broadcast(self.rows) if self.fits_broadcast else self.rows.hint("merge")
        )
