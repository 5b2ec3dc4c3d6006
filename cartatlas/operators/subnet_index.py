"""Look up IPs in overlapping CIDR blocks using two equi-joins with no row fan-out.

Uses controlled prefix expansion (Srinivasan and Varghese, 1999). The address space is divided at two levels, into
coarse /12 *buckets* and fine /24 ones, and every bucket has 64 *cells*. A block is split into *sub-blocks*, which are
whole buckets or cells, and overlaps between blocks are resolved per sub-block when the index is built:

=========== ==================
Block       Sub-blocks
=========== ==================
/0 to /12   whole /12 buckets
/13 to /18  their /18 cells
/19 to /24  whole /24 buckets
/25 to /30  their /30 cells
=========== ==================

The index has one row per bucket, with a map of its sub-blocks. Each stores separate values for its first, last and
inner addresses, because a block's network and broadcast addresses are not hosts. See `subnets` for the match rules.
"""

import copy
from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartatlas.functions import ipv4
from cartatlas.operators.columns import with_computed
from cartatlas.operators.joins import Lookup
from cartatlas.workspace import materialize

# Sizes are in host bits. A cell has six fewer than its bucket.
_COARSE, _FINE = 20, 8
_CELL_BITS = 6
_PIECE_SIZES = (_COARSE, _COARSE - _CELL_BITS, _FINE, _FINE - _CELL_BITS)
_WHOLE_BUCKET = -1


def _bucket_key(addr_col: str, host_bits: str | int, text_col: str) -> str:
    """Build SQL that packs a bucket's index, its size and the first digit of an IP or network string into one key."""
    return f"({addr_col} >> {host_bits} << 9) | ((ascii({text_col}) & 15) << 5) | {host_bits}"


def _cell_index_sql(addr_col: str, host_bits: str | int) -> str:
    """Build SQL for the index, within its bucket, of the cell that contains an address."""
    return f"({addr_col} >> {host_bits}) & {2**_CELL_BITS - 1}"


def _split_blocks(blocks: DataFrame) -> DataFrame:
    """Split each block into sub-blocks of the largest `_size` that fits, adding `_start`, `_bucket` and `_cell`."""
    size_cases = " ".join(
        f"WHEN prefix_len <= {ipv4.ADDRESS_BITS - host_bits} THEN {host_bits}"
        for host_bits in _PIECE_SIZES
    )
    bucket_size = f"if(_size > {_FINE}, {_COARSE}, {_FINE})"
    return (
        blocks.filter(f"prefix_len <= {ipv4.MAX_PREFIX_WITH_HOSTS}")
        .selectExpr("*", f"CASE {size_cases} END AS _size")
        .selectExpr(
            "*", "explode(sequence(first_addr, last_addr, 1L << _size)) AS _start"
        )
        .selectExpr(
            "*",
            f"{_bucket_key('_start', bucket_size, 'network')} AS _bucket",
            f"if(_size = {bucket_size}, {_WHOLE_BUCKET}, {_cell_index_sql('_start', '_size')}) AS _cell",
        )
    )


def _buckets(blocks: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Build one row per `_bucket`, where `_pieces` maps at most 65 cell indices to their minimum values."""
    host_conditions = {
        "first": "_start > first_addr",
        "inner": "true",
        "last": "_start + (1L << _size) <= last_addr",
    }
    min_aggregates = (
        F.expr(f"min(if({condition}, {value_col}, NULL)) AS {position}_{value_col}")
        for value_col in value_cols
        for position, condition in host_conditions.items()
    )
    return (
        _split_blocks(blocks)
        .groupBy("_bucket", "_cell")
        .agg(F.struct(*min_aggregates).alias("_figures"))
        .groupBy("_bucket")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("_cell", "_figures"))).alias(
                "_pieces"
            )
        )
    )


def _ip_bucket_key(host_bits: int) -> Column:
    """Return the `_bucket` join key. Invalid IPs get evenly distributed negative keys that match nothing."""
    return F.expr(
        f"coalesce({_bucket_key('_addr', host_bits, 'ip')}, hash(ip) - {2**31}) AS _bucket"
    )


def _value_at_address_sql(value_col: str, host_bits: int, cell: str | int) -> str:
    """Build SQL that selects a sub-block's first, inner or last value based on the position of `_addr` in it."""
    first, inner, last = (
        f"_pieces[{cell}].{position}_{value_col}"
        for position in ("first", "inner", "last")
    )
    return f"CASE _addr & {2**host_bits - 1} WHEN 0 THEN {first} WHEN {2**host_bits - 1} THEN {last} ELSE {inner} END"


def _least_with_bucket_value(value_col: str, host_bits: int) -> Column:
    """Return the minimum of the current value, the whole-bucket value and the value of the address's cell."""
    cell_host_bits = host_bits - _CELL_BITS
    bucket_value = _value_at_address_sql(value_col, host_bits, _WHOLE_BUCKET)
    cell_value = _value_at_address_sql(
        value_col, cell_host_bits, _cell_index_sql("_addr", cell_host_bits)
    )
    return F.expr(f"least({value_col}, {bucket_value}, {cell_value}) AS {value_col}")


class SubnetIndex:
    """Maps an IP to the minimum of each value column across all matching blocks."""

    def __init__(self, buckets: DataFrame, value_cols: Sequence[str]):
        self._values = list(value_cols)
        self._buckets = Lookup(buckets)
        # There are at most 4,096 coarse buckets for each of the ten leading digits.
        self._coarse_buckets = self._buckets.rows.filter(f"_bucket & 31 = {_COARSE}")

    @classmethod
    def of(cls, blocks: DataFrame, value_cols: Sequence[str]) -> Self:
        """Build an index over the `value_cols` of `blocks`."""
        return cls(_buckets(blocks, value_cols), value_cols)

    @property
    def fits_broadcast(self) -> bool:
        """Whether `attach` can broadcast the index and avoid a shuffle when `tallied` is False."""
        return self._buckets.fits_broadcast

    def resident(self) -> Self:
        """Return a copy for streaming that avoids rebroadcasting the full index in every micro-batch."""
        index = copy.copy(self)
        index._buckets, index._coarse_buckets = self._buckets.resident(
            ["_bucket"]
        ), materialize(self._coarse_buckets)
        return index

    def attach(self, df: DataFrame, *, tallied: bool = False) -> DataFrame:
        """Add the value columns for each row's `ip`, or nulls if no block matches.

        If the index is small enough to broadcast, the rows are not shuffled; otherwise they are shuffled once.
        Set `tallied` for rows already aggregated by IP: they have no hot keys, so skew detection is skipped, and
        they are so cheap to shuffle that the index is broadcast only if it is very small.
        """
        probes = (
            df.withColumns(
                {
                    "_addr": ipv4.parse_address("ip"),
                    **dict.fromkeys(self._values, F.lit(None)),
                }
            )
            .select("*", _ip_bucket_key(_COARSE))
            .join(F.broadcast(self._coarse_buckets), "_bucket", "left")
            .select(
                *df.columns,
                "_addr",
                _ip_bucket_key(_FINE),
                *(
                    _least_with_bucket_value(value_col, _COARSE)
                    for value_col in self._values
                ),
            )
        )
        if tallied:
            joined = probes.join(self._buckets.frugal().hinted(), "_bucket", "left")
        else:
            joined = self._buckets.join_to(probes, ["_bucket"], "left")
        resolved = with_computed(
            joined,
            **{
                value_col: _least_with_bucket_value(value_col, _FINE)
                for value_col in self._values
            },
        )
        return resolved.select(*df.columns, *self._values)


def build_country_buckets(blocks: DataFrame) -> DataFrame:
    """Build the bucket rows of a `CountryIndex`, which can be saved and passed to `StoredCountryIndex`."""
    # Packed sort key that is lowest for the best match, with the host bit count in its upper 32 bits.
    precedence = F.expr(f"((32L - prefix_len) << 32) + country_id + {2**31}")
    return _buckets(blocks.withColumn("precedence", precedence), ["precedence"])


class CountryIndex:
    """Resolves an IP's country by longest prefix match, breaking ties by the lowest `country_id`.

    Build it once and reuse it across DataFrames. Use its `resident` form for micro-batches.
    """

    def __init__(self, blocks: DataFrame):
        self._index = SubnetIndex(build_country_buckets(blocks), ["precedence"])

    @property
    def fits_broadcast(self) -> bool:
        """Whether `locate` can broadcast the index and avoid a shuffle when `tallied` is False."""
        return self._index.fits_broadcast

    def resident(self) -> Self:
        """Return a copy for streaming; see `SubnetIndex.resident`."""
        index = copy.copy(self)
        index._index = self._index.resident()
        return index

    def locate(self, df: DataFrame, *, tallied: bool = False) -> DataFrame:
        """Add the `country_id` and `prefix_len` of the best match for each row's `ip`, or nulls if there is none."""
        country_id = F.expr(
            f"CAST(precedence % {2**32} - {2**31} AS INT) AS country_id"
        )
        prefix_len = F.expr("CAST(32 - (precedence >> 32) AS INT) AS prefix_len")
        return self._index.attach(df, tallied=tallied).select(
            *df.columns, country_id, prefix_len
        )

    def located(self, df: DataFrame, *, tallied: bool = False) -> DataFrame:
        """Like `locate`, but drop unmatched rows."""
        return self.locate(df, tallied=tallied).filter(F.isnotnull("country_id"))


class StoredCountryIndex(CountryIndex):
    """A `CountryIndex` over precomputed `build_country_buckets` output, which avoids reading the raw geography data."""

    def __init__(self, buckets: DataFrame):
        self._index = SubnetIndex(buckets, ["precedence"])
