"""Sharding utilities that batch many small records into a few large rows for shuffling.

A corpus has about as many anchors, windows or n-grams as words, and one Spark row for each would take several times
the space of the text. Instead, each task serializes all records for the same target shard into one binary block, and
Spark shuffles and groups the blocks. The shard count scales with the measured input size, which bounds the shard size.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import numpy.typing as npt
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartatlas.llm.arrays import mix64, lengths_to_offsets, find_runs
from cartatlas.llm.texts import (
    Columns,
    Texts,
    arrow_schema,
    select_id_and_text,
    map_texts,
    record_batch,
    release_memory,
)

SHARD_BYTES_CONF = "spark.cartatlas.llm.shardBytes"
DEFAULT_SHARD_BYTES = 16 << 20
BLOCKS_SCHEMA = "shard int, block binary"

_SMALLEST_USEFUL_BYTES = 1 << 15
_ROW_BYTES = 32
_MAX_TASKS = 1 << 16
_MIN_BYTE_PLANE_RECORDS = 16


def get_shard_bytes(spark: SparkSession) -> int:
    """Return the session's configured maximum input size per shard, in bytes."""
    return int(spark.conf.get(SHARD_BYTES_CONF, str(DEFAULT_SHARD_BYTES)))


@dataclass(frozen=True)
class Shards:
    """A partitioning of `size` bytes of input into `count` shards."""

    count: int
    size: int

    @classmethod
    def for_size(cls, spark: SparkSession, size: float, scale: int = 1) -> Self:
        """Create enough shards to use the cluster's parallelism, each at most `scale` times the configured size."""
        parallelism = (
            spark.conf.get("spark.sql.shuffle.partitions", None)
            or spark.sparkContext.defaultParallelism
        )
        partitions = min(int(parallelism), int(size) // _SMALLEST_USEFUL_BYTES)
        return cls(
            max(1, partitions, math.ceil(size / scale / get_shard_bytes(spark))),
            int(size),
        )

    @classmethod
    def for_texts(cls, documents: DataFrame, scale: int = 1) -> Self:
        """Create shards based on the documents' total text size. This triggers one scan of the documents."""
        size = (
            select_id_and_text(documents)
            .agg(F.sum(F.octet_length("text") + _ROW_BYTES))
            .first()[0]
        )
        return cls.for_size(documents.sparkSession, size or 0, scale)

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Hash each integer key to a shard id."""
        return ((mix64(keys) >> 32) * self.count >> 32).astype(
            np.min_scalar_type(self.count)
        )

    def column(self, *keys: str) -> Column:
        """Return a `shard` column that hash-partitions rows by `keys`. Its assignments do not match those of `of`."""
        return F.pmod(F.xxhash64(*keys), F.lit(self.count)).cast("int").alias("shard")

    def run(
        self, func: Callable[..., Iterable[Columns]], schema: str, *inputs: DataFrame
    ) -> DataFrame:
        """Group one or two inputs by their `shard` column and call ``func(shard, table, ...)`` on each group."""
        output_schema = arrow_schema(schema)

        def process_shard(key: tuple, *tables: pa.Table) -> pa.Table:
            batches = [
                record_batch(columns, output_schema)
                for columns in func(key[0].as_py(), *tables)
            ]
            release_memory()
            return pa.Table.from_batches(batches, output_schema)

        # toDF assigns new attribute ids, avoiding ambiguous column references when both inputs share a source table.
        partitioned = (
            df.repartitionById(min(self.count, _MAX_TASKS), "shard").toDF(*df.columns)
            for df in inputs
        )
        first, *others = (df.groupBy("shard") for df in partitioned)
        if others:
            return first.cogroup(*others).applyInArrow(
                lambda key, left, right: process_shard(key, left, right), schema
            )
        return first.applyInArrow(lambda key, table: process_shard(key, table), schema)

    def deal_documents(
        self, documents: DataFrame, preprocess: Callable[[Texts], Texts] | None = None
    ) -> DataFrame:
        """Serialize documents into blocks sharded by id. Consumers within the same query reuse a single shuffle."""

        def scatter_batch(texts: Texts) -> Columns:
            if preprocess:
                texts = Texts.concatenate(
                    [preprocess(chunk) for chunk in texts.chunks()]
                )
            return scatter_texts(texts, self.of(texts.ids))

        return map_texts(
            documents,
            scatter_batch,
            BLOCKS_SCHEMA,
            max(DEFAULT_SHARD_BYTES, self.size // self.count // 4),
        )


def make_records(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array from `fields`. The first field must be an array; omitted fields default to zero."""
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def _to_byte_planes(values: np.ndarray) -> bytes:
    """Transpose values into byte planes (all first bytes, all second bytes, ...) so unused high bytes compress well."""
    return (
        np.ascontiguousarray(values)
        .view(np.uint8)
        .reshape(len(values), values.itemsize)
        .T.tobytes()
    )


def _from_byte_planes(blocks: Sequence[bytes], dtype: npt.DTypeLike) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    planes = [
        np.frombuffer(block, np.uint8).reshape(width, len(block) // width).T
        for block in [b"", *blocks]
    ]
    rows = np.empty((sum(map(len, planes)), width), np.uint8)
    return np.concatenate(planes, out=rows).reshape(-1).view(dtype)


def _group_by_shard(shard_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort rows by shard, the distinct shard ids, and their offsets in the sorted order."""
    order = np.argsort(shard_ids, kind="stable")
    starts, lengths = find_runs(shard_ids[order])
    return order, shard_ids[order[starts]], lengths_to_offsets(lengths)


def scatter_records(records: np.ndarray, shard_ids: np.ndarray) -> Columns:
    """Serialize records into one block per shard. Small blocks skip byte-plane encoding to avoid Python overhead."""
    order, target_shards, offsets = _group_by_shard(shard_ids)
    records = records.take(order)
    blocks = Texts(target_shards, offsets * records.itemsize, records.view(np.uint8))
    for i in np.flatnonzero(np.diff(offsets) >= _MIN_BYTE_PLANE_RECORDS):
        planes = _to_byte_planes(records[offsets[i] : offsets[i + 1]])
        blocks.data[blocks.offsets[i] : blocks.offsets[i + 1]] = np.frombuffer(
            planes, np.uint8
        )
    return target_shards, blocks.to_arrow()


def gather_records(blocks: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Deserialize blocks produced by `scatter_records`. Record order is not guaranteed."""
    is_raw = pc.less(
        pc.binary_length(blocks["block"]), _MIN_BYTE_PLANE_RECORDS * dtype.itemsize
    )
    raw_blocks = blocks["block"].filter(is_raw).combine_chunks()
    decoded = _from_byte_planes(
        blocks["block"].filter(pc.invert(is_raw)).to_pylist(), dtype
    )
    return np.concatenate(
        [
            decoded.view(np.uint8),
            Texts.from_arrow(np.arange(len(raw_blocks)), raw_blocks).data,
        ]
    ).view(dtype)


def _text_header_dtype(id_type: npt.DTypeLike) -> np.dtype:
    return np.dtype([("id", id_type), ("length", np.uint32)])


def scatter_texts(texts: Texts, shard_ids: np.ndarray) -> Columns:
    """Serialize texts into one compressed block per shard."""
    order, target_shards, offsets = _group_by_shard(shard_ids)
    texts, compress = texts.take(order), zstandard.ZstdCompressor(level=1).compress
    headers = make_records(
        _text_header_dtype(texts.ids.dtype), id=texts.ids, length=texts.lengths
    )
    slices = map(slice, offsets[:-1], offsets[1:])
    payloads = (
        (_to_byte_planes(headers[rows]), texts.part(rows).data.tobytes())
        for rows in slices
    )
    return target_shards, [
        compress(len(header).to_bytes(4) + header + data) for header, data in payloads
    ]


def gather_texts(blocks: pa.Table, id_type: npt.DTypeLike = np.int64) -> Texts:
    """Deserialize blocks produced by `scatter_texts`. Text order is not guaranteed."""
    decompress = zstandard.ZstdDecompressor().decompress
    headers = []
    data = bytearray()
    for block in blocks["block"]:
        payload = memoryview(decompress(block.as_py()))
        header_end = 4 + int.from_bytes(payload[:4])
        headers.append(bytes(payload[4:header_end]))
        data += payload[header_end:]
    header = _from_byte_planes(headers, _text_header_dtype(id_type))
    return Texts(
        header["id"].copy(),
        lengths_to_offsets(header["length"].astype(np.int64)),
        np.frombuffer(data, np.uint8),
    )


def gather_documents(blocks: pa.Table) -> Texts:
    """Return a shard's documents sorted by id and text, so the order is deterministic across stages and retries."""
    texts = gather_texts(blocks)
    table = pa.table({"id": texts.ids, "text": texts.to_arrow()})
    return texts.take(
        pc.sort_indices(table, [("id", "ascending"), ("text", "ascending")])
        .to_numpy()
        .astype(np.int64)
    )
