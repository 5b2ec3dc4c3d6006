"""Bin packing of document chunks into training sequences to reduce padding.

Only the histogram of chunk lengths is collected to the driver. `cutting_stock` turns it into packing patterns, whose
slots are numbered per length. Chunks are then ranked within each length, and the n-th chunk is assigned the n-th slot.
"""

import math
from collections import Counter
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartatlas.llm.cutting_stock import Pattern, plan_patterns
from cartatlas.llm.shards import Shards
from cartatlas.llm.texts import arrow_schema
from cartatlas.llm.tokens import ID_BYTES
from cartatlas.operators.joins import Lookup
from cartatlas.workspace import new_scratch_path

_SLOTS_SCHEMA = "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, first_offset long"
_SALT_BUCKETS_PER_SHARD = 4


def _build_slots(plan: Mapping[Pattern, int]) -> pa.Table:
    """Build a table that maps chunk rank ranges to sequence positions, with one row per pattern and length."""
    schema = arrow_schema(_SLOTS_SCHEMA)
    rows = []
    next_rank = Counter()
    sequence_id = 0
    for pattern, repeats in sorted(plan.items(), reverse=True):
        offset = 0
        for length, count in pattern:
            rows.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + count * repeats,
                    count,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += count * repeats
            offset += count * length
        sequence_id += repeats
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def _with_rank(
    chunks: DataFrame, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    """Add a 0-based rank within each chunk length. Frequent lengths are salted to bound the window partition size."""
    shards = Shards.for_size(
        chunks.sparkSession,
        ID_BYTES * sum(length * count for length, count in histogram.items()),
    )
    bucket_size = max(
        sum(histogram.values()) / shards.count / _SALT_BUCKETS_PER_SHARD, 1
    )
    buckets_by_length = [
        max(math.ceil(histogram.get(length, 0) / bucket_size), 1)
        for length in range(capacity + 1)
    ]
    bucket_count = F.expr(f"array({', '.join(map(str, buckets_by_length))})[length]")
    chunks = chunks.withColumn(
        "lane", F.pmod(F.xxhash64("piece.doc_id", "piece.start"), bucket_count)
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    bucket_offsets = Lookup(
        chunks.groupBy("length", "lane")
        .count()
        .select("length", "lane", rank_offset.alias("before"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy(
            "piece.doc_id", "piece.start", "piece"
        )
    )
    ranked = bucket_offsets.join_to(
        chunks.withColumn("in_lane", rank_in_bucket), ["length", "lane"]
    )
    return ranked.select(
        "piece", "length", (F.col("before") + F.col("in_lane") - 1).alias("rank")
    )


def pack(chunks: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign each chunk (`doc_id`, `start`, `length`) a 0-based `sequence_id` and an `offset` within that sequence.

    Each sequence holds at most `capacity` tokens, and its chunks are contiguous from offset 0. The result is
    deterministic regardless of input partitioning.

    Duplicate rows each get their own slot. Chunks without a positive length are dropped, and a chunk longer than
    `capacity` raises an error. Other columns are passed through, but existing `sequence_id` and `offset` columns are
    overwritten. An empty input produces an empty result.
    """
    spark = chunks.sparkSession
    scratch_path = new_scratch_path(chunks.sparkSession, "pieces")
    chunks = chunks.drop("sequence_id", "offset").filter("length > 0")
    chunks = chunks.select(F.struct("*").alias("piece"), F.col("length").cast("long"))
    # Write to Parquet so that column pruning lets both counting passes skip the token data.
    chunks.write.parquet(scratch_path, compression="zstd")
    chunks = spark.read.schema(chunks.schema).parquet(scratch_path)
    histogram = dict(
        chunks.groupBy(F.least("length", F.lit(capacity + 1))).count().collect()
    )
    slots = Lookup(
        spark.createDataFrame(_build_slots(plan_patterns(histogram, capacity)))
    )
    with_slots = slots.join_to(_with_rank(chunks, histogram, capacity), ["length"])
    return with_slots.filter("rank >= first_rank AND rank < end_rank").selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS `offset`",
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed `tokenize_and_chunk` output into training sequences.

    Returns `sequence_id`, `n_tokens`, the chunks' `doc_ids` and `offsets`, and the token `ids`. The ids are padded to
    `capacity` unless the token count is a power of two.
    """
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), chunks.alias("pieces")
    )
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_ids = F.rpad(
        token_ids, ID_BYTES * capacity, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.when(F.bit_count("n_tokens") == 1, token_ids)
        .otherwise(padded_ids)
        .alias("ids"),
    )
