"""Text batches backed by flat byte arrays, and helpers for mapping Python functions over them on the executors."""

import ctypes
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import cartatlas
from cartatlas.llm.arrays import lengths_to_offsets, batch_slices

# Pickle task code by value, so executors need this package's dependencies but not the package itself.
cloudpickle.register_pickle_by_value(cartatlas)

# Small enough for the arrays derived from one chunk to fit in the CPU cache.
CHUNK_BYTES = 1 << 19

_ARROW_BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 2 << 20

Columns = Sequence[np.ndarray | pa.Array | list]


@dataclass(frozen=True)
class Texts:
    """A batch of texts. Text `i` is ``data[offsets[i]:offsets[i + 1]]``, with id ``ids[i]`` (a number or record)."""

    ids: np.ndarray
    offsets: np.ndarray
    data: np.ndarray

    @classmethod
    def from_arrow(cls, ids: np.ndarray, values: pa.Array) -> Self:
        """Build a batch from an Arrow string or binary array, which must not contain nulls."""
        values = values.cast(pa.large_binary())
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        return cls(
            ids,
            offsets - offsets[0],
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        )

    @classmethod
    def concatenate(cls, batches: Sequence[Self]) -> Self:
        """Concatenate one or more batches."""
        ids, lengths, data = zip(
            *((batch.ids, batch.lengths, batch.data) for batch in batches), strict=True
        )
        return cls(
            np.concatenate(ids),
            lengths_to_offsets(np.concatenate(lengths)),
            np.concatenate(data),
        )

    def __len__(self) -> int:
        return len(self.ids)

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        """Return the texts as a zero-copy Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def take(self, indices: np.ndarray) -> Self:
        """Return the texts at `indices`, in that order."""
        return self.from_arrow(self.ids.take(indices), self.to_arrow().take(indices))

    def part(self, rows: slice) -> Self:
        """Return a contiguous slice of the texts without copying their bytes."""
        offsets = self.offsets[rows.start : rows.stop + 1]
        return type(self)(
            self.ids[rows], offsets - offsets[0], self.data[offsets[0] : offsets[-1]]
        )

    def chunks(self, max_bytes: int = CHUNK_BYTES) -> Iterator[Self]:
        """Split into batches of at most `max_bytes`. An oversized text is kept intact in its own batch."""
        return map(self.part, batch_slices(self.lengths + 1, max_bytes))


def list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array from flat `values` and per-list `lengths`."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from columns given in schema order, casting each to its field's type."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def release_memory() -> None:
    """Release freed memory to the OS. Workers outlive their tasks and would otherwise hold peak memory while idle."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        trim(0)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like ``mapInArrow``, but for a function that yields plain columns instead of record batches."""
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (record_batch(columns, output_schema) for columns in func(batches))
        release_memory()

    return df.mapInArrow(process_partition, schema)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, dropping null ids. Null text becomes empty and invalid UTF-8 becomes U+FFFD."""
    text = F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))
    return documents.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), text.alias("text")
    )


def _rebatch(batches: Iterator[pa.RecordBatch], max_bytes: int) -> Iterator[Texts]:
    buffer, buffer_size = [], 0
    for batch in batches:
        for chunk in Texts.from_arrow(
            batch["doc_id"].to_numpy(), batch["text"]
        ).chunks():
            chunk_size = len(chunk.data) + len(chunk)
            if buffer and buffer_size + chunk_size > max_bytes:
                output_batch = Texts.concatenate(buffer)
                buffer = []
                buffer_size = 0
                yield output_batch
            buffer.append(chunk)
            buffer_size += chunk_size
    if buffer:
        yield Texts.concatenate(buffer)


def map_texts(
    documents: DataFrame,
    func: Callable[[Texts], Columns],
    schema: str,
    batch_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to all documents in batches of about `batch_bytes`, without a shuffle.

    Spark's default Arrow batch size suits narrow rows. With full texts, each task holds several copies of a 64 MB
    batch off-heap, so a smaller size is set on the session unless one is already configured.
    """
    conf = documents.sparkSession.conf
    if conf.get(_ARROW_BATCH_CONF, None) is None:
        conf.set(_ARROW_BATCH_CONF, str(_ARROW_BATCH_BYTES))
    return map_batches(
        select_id_and_text(documents),
        lambda batches: map(func, _rebatch(batches, batch_bytes)),
        schema,
    )
