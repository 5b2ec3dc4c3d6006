"""Dictionary encoding for repeated strings, which Parquet stores once but a shuffle writes for every row."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartatlas.operators.columns import unique_column_name
from cartatlas.operators.ranking import ranking_order, top_n
from cartatlas.workspace import materialize

_SAMPLE_FRACTION = 0.01
# These two limits cap a codebook at a few megabytes, regardless of table size.
_MAX_CODES = 10_000
_MAX_TEXT_BYTES = 128


class Codebook:
    """Integer codes for the most frequent value combinations of string columns. `code` is the code column's name.

    The combinations come from a sample. All other values stay unencoded, so sampling never affects the result.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str]):
        self.code = unique_column_name("code", df)
        self._digest = unique_column_name("digest", df)
        self._listed = {
            name: unique_column_name(f"listed_{name}", df) for name in columns
        }
        counts = (
            df.select(*columns)
            .sample(_SAMPLE_FRACTION, seed=0)
            .groupBy(*columns)
            .count()
        )
        repeated = counts.filter(
            (F.col("count") > 1)
            & (F.octet_length(F.concat(*columns)) <= _MAX_TEXT_BYTES)
        )
        most_frequent = top_n(repeated, ranking_order("count", *columns), _MAX_CODES)
        entries = most_frequent.select(
            *columns,
            F.col("place").alias(self.code),
            F.xxhash64(*columns).alias(self._digest),
        )
        self._entries = materialize(entries.withColumnsRenamed(self._listed))

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the code column, null for rows not in the codebook, and set the encoded strings to null."""
        # A single numeric join key gets Spark's most compact hash table. The strings are compared after the join.
        candidates = F.broadcast(self._entries.dropDuplicates([self._digest]))
        matches_entry = reduce(
            and_,
            (
                F.col(name) == F.col(entry_col)
                for name, entry_col in self._listed.items()
            ),
        )
        return (
            df.withColumn(self._digest, F.xxhash64(*self._listed))
            .join(candidates, self._digest, "left")
            .withColumn(self.code, F.when(matches_entry, F.col(self.code)))
            .withColumns(
                {
                    name: F.when(F.isnull(self.code), F.col(name))
                    for name in self._listed
                }
            )
            .select(*df.columns, self.code)
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Restore the encoded strings and drop the code column."""
        restored_columns = {
            name: F.coalesce(name, entry_col)
            for name, entry_col in self._listed.items()
        }
        decoded = df.join(F.broadcast(self._entries), self.code, "left").withColumns(
            restored_columns
        )
        return decoded.select(*df.columns).drop(self.code)
