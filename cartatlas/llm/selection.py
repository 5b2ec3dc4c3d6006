"""Filtering and deduplication of documents by id, regardless of their other columns.

Texts are much larger than ids, so filters broadcast the ids where possible. An id set is stored as a sparse bitmap,
with one row per non-empty range of 64 ids. With consecutive ids, the default broadcast threshold covers any subset of
170 million documents. The documents are shuffled only if the measured bitmap size exceeds that threshold.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartatlas.operators.columns import unique_column_name
from cartatlas.operators.joins import Lookup

_WORD_INDEX_EXPR = "shiftright(bigint(doc_id), 6)"
_BIT_MASK_EXPR = "shiftleft(1L, int(bigint(doc_id) & 63))"


def _quoted_columns(df: DataFrame) -> list[Column]:
    return [F.col("`{}`".format(name.replace("`", "``"))) for name in df.columns]


def _filter_by_membership(
    documents: DataFrame, ids: DataFrame, *, members: bool
) -> DataFrame:
    word_col = unique_column_name("word", documents)
    bits_col = unique_column_name("bits", documents)
    ids_by_word = ids.filter("doc_id IS NOT NULL").groupBy(
        F.expr(_WORD_INDEX_EXPR).alias(word_col)
    )
    bitmap = Lookup(ids_by_word.agg(F.bit_or(F.expr(_BIT_MASK_EXPR)).alias(bits_col)))
    with_join_key = documents.filter("doc_id IS NOT NULL").withColumn(
        word_col, F.expr(_WORD_INDEX_EXPR)
    )
    is_member = F.expr(f"coalesce({bits_col} & {_BIT_MASK_EXPR}, 0) != 0")
    return (
        bitmap.join_to(with_join_key, [word_col], "left")
        .filter(is_member == members)
        .drop(word_col, bits_col)
    )


def filter_by_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose integer `doc_id` is in `ids`. Duplicates in `ids` do not duplicate output rows."""
    return _filter_by_membership(documents, ids, members=True)


def exclude_by_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose integer `doc_id` is non-null and not in `ids`."""
    return _filter_by_membership(documents, ids, members=False)


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Keep the row with the longest text for each `doc_id`. Only rows with duplicate ids are shuffled."""
    counts = documents.select("doc_id").dropna().groupBy("doc_id").count()
    duplicate_ids = Lookup(
        counts.filter("count > 1").select("doc_id"), ids=F.count("*")
    )
    if not duplicate_ids.measured["ids"]:
        return documents
    columns = _quoted_columns(documents)
    row = F.struct(*columns)
    longest_row = F.max_by(
        row, F.struct(F.length("text"), F.xxhash64(F.to_json(row)))
    ).alias("row")
    deduplicated = (
        duplicate_ids.join_to(documents, ["doc_id"], "left_semi")
        .groupBy("doc_id")
        .agg(longest_row)
        .select("row.*")
    )
    return (
        duplicate_ids.join_to(documents, ["doc_id"], "left_anti")
        .select(columns)
        .union(deduplicated)
    )
