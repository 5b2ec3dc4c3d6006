"""Tests for filtering and deduplicating documents by ID."""

import pytest

from cartatlas.llm.selection import filter_by_ids, deduplicate_by_id, exclude_by_ids
from cartatlas.operators.joins import BROADCAST_SETTING
from tests.llm.corpora import create_documents_df
from tests.support import assert_same_rows, create_df

IDS = [
    -(2**63),
    -65,
    -64,
    -1,
    0,
    1,
    31,
    32,
    63,
    64,
    64,
    127,
    2**40 + 63,
    2**63 - 1,
    None,
]


@pytest.mark.parametrize(
    "chosen", [[], [-(2**63), -1, 0, 63, 63, 64, 500, 2**63 - 1, None]]
)
def test_filter_and_exclude_are_complementary_for_non_null_ids(
    spark, either_route, chosen
):
    documents_df = create_documents_df(
        spark,
        [(doc_id, f"text {doc_id}", 1, None) for doc_id in IDS],
        ", _WORD int, _bits int",
    )
    ids_df = create_df(spark, [(doc_id,) for doc_id in chosen], "doc_id bigint")
    rows = documents_df.dropna(subset="doc_id").collect()
    assert (
        filter_by_ids(documents_df, ids_df).columns
        == exclude_by_ids(documents_df, ids_df).columns
        == documents_df.columns
    )
    assert_same_rows(
        filter_by_ids(documents_df, ids_df),
        [tuple(row) for row in rows if row.doc_id in chosen],
    )
    assert_same_rows(
        exclude_by_ids(documents_df, ids_df),
        [tuple(row) for row in rows if row.doc_id not in chosen],
    )
    assert exclude_by_ids(create_documents_df(spark, []), ids_df).collect() == []


def test_avoids_shuffling_texts_when_id_count_exceeds_broadcast_byte_limit(
    spark, configure
):
    configure(
        {BROADCAST_SETTING: "80000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    documents_df = spark.range(100_000).selectExpr(
        "int(id) AS doc_id", "string(id) AS text"
    )
    result_df = exclude_by_ids(documents_df, documents_df.filter("doc_id % 1000 != 7"))
    assert sorted(row.doc_id for row in result_df.collect()) == list(
        range(7, 100_000, 1000)
    )
    assert (
        "hashpartitioning"
        not in result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_deduplicate_by_id_keeps_longest_text(spark):
    documents_df = create_documents_df(
        spark, [(1, "ka"), (1, "kalo"), (1, None), (2, None), (3, "mi"), (3, "mi")]
    )
    assert_same_rows(
        deduplicate_by_id(documents_df).select("doc_id", "text"),
        [(1, "kalo"), (2, None), (3, "mi")],
    )
