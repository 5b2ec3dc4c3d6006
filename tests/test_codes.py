"""Tests that dictionary encoding of strings is lossless. All rows are synthetic, some deliberately malformed."""

import math

import pytest
from pyspark.sql import functions as F

from cartatlas.operators import codes
from cartatlas.operators.codes import Codebook
from cartatlas.queries.catalogue import all_queries, get_reference_sql
from tests.support import (
    GEO_HEADER,
    assert_same_rows,
    create_df,
    make_purchase,
    run_sql,
    write_tables,
)


@pytest.fixture(scope="module")
def repetitive_dir(tmp_path_factory):
    """Write edge-case purchases, most of them repeated often enough to appear in a sample."""
    products = [
        ("pot", "Kitchen"),
        ("pot", "Toys"),
        ("Pot ", "Toys"),
        ("", ""),
        ("pot", None),
        (None, "pot"),
    ]
    products += [(None, None), ("x" * 200, "Toys")]
    ips = [
        "10.0.0.9",
        "10.0.0.8",
        "10.0.0.127",
        "10.9.9.9",
        "11.0.0.1",
        "010.0.0.9",
        "10.0.0",
        "",
        None,
    ]
    rows = [
        make_purchase(good, math.nan, None, category, ip)
        for good, category in products
        for ip in ips
    ] * 100
    networks = [
        "10.0.0.0/8,,-3",
        "10.0.0.0/25,,1",
        "10.0.0.8/29,,2",
        "10.0.0.8/29,,2",
        "10.0.0.8/29,,4",
    ]
    return write_tables(
        tmp_path_factory.mktemp("repetitive"),
        purchases=[*rows, make_purchase("sold once")],
        geo_lines=list(enumerate([GEO_HEADER, *networks])),
        countries=[
            (raw_id, f"Land {raw_id}", None)
            for raw_id in ("1", "-3", "02", " 2", "+2", "2.0", "", "4294967298")
        ],
    )


@pytest.mark.parametrize("name", ["geo_enriched_export", "top_products_per_country"])
def test_duplicate_null_and_malformed_rows_match_reference_sql(
    spark, either_route, repetitive_dir, name
):
    columns, expected = run_sql(repetitive_dir, get_reference_sql(name))
    assert_same_rows(
        all_queries()[name](spark, repetitive_dir).select(columns), expected
    )


def test_full_codebook_leaves_less_frequent_values_unencoded(spark, monkeypatch):
    monkeypatch.setattr(codes, "_MAX_CODES", 1)
    df = create_df(spark, zip(["pot"] * 9000 + ["pan"] * 1000), "good string")
    codebook = Codebook(df, ["good"])
    assert_same_rows(codebook.encode(df).distinct(), [(None, 1), ("pan", None)])
    assert_same_rows(codebook.decode(codebook.encode(df)), df)


def test_hash_collisions_do_not_corrupt_or_duplicate_rows(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda column: F.length(column).cast("long"))
    df = create_df(spark, zip(["pot", "pan"] * 2000 + ["mug"]), "good string")
    codebook = Codebook(df, ["good"])
    assert_same_rows(codebook.decode(codebook.encode(df)), df)
