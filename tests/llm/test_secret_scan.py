"""Tests for secret scanning, checked against Python's regular expressions. All credentials here are fake."""

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartatlas.llm.secret_scan import (
    ASSIGNMENT_PATTERN,
    CHARACTER_CLASSES,
    find_secrets,
    mask_secrets,
    peak_entropy,
)
from tests.llm.corpora import create_documents_df, edge_case_rows
from tests.support import assert_same_rows

RANDOM_TOKEN = "q7Zr2LxV9bKd4TnW8sHy3MfG6pJc"


def find_pattern_spans(body):
    body = body or ""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(ASSIGNMENT_PATTERN, body, re.ASCII)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", body)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", body)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def test_pattern_spans_match_python_regex(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "ſecret",
        ":",
        " = ",
        '"',
        "'",
        " ",
        "😀",
        "é\n",
        "abc",
        "AKIA",
    ]
    fragments += ["A1B2C3D4", "0123456789ab", "token=", "secret: "]
    rows = [(doc_id, "".join(rng.choices(fragments, k=200))) for doc_id in range(150)]
    rows += [
        *edge_case_rows(200),
        (0, "AKIA" + "Q" * 16 + " AKIA" + "Q" * 15),
        (1, f"ü{'f' * 24} " * 3000),
    ]
    result_df = find_secrets(create_documents_df(spark, rows), classes=())
    assert_same_rows(
        result_df, [(doc_id, find_pattern_spans(body)) for doc_id, body in rows]
    )


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda char_class: char_class.kind
)
def test_incremental_entropy_matches_brute_force(spark, characters):
    rng = random.Random(1)
    window_size = characters.window
    rows = [
        (n, "".join(rng.choices(characters.alphabet[-1 - n :], k=window_size + n)))
        for n in range(60)
    ]
    for body, peak in (
        create_documents_df(spark, rows)
        .select("text", peak_entropy(F.col("text"), characters))
        .collect()
    ):
        window_counts = (
            Counter(body[start : start + window_size]).values()
            for start in range(len(body) - window_size + 1)
        )
        expected = max(
            -sum(n / window_size * math.log2(n / window_size) for n in counts)
            for counts in window_counts
        )
        assert peak == pytest.approx(expected, abs=1e-8)


def test_detects_high_entropy_strings_unless_allow_listed(spark):
    bodies = [
        f"see {RANDOM_TOKEN}.",
        "z" * 200 + RANDOM_TOKEN,
        "ab" * 9 + "Z" * 30,
        f"example{RANDOM_TOKEN}",
    ]
    documents_df = create_documents_df(
        spark, enumerate([*bodies, string.ascii_letters])
    )
    expected = [
        (0, [("entropy_base64", 4, 32)]),
        (1, [("entropy_base64", 0, 228)]),
        (2, []),
    ]
    assert_same_rows(find_secrets(documents_df), [*expected, (3, []), (4, [])])
    allow_listed_matches = [
        (3, [("entropy_base64", 0, 35)]),
        (4, [("entropy_base64", 0, 52)]),
    ]
    assert_same_rows(
        find_secrets(documents_df, allow_list=()), expected + allow_listed_matches
    )


def test_masking_merges_overlapping_spans_and_preserves_other_data(spark):
    rows = [
        (1, f"😀 token={'9f3c' * 8}.x and {RANDOM_TOKEN}"),
        (1, "plain"),
        (None, None),
        (3, ""),
    ]
    documents_df = create_documents_df(spark, rows)
    masked_df = mask_secrets(documents_df)
    assert masked_df.columns == documents_df.columns
    assert_same_rows(
        masked_df.select("doc_id", "text"),
        [(1, "😀 [REDACTED] and [REDACTED]"), *rows[1:]],
    )


def test_scan_plan_has_no_python_udf_or_shuffle(spark, capsys):
    find_secrets(
        spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    ).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)


def test_handles_empty_input(spark):
    assert (
        find_secrets(create_documents_df(spark, [])).collect()
        == mask_secrets(create_documents_df(spark, [])).collect()
        == []
    )
