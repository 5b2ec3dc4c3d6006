"""Test the general-purpose operators against plain Python reference implementations."""

import random
from ipaddress import IPv4Network, collapse_addresses

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartatlas.operators.graph import connected_components, page_rank
from cartatlas.operators.intervals import split_into_cidr_blocks, merge_address_ranges
from cartatlas.operators.joins import BROADCAST_SETTING, Lookup, find_hot_keys
from cartatlas.operators.ordering import (
    RunningAggregate,
    WindowFrame,
    with_global_row_number,
    with_running_aggregates,
)
from cartatlas.operators.paging import get_page
from cartatlas.operators.tallies import (
    aggregate_sales,
    aggregate_sales_by_grouping_sets,
)
from tests.conftest import LARGE_TABLE_SETTINGS
from tests.support import assert_same_rows, create_df, make_purchase


def create_skewed_df(spark):
    """Create 30,000 rows: a third with key 7, a third with a null key, and the rest with distinct keys."""
    return spark.range(30_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id"
    )


def test_finds_hot_keys_including_null(spark):
    df = create_skewed_df(spark)
    assert_same_rows(
        df.filter(find_hot_keys(df, ["key"])).select("key").distinct(), [(7,), (None,)]
    )
    assert find_hot_keys(df, ["id"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_above_broadcast_threshold_matches_regular_join(spark, configure, how):
    configure({**LARGE_TABLE_SETTINGS, BROADCAST_SETTING: "1000"})
    left = create_skewed_df(spark)
    right = spark.range(3000).selectExpr(
        "nullif(id % 2000, 0) AS key", "string(id) AS label"
    )
    lookup = Lookup(right)
    assert not lookup.fits_broadcast
    assert_same_rows(lookup.join_to(left, ["key"], how), left.join(right, "key", how))


def test_salting_hot_keys_preserves_existing_columns(spark, configure):
    configure(LARGE_TABLE_SETTINGS)
    left = create_skewed_df(spark).toDF("key", "_lane")
    right = spark.range(10).selectExpr("id AS key", "id AS _LANE_")
    assert_same_rows(Lookup(right).join_to(left, ["key"]), left.join(right, "key"))


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        Lookup(spark.range(3)).join_to(spark.range(3).selectExpr("int(id)"), ["id"])


@pytest.mark.parametrize(
    "wrapped",
    ["{}", "binary({})", "struct({} AS text)", "array(array({}))", "map(1, {})"],
)
def test_string_length_counts_toward_broadcast_threshold(spark, configure, wrapped):
    configure({BROADCAST_SETTING: "10000"})
    assert Lookup(
        spark.range(10).selectExpr(wrapped.format("repeat('x', 10)"))
    ).fits_broadcast
    assert not Lookup(
        spark.range(10).selectExpr(wrapped.format("repeat('x', 1000)"))
    ).fits_broadcast


def test_global_row_numbers_and_output_follow_sort_order(spark, either_route):
    rows = [(i % 7, f"name {i}") for i in range(500)]
    numbered_df = with_global_row_number(
        create_df(spark, rows, "figure int, name string"), [F.desc("figure"), "name"]
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[0], row[1]))
    assert numbered_df.collect() == [
        (*row, row_number) for row_number, row in enumerate(sorted_rows, start=1)
    ]


@pytest.mark.parametrize("within", [[], ["team"]])
def test_running_aggregates_when_group_spans_range_partitions(
    spark, either_route, within
):
    rng = random.Random(2)
    teams = [None] * 5 + ["big"] * 10 + list("abcde")
    rows = [
        (rng.choice(teams), turn, rng.choice([None, rng.randint(-50, 50)]))
        for turn in range(300)
    ]
    specs = [
        RunningAggregate(f"{name}_{frame.name}", name, "points", frame)
        for frame in WindowFrame
        for name in ("sum", "min", "max")
    ]

    def compute_expected_row(team, turn, points):
        group = [
            row for row in rows if row[2] is not None and (row[0] == team or not within)
        ]
        frames = (
            [r[2] for r in group if r[1] <= turn],
            [r[2] for r in group if r[1] >= turn],
            [r[2] for r in group],
        )
        return (
            team,
            turn,
            points,
            *(
                agg_func(frame) if frame else None
                for frame in frames
                for agg_func in (sum, min, max)
            ),
        )

    result = with_running_aggregates(
        create_df(spark, rows, "team string, turn int, points int"),
        ["turn"],
        *specs,
        within=within,
    )
    assert_same_rows(result, [compute_expected_row(*row) for row in rows])


@pytest.mark.parametrize(
    ("size", "offset"),
    [(100, 0), (0, 5), (7, 999), (2500, 1001), (100, 5990), (100, 6002), (5, 9000)],
)
def test_pagination_with_clustered_and_sparse_ids(spark, size, offset):
    ids = sorted([-(2**63), *range(3000), *range(2**50, 2**50 + 9000, 3), 2**63 - 1])
    numbered_ids = list(enumerate(ids, start=1))
    df = create_df(spark, zip(random.Random(0).sample(ids, len(ids))), "id bigint")
    assert_same_rows(get_page(df, size, offset), numbered_ids[offset : offset + size])


def test_pagination_rejects_negative_offset(spark):
    with pytest.raises(ValueError, match="negative"):
        get_page(spark.range(3), offset=-1)


def test_grouping_sets_match_separate_aggregations_with_null_keys(spark):
    rows = [
        make_purchase(),
        make_purchase(good=None),
        make_purchase(category=None, ip=None),
        make_purchase(None, None, None, None, None),
    ]
    purchases = create_df(spark, rows, "purchases")
    grouping_sets = [["category"], ["good", "category"], ["ip"]]
    for keys, aggregated_df in zip(
        grouping_sets,
        aggregate_sales_by_grouping_sets(purchases, grouping_sets),
        strict=True,
    ):
        assert_same_rows(aggregated_df, aggregate_sales(purchases, *keys))


def test_merged_ranges_split_into_fewest_cidr_blocks(spark):
    rng = random.Random(4)
    networks_by_owner = {
        "halves": [
            IPv4Network("0.0.0.0/1"),
            IPv4Network("128.0.0.0/1"),
            IPv4Network("10.0.0.1/32"),
        ],
        "small": [
            IPv4Network(
                (2**24 + rng.randint(-99, 99), rng.randint(28, 32)), strict=False
            )
            for _ in range(70)
        ],
        "wide": [
            IPv4Network((rng.getrandbits(22), rng.randint(14, 19)), strict=False)
            for _ in range(60)
        ],
    }
    rows = {
        (owner, int(network[0]), int(network[-1]))
        for owner, networks in networks_by_owner.items()
        for network in networks
    }
    merged_df = merge_address_ranges(
        create_df(spark, rows, "owner string, range_start bigint, range_end bigint"),
        ["owner"],
    )
    expected = [
        (owner, int(cidr[0]), cidr.prefixlen)
        for owner in networks_by_owner
        for cidr in collapse_addresses(networks_by_owner[owner])
    ]
    assert_same_rows(split_into_cidr_blocks(merged_df, ["owner"]), expected)


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    edges = (
        [(node, node + 1) for node in range(300)]
        + [(1000, node) for node in range(1001, 1200)]
        + [(-1, -1)]
    )
    node_components = connected_components(
        create_df(spark, edges, "source bigint, target bigint")
    )
    component_stats = (
        node_components.groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("component")
    )
    assert_same_rows(component_stats, [(0, 300, 301), (1000, 1199, 200), (-1, -1, 1)])


@pytest.mark.parametrize("iterations", [0, 1, 5])
def test_page_rank_matches_power_iteration(spark, either_route, iterations):
    rng = np.random.default_rng(0)
    weights = rng.integers(1, 5, (30, 30)) * (rng.random((30, 30)) < 0.1)
    weights[0], weights[25:], weights[:, 0] = 1, 0, 0
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / 30
    )
    expected = np.full(30, 1 / 30)
    for _ in range(iterations):
        expected = 0.15 / 30 + 0.85 * expected @ transition_matrix

    edges = [
        (int(source), int(target), int(weights[source, target]))
        for source, target in np.argwhere(weights)
    ]
    scores = page_rank(
        create_df(spark, edges, "source int, target int, weight bigint"), iterations
    ).orderBy("node")
    assert [row.score for row in scores.collect()] == pytest.approx(expected, rel=1e-12)
