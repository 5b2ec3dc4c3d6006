"""Tests for the physical plan properties that let jobs scale to large tables."""

import re
from collections import Counter

import pytest

from cartatlas.operators import graph
from cartatlas.operators.joins import Lookup
from cartatlas.plans import buyers, sql_access
from cartatlas.queries import inputs
from cartatlas.queries.catalogue import all_queries
from tests.conftest import LARGE_TABLE_SETTINGS
from tests.support import create_geo_blocks_df

# The JVM interprets methods above this many bytes instead of JIT-compiling them, which is several times slower.
JIT_METHOD_LIMIT = 8000

SUBNET_QUERIES = [
    "daily_country_spend",
    "geo_enriched_all_matches",
    "geo_release_impact",
    "geo_sum_ipv6",
    "geo_sum_ranked_list",
    "geo_sum_sql",
    "ip_in_any_subnet",
    "top_products_per_country",
]


@pytest.fixture
def explained(capsys):
    def capture_plan(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("name", SUBNET_QUERIES)
def test_subnet_queries_use_equi_joins_and_stay_under_jit_limit(
    spark, sample_dir, explained, name
):
    result_df = all_queries()[name](spark, sample_dir)
    result_df.collect()
    assert "HashJoin" in explained(result_df)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", explained(result_df)
    )
    assert (
        max(
            map(
                int,
                re.findall(r"maxMethodCodeSize:(\d+)", explained(result_df, "codegen")),
            )
        )
        < JIT_METHOD_LIMIT
    )


def test_geolocation_shuffles_purchases_only_if_index_exceeds_broadcast_threshold(
    spark, configure, sample_dir, explained
):
    def get_plan():
        return explained(
            inputs.load_country_index(spark, sample_dir).locate(
                inputs.purchases(spark, sample_dir)
            )
        )

    assert "Exchange hashpartitioning" not in get_plan()
    configure(LARGE_TABLE_SETTINGS)
    assert get_plan().count("SortMergeJoin") == 1


@pytest.mark.parametrize(
    "name", ["merge_country_sums", "geo_sum_ranked_list", "geo_sum_sql"]
)
def test_ips_are_parsed_only_after_aggregation(spark, sample_dir, explained, name):
    plan = explained(all_queries()[name](spark, sample_dir), "formatted")
    assert plan.index("hashpartitioning(ip#") < plan.index("RLIKE(ip#")
    assert "ReadSchema: struct<amount:double,ip:string>" in plan


def test_top_n_applies_limit_before_shuffle_and_prunes_columns(
    spark, sample_dir, explained
):
    plan = explained(all_queries()["top_products_per_category"](spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)
    assert "ReadSchema: struct<good:string,category:string>" in plan


def test_timestamp_filter_is_pushed_down(spark, sample_dir, explained):
    plan = explained(buyers.bursts(inputs.purchases(spark, sample_dir)), "formatted")
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(event_ts,4102444799\)", plan)


def test_quantiles_use_two_stage_aggregation_and_prune_columns(
    spark, sample_dir, explained
):
    plan = explained(all_queries()["approx_amount_quantiles"](spark, sample_dir))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Coalesce" not in plan
    assert "ReadSchema: struct<amount:double,category:string>" in plan


def test_sessionize_without_skew_shuffles_once(spark, sample_dir, explained):
    assert (
        explained(buyers.sessionize(inputs.purchases(spark, sample_dir))).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_lookup_shuffle_join_scans_left_side_once_and_salts_hot_key(
    spark, configure, explained
):
    configure(LARGE_TABLE_SETTINGS)
    left_df = spark.range(60_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 0, id) AS key"
    )
    joined_df = Lookup(spark.range(10).toDF("key")).join_to(left_df, ["key"])
    assert explained(joined_df).count("Range (0, 60000") == 1
    counts = Counter(
        partition_id
        for key, partition_id in joined_df.selectExpr(
            "key", "spark_partition_id()"
        ).collect()
        if key == 0
    )
    assert max(counts.values()) <= counts.total() / 2


def test_all_matches_shuffle_join_scans_purchases_once(
    spark, configure, sample_dir, explained
):
    configure(LARGE_TABLE_SETTINGS)
    assert (
        explained(all_queries()["geo_enriched_all_matches"](spark, sample_dir)).count(
            "FileScan parquet"
        )
        == 1
    )


@pytest.mark.parametrize("view", ["buyer_subnets", "purchase_geography"])
def test_block_covering_all_addresses_does_not_cause_partition_skew(
    spark, configure, explained, view
):
    configure(LARGE_TABLE_SETTINGS)
    purchases_df = spark.range(5000).selectExpr(
        "concat(100 + id % 100, '.', id DIV 100, '.0.1') AS ip", "1D AS amount"
    )
    sql_access.register_views(purchases_df, create_geo_blocks_df(spark, "1.0.0.0/0,,7"))
    sql_access.register_joined_view(
        purchases_df, create_geo_blocks_df(spark, "1.0.0.0/0,,7")
    )
    partition_counts_df = (
        spark.sql(f"SELECT spark_partition_id() AS task, * FROM {view}")
        .groupBy("task", "network")
        .count()
    )
    counts = [count for *_, count in partition_counts_df.collect()]
    assert sum(counts) == 5000
    assert max(counts) < 1500
    assert not re.search(
        "CartesianProduct|NestedLoopJoin", explained(partition_counts_df)
    )


def test_page_rank_sort_merge_join_does_not_reshuffle_edges(
    spark, configure, explained, monkeypatch
):
    configure(LARGE_TABLE_SETTINGS)
    plans = []

    def lookup_spy(df, **aggregates):
        plans.append(explained(df))
        return Lookup(df, **aggregates)

    monkeypatch.setattr(graph, "Lookup", lookup_spy)
    monkeypatch.setattr(graph, "_LINKS_PER_LANE", 4)
    star_edges_df = spark.range(1, 20).selectExpr(
        "0L AS source", "id AS target", "1L AS weight"
    )
    assert sum(
        row.score for row in graph.page_rank(star_edges_df, iterations=2).collect()
    ) == pytest.approx(1)
    for plan in plans[-2:]:
        assert (
            "Exchange"
            not in plan[plan.index("SortMergeJoin") : plan.index("InMemoryTableScan")]
        )
