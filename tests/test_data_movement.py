"""Tests for broadcasts, shuffle volume and partition sizes. All addresses and purchases are synthetic."""

import random
import uuid
from collections import Counter, defaultdict

import pytest

from cartatlas import workspace
from cartatlas.learning import categories, offers, risk
from cartatlas.operators import graph
from cartatlas.operators.joins import BROADCAST_SETTING, Lookup
from cartatlas.plans import quality
from cartatlas.queries import markets, releases
from tests.support import (
    GEO_HEADER,
    NEW_YEAR_TS,
    assert_same_rows,
    create_geo_blocks_df,
    create_df,
    make_purchase,
    write_tables,
)

NETWORKS = [f"10.0.{i}.0/25,,7" for i in range(100)]
# The index built from NETWORKS uses about one seventh of this broadcast threshold.
SMALL_BROADCAST_CONFIG = {BROADCAST_SETTING: "1000000"}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_with_stage_metrics(spark, action):
    """Run `action` and return its result and the stage metrics of the Spark jobs it triggered."""
    jvm_context = spark.sparkContext._jsc.sc()
    tag = uuid.uuid4().hex
    jvm_context.addJobTag(tag)
    try:
        result = action()
    finally:
        jvm_context.removeJobTag(tag)
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    job_ids = jvm_context.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    metrics = (
        jvm_context.statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )
    return result, list(metrics)


def run_with_shuffle_row_count(spark, action):
    """Run `action` and return its result and the total number of shuffle records written."""
    result, stages = run_with_stage_metrics(spark, action)
    return result, sum(stage.shuffleWriteRecords() for stage in stages)


@pytest.fixture(scope="module")
def best_sellers_dir(tmp_path_factory):
    """Write 100,000 purchases in one country, across 200 products with 100-character names."""
    rng = random.Random(4)
    products = [rng.randbytes(50).hex() for _ in range(200)]
    return write_tables(
        tmp_path_factory.mktemp("best_sellers"),
        purchases=[
            make_purchase(product) for product in rng.choices(products, k=100_000)
        ],
        geo_lines=list(enumerate([GEO_HEADER, *NETWORKS])),
        countries=[("7", "Sevenland", None)],
    )


def test_export_shuffles_once_with_frequent_product_names_encoded(
    spark, best_sellers_dir, tmp_path
):
    output_dir = tmp_path / "export"
    exported_df, stages = run_with_stage_metrics(
        spark,
        lambda: markets.geo_enriched_export(spark, best_sellers_dir, str(output_dir)),
    )
    assert (
        exported_df.filter("length(good) = 100 AND country_name = 'Sevenland'").count()
        == 100_000
    )
    assert [
        partition_dir.name for partition_dir in output_dir.glob("country_id=*")
    ] == ["country_id=7"]
    assert 100_000 <= sum(stage.shuffleWriteRecords() for stage in stages) < 110_000
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 20 * 100_000


def test_index_shuffle_join_encodes_frequent_product_names(
    spark, configure, best_sellers_dir
):
    expected = markets.top_products_per_country(spark, best_sellers_dir).collect()
    configure({BROADCAST_SETTING: "0"})
    actual, stages = run_with_stage_metrics(
        spark,
        lambda: markets.top_products_per_country(spark, best_sellers_dir).collect(),
    )
    assert_same_rows(actual, expected)
    assert 0 < sum(stage.shuffleWriteBytes() for stage in stages) < 20 * 100_000


def test_rankings_do_not_broadcast_an_index_per_release(spark, configure, tmp_path):
    configure(SMALL_BROADCAST_CONFIG)
    lines = list(enumerate([GEO_HEADER, *NETWORKS]))
    data_dir = write_tables(
        tmp_path, purchases=[make_purchase()], geo_lines=lines, geo_next_lines=lines
    )
    rankings_df = releases.geo_catalog_job(spark, data_dir)
    assert get_executed_plan(rankings_df).count("SortMergeJoin [_bucket") == 3
    assert_same_rows(
        rankings_df,
        [(stage, 1, 7, 1.0, 100) for stage in ("loaded", "stopped", "replaced")],
    )


def test_large_lookup_is_not_broadcast_when_size_is_underestimated(spark, configure):
    configure(SMALL_BROADCAST_CONFIG)
    lookup = Lookup(spark.range(1).selectExpr("explode(sequence(id, 50000)) AS id"))
    assert "Broadcast" not in get_executed_plan(
        lookup.join_to(spark.range(10), ["id"], "left")
    )


def test_word_shared_by_all_categories_does_not_cause_join_fanout(spark):
    nouns = [first + second for first in "abcdefghij" for second in "abcdefghij"]
    rows = [
        make_purchase(f"new {noun} {model}", category=noun)
        for noun in nouns
        for model in range(10)
    ]
    purchases_df = create_df(spark, rows, "purchases")
    predictions, shuffle_records = run_with_shuffle_row_count(
        spark, lambda: categories.predict_categories(purchases_df).collect()
    )
    assert [row.predicted_category for row in predictions] == [
        row.known_category for row in predictions
    ]
    assert 0 < shuffle_records < 15 * len(rows)


def test_category_predictions_match_exhaustive_scoring(spark, either_route):
    rng = random.Random(12)
    names = {
        " ".join(rng.sample("abcdefghijklmnopqrstuvwxyz", rng.randint(1, 6)))
        for _ in range(150)
    }
    purchases_df = create_df(
        spark,
        [
            make_purchase(name, category=rng.choice("ABCDEFGH"))
            for name in sorted(names)
        ],
        "purchases",
    )
    predictions_df = categories.predict_categories(purchases_df)
    weights = defaultdict(Counter)
    train_df = categories.label_products(purchases_df).filter("split_name = 'train'")
    for word, category, weight in categories.compute_word_weights(train_df).collect():
        weights[word][category] = weight
    scores = {
        name: sum((weights[word] for word in name.split()), Counter()) for name in names
    }
    expected = [
        (name, max(sorted(score), key=score.get)) for name, score in scores.items()
    ]
    assert_same_rows(predictions_df.select("good", "predicted_category"), expected)


def test_page_rank_does_not_broadcast_scores(spark, monkeypatch):
    plans = []

    def lookup_spy(df, **aggregates):
        plans.append(get_executed_plan(df))
        return Lookup(df, **aggregates)

    monkeypatch.setattr(graph, "Lookup", lookup_spy)
    ring_edges_df = spark.range(20).selectExpr(
        "id AS source", "(id + 1) % 20 AS target", "1L AS weight"
    )
    assert [
        row.score for row in graph.page_rank(ring_edges_df, iterations=2).collect()
    ] == pytest.approx([1 / 20] * 20)
    assert not any("Broadcast" in plan for plan in plans[-2:])


def test_offers_from_large_catalogue_are_ranked_without_shuffle(spark, configure):
    configure(SMALL_BROADCAST_CONFIG)
    train_df = spark.range(10_000).selectExpr(
        "string(id % 500) AS ip", "string(id) AS good", "id % 7 AS category"
    )
    model = offers.OfferModel(train_df)
    for offers_df in (model.offers(), model.popular_offers()):
        assert "Exchange hashpartitioning" not in get_executed_plan(offers_df)
        assert offers_df.count() == 5000


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_join_to_pinned_does_not_shuffle_hot_key_rows(spark, configure, how):
    configure({BROADCAST_SETTING: "1000"})
    left_df = spark.range(30_000).selectExpr(
        "CASE WHEN id < 900 THEN id WHEN id % 2 = 0 THEN 7 END AS key", "id"
    )
    right_df = spark.range(600).selectExpr(
        "nullif(id % 400, 0) AS key", "string(id) AS label"
    )
    actual, shuffle_records = run_with_shuffle_row_count(
        spark, lambda: Lookup(right_df).join_to_pinned(left_df, ["key"], how).collect()
    )
    assert_same_rows(actual, left_df.join(right_df, "key", how))
    assert 0 < shuffle_records < 3000


def test_deduplication_bounds_partition_size_and_aggregates_before_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(workspace, "_ROWS_PER_TASK", 1000)
    purchases_df = spark.range(40_000).selectExpr(
        "'pot' AS good",
        "if(id % 2 = 0, 0D, -0D) AS amount",
        "least(id, 20000) AS event_ts",
        "string(NULL) AS category",
        "'10.0.0.1' AS ip",
        "TIMESTAMP_NTZ '2024-01-01 00:00:00' AS received_at",
    )
    events_df = quality.deduplicate_events(
        workspace.materialize(purchases_df)
    ).selectExpr("copy_count", "spark_partition_id() AS task")
    rows, shuffle_records = run_with_shuffle_row_count(spark, events_df.collect)
    assert Counter(row.copy_count for row in rows) == {1: 20_000, 20_000: 1}
    assert max(Counter(row.task for row in rows).values()) <= 1000
    assert 20_000 < shuffle_records < 21_000


def test_risk_scoring_shuffles_purchases_once_for_products_and_once_for_bursts(spark):
    rows = [
        make_purchase(
            f"good {n % 199}", 1.0 + n % 5, NEW_YEAR_TS + n, ip=f"10.0.0.{n % 100}"
        )
        for n in range(19_900)
    ]
    purchases_df = create_df(spark, rows, "purchases")
    labels_df = create_df(spark, [(1, "10.0.0.1", "ordinary")], "buyer_labels")
    geo_blocks_df = create_geo_blocks_df(spark, "10.0.0.0/8,,7")
    predictions, shuffle_records = run_with_shuffle_row_count(
        spark,
        lambda: risk.predict_abuse_risk(
            purchases_df, geo_blocks_df, labels_df
        ).collect(),
    )
    assert len(predictions) == 100
    assert 0 < shuffle_records < 3 * len(rows)
