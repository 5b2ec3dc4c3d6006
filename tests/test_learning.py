"""Test the models against held-out data and brute-force reference implementations."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from cartatlas.learning import categories, forecast, offers, risk, segments, suspicion
from cartatlas.queries import inputs, models
from tests.support import (
    GEO_HEADER,
    NEW_YEAR_TS,
    assert_same_rows,
    create_geo_blocks_df,
    create_df,
    make_purchase,
    write_tables,
)

SECONDS_PER_DAY = 86_400


def test_category_accuracy_on_held_out_products(spark, sample_dir):
    predictions = models.learn_product_category(spark, sample_dir)
    test_rows = predictions.filter("split_name = 'test'").collect()
    is_correct = [row.predicted_category == row.known_category for row in test_rows]
    assert np.mean(is_correct) > 0.85
    assert categories.held_out_accuracy(predictions) == pytest.approx(
        np.mean(is_correct)
    )


def test_word_weights_keep_all_word_category_pairs(spark):
    train_df = create_df(
        spark,
        [("pot", f"kind {i}") for i in range(30)],
        "good string, known_category string",
    )
    assert categories.compute_word_weights(train_df).count() == 30


def test_classifier_fits_on_train_split_only_and_predicts_all_products(
    spark, either_route
):
    sales = [
        ("red pot", "Kitchen"),
        ("red pot", "Zoo"),
        ("red pot", ""),
        ("red pot", ""),
        ("big pan", "Kitchen"),
    ]
    sales += [("red ball", "Toys"), ("a pot", "Held out"), ("old BALL 9", None)]
    sales += [("???", ""), ("", "Toys"), (None, "Toys")]
    purchases = create_df(
        spark,
        [make_purchase(product, category=category) for product, category in sales],
        "purchases",
    )
    assert_same_rows(
        categories.predict_categories(purchases),
        [
            ("red pot", "Kitchen", "train", "Kitchen"),
            ("big pan", "Kitchen", "train", "Kitchen"),
            ("red ball", "Toys", "train", "Toys"),
            ("a pot", "Held out", "test", "Kitchen"),
            ("old BALL 9", None, "unknown", "Toys"),
            ("???", None, "unknown", "Kitchen"),
        ],
    )
    untrained_predictions = categories.predict_categories(
        purchases.filter("good = 'a pot'")
    )
    assert_same_rows(untrained_predictions, [("a pot", "Held out", "test", None)])


def test_segments_have_low_inertia_and_assign_buyers_to_nearest_centroid(
    spark, larger_sample_dir
):
    rows = models.learn_buyer_segments(spark, larger_sample_dir).collect()
    features = np.log1p(np.maximum([row[1:4] for row in rows], 0))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segment_ids = np.array([row.segment_id for row in rows])
    assert set(segment_ids) == set(range(6))
    centroids = np.array(
        [features[segment_ids == segment].mean(axis=0) for segment in range(6)]
    )
    nearest_ids = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert np.mean(nearest_ids == segment_ids) >= 0.95
    assert ((features - centroids[segment_ids]) ** 2).sum() <= 0.25 * (
        features**2
    ).sum()


@pytest.mark.parametrize(
    "amounts", [[None], [-5.0, 0.0, 3.0], [1.0, 1.01, 1.02, 1.03, 1e4, 1e12]]
)
def test_small_input_gets_one_segment_per_distinct_feature_vector(spark, amounts):
    rows = [
        make_purchase(amount=amount, ip=f"{amount} {suffix}")
        for amount in amounts
        for suffix in "ab"
    ]
    actual = segments.segment_buyers(
        create_df(
            spark, [*rows, make_purchase(ip=""), make_purchase(ip=None)], "purchases"
        )
    ).collect()
    assert len(actual) == len(rows)
    distinct_count = len({max(row.spend, 0) for row in actual})
    assert len({row.segment_id for row in actual}) == distinct_count
    assert (
        len({(max(row.spend, 0), row.segment_id) for row in actual}) == distinct_count
    )


def test_offers_exclude_purchased_products_and_beat_popularity_baseline(
    spark, sample_dir
):
    train_df, test_df = offers.split_by_time(
        inputs.purchases(spark, sample_dir), models.OFFER_CUTOFF_TS
    )
    train_pairs, test_pairs = (
        {(row.ip, row.good) for row in df.collect()} for df in (train_df, test_df)
    )
    popularity = Counter(product for _, product in train_pairs)
    by_popularity = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )
    buyers = {ip for ip, _ in train_pairs}
    baseline_pairs = {
        (ip, product)
        for ip in buyers
        for product in [p for p in by_popularity if (ip, p) not in train_pairs][:10]
    }

    result = models.learn_recommendations(spark, sample_dir)
    offer_pairs = {(row.ip, row.good) for row in result.collect()}
    assert_same_rows(
        result.select("ip", "place"),
        [(ip, rank) for ip in buyers for rank in range(1, 11)],
    )
    assert len(offer_pairs) == 10 * len(buyers)
    assert not offer_pairs & train_pairs
    assert {product for _, product in offer_pairs} <= popularity.keys()
    hits = offers.count_hits(
        result, offers.OfferModel(train_df).popular_offers(), test_df
    )
    assert hits == offers.HitCounts(
        len(offer_pairs & test_pairs), len(baseline_pairs & test_pairs)
    )
    assert hits.model > 2 * hits.baseline


def test_offers_match_brute_force_scoring(spark, either_route):
    rng = random.Random(11)
    category_by_product = {
        f"good {i}": rng.choice([None, "Kitchen", "Toys"]) for i in range(200)
    }
    products = list(category_by_product)
    products_by_ip = {
        f"ip {i}": set(rng.choices(products, range(200), k=i**2 // 4 + 1))
        for i in range(40)
    }
    products_by_ip |= {"owns all": set(products), "lacks three": set(products[3:])}
    buyer_counts = Counter(
        product for purchased in products_by_ip.values() for product in purchased
    )
    category_totals = Counter(
        category_by_product[product] for product in buyer_counts.elements()
    )

    def score(product, purchased):
        category_affinity = sum(
            category_by_product[other] == category_by_product[product]
            for other in purchased
        )
        return category_affinity * (
            buyer_counts[product] / category_totals[category_by_product[product]]
        ) + 3 * (buyer_counts[product] / buyer_counts.total())

    expected = [
        (ip, rank, product)
        for ip, purchased in products_by_ip.items()
        for rank, product in enumerate(
            sorted(
                set(products) - purchased,
                key=lambda p: (-score(p, purchased), -buyer_counts[p], p),
            )[:10],
            1,
        )
    ]
    rows = [
        make_purchase(product, category=category_by_product[product], ip=ip)
        for ip, purchased in products_by_ip.items()
        for product in purchased
    ]
    assert_same_rows(
        offers.OfferModel(create_df(spark, rows * 2, "purchases")).offers(), expected
    )


def generate_daily_purchases(counts_by_category, days):
    rows = [
        make_purchase(
            category=category,
            event_ts=NEW_YEAR_TS + day * SECONDS_PER_DAY + SECONDS_PER_DAY - 1,
        )
        for category, counts in counts_by_category.items()
        for day, count in enumerate(counts)
        for _ in range(count)
    ]
    last_received_at = datetime(2024, 1, 1) + timedelta(days=days - 1)
    invalid_timestamps = (
        None,
        NEW_YEAR_TS - 1,
        NEW_YEAR_TS + days * SECONDS_PER_DAY,
        2**63 - 1,
    )
    return rows + [
        make_purchase(category="outside", event_ts=ts, received_at=last_received_at)
        for ts in invalid_timestamps
    ]


@pytest.mark.parametrize("days", [14, 38])
def test_forecast_matches_least_squares(spark, days):
    rng = random.Random(9)
    counts = {
        "falling": [rng.randint(0, days - day) for day in range(days)],
        None: [0, 3] + [0] * (days - 2),
    }
    design_matrix = np.array([[day, *np.eye(7)[day % 7]] for day in range(days + 14)])
    expected = {
        (category, date(2024, 1, 1) + timedelta(days=days + day_offset)): value
        for category, history in counts.items()
        for day_offset, value in enumerate(
            design_matrix[days:] @ np.linalg.lstsq(design_matrix[:days], history)[0]
        )
    }
    actual = forecast.forecast_category_sales(
        create_df(spark, generate_daily_purchases(counts, days), "purchases")
    ).collect()
    assert {row[:2]: row.expected_count for row in actual} == pytest.approx(
        expected, abs=1e-8
    )


def test_forecast_is_empty_with_insufficient_history(spark):
    assert (
        forecast.forecast_category_sales(
            create_df(spark, generate_daily_purchases({"a": [1] * 13}, 13), "purchases")
        ).count()
        == 0
    )


def test_flags_abusive_buyers_but_not_high_traffic_gateway(spark, tmp_path):
    # Synthetic traffic: normal buyers, a gateway with a third of the rows, and four abuse patterns.
    rng = random.Random(10)

    def generate_purchases(ip, count, **overrides):
        for _ in range(count):
            defaults = {
                "good": f"good {rng.randrange(300)}",
                "amount": rng.choices([30, -30], [99, 1])[0],
            }
            yield make_purchase(
                **{
                    "ip": ip,
                    "event_ts": NEW_YEAR_TS + rng.randrange(3 * SECONDS_PER_DAY),
                    **defaults,
                    **overrides,
                }
            )

    normal_rows = [
        row
        for n in range(2000)
        for row in generate_purchases(
            f"10.1.{n // 200}.{n % 200 + 1}", rng.randint(1, 8)
        )
    ]
    normal_rows += [
        *generate_purchases("10.3.0.1", 4500),
        *generate_purchases("10.9.0.2", 3),
    ]
    normal_rows += [
        make_purchase(None, None, None, None, ip) for ip in (None, "", "unknown")
    ]
    abusive_rows = [
        *generate_purchases("10.2.0.1", 15, event_ts=NEW_YEAR_TS),
        *generate_purchases("10.2.0.2", 25, good="pushed"),
        *generate_purchases("10.2.0.3", 6, amount=9000),
        *generate_purchases("10.9.0.1", 4, amount=-30),
    ]
    purchases = create_df(spark, normal_rows + abusive_rows, "purchases")
    lines = ("10.0.0.0/8,,1,,0,0", "10.9.0.0/16,,1,,1,0")
    geo_blocks = create_geo_blocks_df(spark, *lines)

    scores = suspicion.score_buyers(purchases, geo_blocks).collect()
    assert len(scores) == 2007
    flagged = {row.ip: row.main_reason for row in scores if row.is_suspicious}
    assert flagged == {
        "10.2.0.1": "burst",
        "10.2.0.2": "same_good",
        "10.2.0.3": "overpaid",
        "10.9.0.1": "refund",
    }
    assert suspicion.exclude_suspicious_buyers(purchases, geo_blocks).count() == len(
        normal_rows
    )
    data_dir = write_tables(
        tmp_path,
        purchases=normal_rows + abusive_rows,
        geo_lines=list(enumerate([GEO_HEADER, *lines])),
    )
    assert_same_rows(
        models.trusted_category_counts(spark, data_dir),
        [("Kitchen", len(normal_rows) - 3, 1), (None, 3, 2)],
    )


def test_uses_latest_conclusive_verdict_per_buyer(spark):
    reviews = [
        (1, "a", "fraud"),
        (2, "a", "ordinary"),
        (3, "b", "SCRIPT"),
        (4, "b", "unclear"),
        (5, None, "fraud"),
    ]
    latest_df = risk.get_latest_verdicts(create_df(spark, reviews, "buyer_labels"))
    assert_same_rows(latest_df.drop("split_name"), [("a", False), ("b", True)])


def test_risk_auc_on_held_out_buyers(spark, larger_sample_dir):
    predictions = models.learn_abuse_risk(spark, larger_sample_dir)
    test_rows = predictions.filter("split_name = 'test'").collect()
    positive_scores, negative_scores = (
        np.array([row.risk for row in test_rows if row.is_abusive == label])
        for label in (True, False)
    )
    assert risk.held_out_auc(predictions) == pytest.approx(
        (positive_scores[:, None] > negative_scores).mean(), abs=0.01
    )
    assert risk.held_out_auc(predictions) > 0.8
