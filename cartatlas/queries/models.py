"""Machine learning on the purchase history: predictions, segments, recommendations and scores."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cartatlas.learning import categories, forecast, offers, risk, segments, suspicion
from cartatlas.operators.tallies import count_sales
from cartatlas.plans import sales
from cartatlas.queries import inputs
from cartatlas.sources.tables import read_table
from cartatlas.workspace import materialize

logger = logging.getLogger(__name__)

OFFER_CUTOFF_TS = int(datetime(2024, 6, 1, tzinfo=UTC).timestamp())


def learn_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its name, and log the accuracy on held-out products."""
    predictions = materialize(
        categories.predict_categories(inputs.purchases(spark, data_dir))
    )
    logger.info(
        "Accuracy on the test goods: %s", categories.held_out_accuracy(predictions)
    )
    return predictions


def learn_buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into six segments by purchase frequency, variety and spend."""
    return segments.segment_buyers(inputs.purchases(spark, data_dir))


def learn_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products per buyer from the history before June 2024; log how many were bought later."""
    training, holdout = offers.split_by_time(
        inputs.purchases(spark, data_dir), OFFER_CUTOFF_TS
    )
    model = offers.OfferModel(training)
    recommendations = materialize(model.offers())
    hits = offers.count_hits(recommendations, model.popular_offers(), holdout)
    logger.info(
        "Offers bought later: %d, against %d for the most popular goods",
        hits.model,
        hits.baseline,
    )
    return recommendations


def learn_category_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's daily purchases for two weeks from its trend and weekly seasonality."""
    return forecast.forecast_category_sales(inputs.purchases(spark, data_dir))


def learn_suspicious_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each buyer from their purchase timing, amounts, products and networks."""
    return suspicion.score_buyers(
        inputs.purchases(spark, data_dir), inputs.read_geo_blocks(spark, data_dir)
    )


def learn_abuse_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each buyer's risk of fraud or bot activity from staff-assigned labels, and log the held-out ROC AUC."""
    labels = read_table(spark, data_dir, "buyer_labels")
    risk_scores = risk.predict_abuse_risk(
        inputs.purchases(spark, data_dir),
        inputs.read_geo_blocks(spark, data_dir),
        labels,
    )
    logger.info(
        "Area under the ROC curve on the test buyers: %s",
        risk.held_out_auc(risk_scores),
    )
    return risk_scores


def trusted_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all categories, excluding purchases from suspicious buyers."""
    trusted_purchases = suspicion.exclude_suspicious_buyers(
        inputs.purchases(spark, data_dir), inputs.read_geo_blocks(spark, data_dir)
    )
    return sales.rank_categories(count_sales(trusted_purchases, "category"))
