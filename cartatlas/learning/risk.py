"""Predict each buyer's abuse risk with a supervised model trained on staff verdicts.

The unsupervised `suspicion` model detects scripted traffic but misses most fraud, which resembles ordinary shopping.
This model uses the labels to learn which categories abusers favour and how to weight each anomaly signal.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartatlas.functions import text
from cartatlas.learning.suspicion import BuyerProductStats, compute_buyer_lifts
from cartatlas.operators.joins import Lookup
from cartatlas.workspace import materialize, materialize_with_metrics

ABUSIVE_KINDS = ("fraud", "script")
HONEST_KINDS = ("ordinary", "gateway")

_TEST_SPLIT_MODULUS = 4
# Pseudo-count added to a category's observed and expected abusers, so a few reviews cannot produce an extreme lift.
_PRIOR_ABUSERS = 10
_REG_PARAM = 0.01


def get_latest_verdicts(labels: DataFrame) -> DataFrame:
    """Return each reviewed `ip` with its latest conclusive verdict (`is_abusive`) and `split_name` ("train" or "test")."""
    valid_labels = labels.filter(
        text.is_non_empty("ip") & F.lower("kind").isin(*ABUSIVE_KINDS, *HONEST_KINDS)
    )
    latest = valid_labels.groupBy("ip").agg(
        F.max_by(F.lower("kind").isin(*ABUSIVE_KINDS), "label_id").alias("is_abusive")
    )
    return latest.withColumn(
        "split_name",
        F.when(F.xxhash64("ip") % _TEST_SPLIT_MODULUS == 0, "test").otherwise("train"),
    )


def _build_buyer_features(
    stats: BuyerProductStats, train_verdicts: DataFrame
) -> DataFrame:
    """Compute each buyer's mean and maximum log price, markup over the product's average, and category risk."""
    buyer_products = stats.rows.select("ip", "good", F.inline("categories"))
    avg_prices = Lookup(
        buyer_products.groupBy("good").agg(F.avg("log_price").alias("usual"))
    )
    labeled_categories, metrics = materialize_with_metrics(
        buyer_products.select("ip", "category").distinct().join(train_verdicts, "ip"),
        share=F.expr("avg(int(is_abusive))"),
    )
    lift = (F.count_if("is_abusive") + _PRIOR_ABUSERS) / (
        F.count("*") * (metrics["share"] or 0) + _PRIOR_ABUSERS
    )
    category_risks = Lookup(
        labeled_categories.groupBy("category").agg(F.log(lift).alias("category_risk"))
    )
    feature_exprs = {
        "price": "log_price",
        "markup": "log_price - usual",
        "category_risk": "category_risk",
    }
    aggregates = (
        F.expr(f"{agg_func}({expr}) AS {agg_func}_{name}")
        for name, expr in feature_exprs.items()
        for agg_func in ("avg", "max")
    )
    enriched = category_risks.join_to(
        avg_prices.join_to_pinned(buyer_products, ["good"], "left"),
        ["category"],
        "left",
    )
    return enriched.groupBy("ip").agg(*aggregates).fillna(0.0)


def _fit_risk_model(train_buyers: DataFrame) -> Column:
    """Fit a logistic regression and return the abuse probability as an expression over `features`.

    Return a constant if the training set is empty or has only one class.
    """
    examples = train_buyers.select(
        array_to_vector(F.col("features")).alias("features"),
        F.expr("int(is_abusive) AS label"),
    )
    positive_rate = examples.agg(F.avg("label")).first()[0] or 0.0
    if positive_rate in (0, 1):
        return F.lit(positive_rate)
    model = LogisticRegression(regParam=_REG_PARAM, maxIter=20).fit(examples)
    margin = sum(
        F.col("features")[i] * weight
        for i, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return 1 / (1 + F.exp(-margin - model.intercept))


def predict_abuse_risk(
    purchases: DataFrame, blocks: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return each buyer's `risk` (0 to 1) and latest verdict; `split_name` is "unreviewed" if there is no verdict."""
    verdicts = materialize(get_latest_verdicts(labels))
    stats = BuyerProductStats(purchases)
    lifts = compute_buyer_lifts(purchases, blocks, stats)
    buyer_features = _build_buyer_features(
        stats, verdicts.filter("split_name = 'train'")
    )
    log_features = (
        F.log(name) for name in lifts.columns if name.endswith(("_lift", "_count"))
    )
    feature_vectors = lifts.join(buyer_features, "ip").select(
        "ip",
        F.array(*log_features, *buyer_features.drop("ip").columns).alias("features"),
    )
    buyers = materialize(
        feature_vectors.join(verdicts, "ip", "left").fillna(
            {"split_name": "unreviewed"}
        )
    )
    risk = _fit_risk_model(buyers.filter("split_name = 'train'"))
    return buyers.select("ip", "split_name", "is_abusive", risk.alias("risk"))


def held_out_auc(predictions: DataFrame) -> float | None:
    """Return the ROC AUC on the test split, or None unless the split contains both classes."""
    test_predictions = predictions.filter("split_name = 'test'").selectExpr(
        "risk", "double(is_abusive) AS label"
    )
    has_both_classes = test_predictions.select("label").distinct().count() == 2
    return (
        BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(
            test_predictions
        )
        if has_both_classes
        else None
    )
