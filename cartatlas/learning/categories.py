"""Predict a product's category from the words in its name.

For each word, a category's smoothed probability is estimated from the training products containing that word. The
prediction is the category that maximizes the product of these probabilities. The model is a DataFrame of
(word, category) pairs, so it scales to any size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartatlas.functions import text
from cartatlas.operators.joins import Lookup
from cartatlas.operators.ranking import ranking_order, top_name_by_metric
from cartatlas.operators.tallies import count_sales
from cartatlas.workspace import materialize

_SMOOTHING = 0.1
_TEST_SPLIT_MODULUS = 5


def label_products(purchases: DataFrame) -> DataFrame:
    """Label each product with its most frequent `known_category` and a `split_name`: "train", "test" or "unknown"."""
    is_test = F.length("good") % _TEST_SPLIT_MODULUS == 0
    split_name = (
        F.when(F.isnull("known_category"), "unknown")
        .when(is_test, "test")
        .otherwise("train")
    )
    category = F.nullif("category", F.lit("")).alias("category")
    return (
        count_sales(purchases.filter(text.is_non_empty("good")), "good", category)
        .groupBy("good")
        .agg(top_name_by_metric("category", "sales_count").alias("known_category"))
        .withColumn("split_name", split_name)
    )


def _explode_words(products: DataFrame) -> DataFrame:
    words = F.array_distinct(F.regexp_extract_all(F.lower("good"), F.lit(r"\p{L}+"), 0))
    return products.withColumn("word", F.explode(words))


def compute_word_weights(train_df: DataFrame) -> DataFrame:
    """Compute the log `weight` of each (`word`, `category`) pair, relative to a category never seen with the word."""
    pair_counts = (
        _explode_words(train_df)
        .groupBy("word", F.col("known_category").alias("category"))
        .count()
    )
    word_totals = Lookup(pair_counts.groupBy("word").agg(F.sum("count").alias("total")))
    probability = F.col("count") / F.col("total")
    # Integer sums are order-independent, which keeps tie-breaking deterministic.
    weight = (F.log1p(probability / _SMOOTHING) * 1e9).cast("long").alias("weight")
    return word_totals.join_to(pair_counts, ["word"]).select("word", "category", weight)


def _score_candidate_categories(products: DataFrame, weights: Lookup) -> DataFrame:
    """Compute the `score` of each `category` that could rank first for a product, including ties.

    The top score is at least the maximum single weight among a name's n known words, so one of those words must
    contribute at least 1/n of that weight. This prunes nearly all of the many categories seen with a common word.
    """
    max_weights = Lookup(
        weights.rows.groupBy("word").agg(F.max("weight").alias("highest"))
    )
    product_words = (
        max_weights.join_to(_explode_words(products.select("good")), ["word"])
        .groupBy("good")
        .agg(F.collect_list("word").alias("words"), F.max("highest").alias("highest"))
    )
    candidates = (
        weights.join_to(product_words.withColumn("word", F.explode("words")), ["word"])
        .filter("weight * size(words) >= highest")
        .select("good", "words", "category")
        .distinct()
    )
    return (
        weights.join_to(
            candidates.select("good", "category", F.explode("words").alias("word")),
            ["word", "category"],
        )
        .groupBy("good", "category")
        .agg(F.sum("weight").alias("score"))
    )


def predict_categories(purchases: DataFrame) -> DataFrame:
    """Return the output of `label_products` with a `predicted_category`, fitting on the training split only.

    Names with no known words fall back to the most frequent category among the training products.
    """
    products = materialize(label_products(purchases))
    train_df = products.filter("split_name = 'train'")
    fallback = (
        train_df.groupBy("known_category")
        .count()
        .orderBy(ranking_order("count", "known_category"))
        .first()
    )
    scores = _score_candidate_categories(
        products, Lookup(compute_word_weights(train_df))
    )
    predictions = scores.groupBy("good").agg(
        top_name_by_metric("category", "score").alias("winner")
    )
    category = F.coalesce(
        "winner", F.lit(fallback.known_category if fallback else None)
    )
    return products.join(predictions, "good", "left").select(
        *products.columns, category.alias("predicted_category")
    )


def held_out_accuracy(predictions: DataFrame) -> float | None:
    """Return the prediction accuracy on the test split, or None if the split is empty."""
    is_correct = F.equal_null("predicted_category", "known_category").cast("int")
    return predictions.filter("split_name = 'test'").agg(F.avg(is_correct)).first()[0]
