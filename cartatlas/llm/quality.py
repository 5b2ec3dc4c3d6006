"""Perplexity-based quality filtering, using a language model trained on trusted text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartatlas.llm.kneser_ney import KneserNeyModel
from cartatlas.operators.joins import Lookup
from cartatlas.workspace import materialize

# Exact quantiles use log perplexities rounded to this many decimals, which leaves only a few thousand distinct values.
_LOG_DIGITS = 3


def evaluate_quality(
    documents: DataFrame,
    model: KneserNeyModel,
    quantile: float = 0.5,
    margin: float = 1.5,
) -> DataFrame:
    """Flag documents as kept if their perplexity is at most `margin` times the `quantile` for their `lang`.

    A margin of 1 keeps a fixed fraction of each language. The default, 1.5 times the median, rejects only outliers, so
    a clean corpus loses very few documents. The result has one row per `doc_id`, with `lang`, `perplexity` (per
    symbol), `threshold` and `kept`. Within a language, documents with equal perplexity are all kept or all rejected.

    A null or empty text has a null perplexity and is not kept. Texts are never truncated. A null language forms its own
    group. Rows with the same id are scored together, under their minimum `lang`. Other columns and rows with a null id
    are ignored, and an empty input produces an empty result.
    """
    languages = documents.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "string(lang) AS lang"
    )
    likelihoods = model.log_likelihoods(documents).filter("n_symbols > 1")
    scored = materialize(
        languages.unionByName(likelihoods, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.min("lang").alias("lang"),
            (-F.sum("log_likelihood") / F.sum("n_symbols")).alias("entropy"),
        )
        .withColumn("language", F.struct("lang"))
    )
    quantile_perplexity = F.exp(F.percentile(F.round("entropy", _LOG_DIGITS), quantile))
    thresholds = Lookup(
        scored.groupBy("language").agg(
            (margin * quantile_perplexity).alias("threshold")
        )
    )
    return thresholds.join_to(scored, ["language"]).select(
        "doc_id",
        "lang",
        F.exp("entropy").alias("perplexity"),
        "threshold",
        F.coalesce(F.exp("entropy") <= F.col("threshold"), F.lit(False)).alias("kept"),
    )
