"""URL filtering with allow and block rules, falling back to a host and path classifier when no rule matches."""

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartatlas.llm.arrays import segment_ids

GRAM_SIZES = (3, 4, 5)
FEATURES = 1 << 16

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_MOMENTUM = 0.9


@dataclass(frozen=True)
class Rule:
    """An "allow" or "block" `verdict` for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return a boolean column that is true where the rule matches."""
        return F.concat(F.lit("."), host).endswith(f".{self.host}") & path.startswith(
            self.path
        )


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased `host` after the first ``://`` and the `path` up to any query or fragment.

    Both are empty if the URL is null or has no ``://``.
    """
    host, path = (
        F.regexp_extract(
            F.coalesce(url.cast("string"), F.lit("")), _HOST_AND_PATH_PATTERN, group
        )
        for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias(
        "host"
    ), path.alias("path")


def _hashed_ngram_features() -> Column:
    """Return the distinct hashed character n-grams of `host` and `path`, namespaced by column."""

    def hash_ngrams(col_name: str) -> Column:
        padded = F.concat(F.lit("^"), F.lower(col_name), F.lit("$"))
        ngrams = F.concat(
            *(
                F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{size}}}))"))
                for size in GRAM_SIZES
            )
        )
        return F.transform(
            ngrams,
            lambda ngram: F.pmod(F.hash(F.lit(col_name), ngram), F.lit(FEATURES)),
        )

    return F.array_distinct(F.concat(hash_ngrams("host"), hash_ngrams("path"))).alias(
        "features"
    )


def _to_sparse_indices(features: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return segment_ids(
        features.value_lengths().to_numpy()
    ), features.flatten().to_numpy().astype(np.int64)


def _bounded_sample(labelled_df: DataFrame, sample_size: int) -> DataFrame:
    """Sample about `sample_size` distinct URLs per label by lowest hash, or all of them if there are fewer."""
    counts = dict(
        labelled_df.groupBy("blocked").agg(F.approx_count_distinct("url")).collect()
    )
    blocked_fraction, allowed_fraction = (
        sample_size / counts.get(label, 1) for label in (True, False)
    )
    scaled_hash = F.xxhash64("url") / 2.0**64 + 0.5
    return labelled_df.filter(
        scaled_hash
        <= F.when(F.col("blocked"), blocked_fraction).otherwise(allowed_fraction)
    ).distinct()


@dataclass(frozen=True)
class UrlClassifier:
    """Logistic regression on hashed character n-grams."""

    weights: np.ndarray
    bias: float

    @classmethod
    def train(
        cls,
        labelled_df: DataFrame,
        max_examples: int = 5000,
        l2_penalty: float = 1e-3,
        steps: int = 200,
    ) -> Self:
        """Fit on `url` and boolean `blocked`, dropping nulls and duplicates. Empty input gives an allow-all model.

        Up to about `max_examples` URLs per label are collected to the driver, and class weights are balanced.
        The L2-regularized loss is minimized with `steps` iterations of gradient descent with momentum.
        """
        sample_df = _bounded_sample(
            labelled_df.select("url", "blocked").dropna(), max_examples
        )
        features_df = sample_df.select("*", *parse_host_and_path(F.col("url"))).select(
            "url", _hashed_ngram_features(), F.expr("int(blocked)")
        )
        examples = features_df.toArrow().sort_by(
            [("url", "ascending"), ("blocked", "ascending")]
        )
        (rows, features), labels = (
            _to_sparse_indices(examples["features"].combine_chunks()),
            examples["blocked"].to_numpy(),
        )
        sample_weights = 0.5 / np.bincount(labels)[labels]
        # The loss curvature is at most a quarter of the mean feature count, so this learning rate is stable.
        learning_rate = 4 / (1 + sample_weights[rows].sum())
        parameters = np.zeros(FEATURES + 1)
        velocity = np.zeros(FEATURES + 1)
        for _ in range(steps):
            model = cls(parameters[:-1], parameters[-1])
            errors = sample_weights * (
                model._chances(rows, features, len(labels)) - labels
            )
            gradient = np.append(
                np.bincount(features, errors[rows], FEATURES)
                + l2_penalty * model.weights,
                errors.sum(),
            )
            velocity = _MOMENTUM * velocity - learning_rate * gradient
            parameters = parameters + velocity
        return cls(parameters[:-1], parameters[-1])

    def _chances(
        self, rows: np.ndarray, features: np.ndarray, row_count: int
    ) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(
            0.5 * (self.bias + np.bincount(rows, self.weights[features], row_count))
        )

    def block_score(self) -> Column:
        """Return the predicted probability that a row should be blocked. Requires `host` and `path` columns."""

        @F.arrow_udf("double")
        def predict_proba(features: pa.Array) -> pa.Array:
            return pa.array(self._chances(*_to_sparse_indices(features), len(features)))

        return predict_proba(_hashed_ngram_features())


def filter_urls(
    pages: DataFrame,
    classifier: UrlClassifier,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify rows of `page_id` and `url`, returning `page_id`, `host`, `path`, `rule`, `verdict` and `block_score`.

    The longest matching rule applies, with block rules taking precedence on ties. If no rule matches, `rule` is null
    and the page is blocked if its score exceeds `threshold`. No shuffle is required.

    A null or malformed URL has an empty host and path, and long URLs are never truncated. Each row is classified
    independently, even if its id is null or duplicated. Other columns are ignored. Empty input returns an empty
    DataFrame.
    """
    scored_df = pages.select("page_id", *parse_host_and_path(F.col("url"))).withColumn(
        "block_score", classifier.block_score()
    )
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict != "block", str(rule))
    )

    def get_first_match(get_value: Callable[[Rule], str], default: Column) -> Column:
        cases = (
            F.when(rule.fits(scored_df.host, scored_df.path), get_value(rule))
            for rule in sorted_rules
        )
        return F.coalesce(*cases, default)

    model_verdict = F.when(F.col("block_score") > threshold, "block").otherwise("allow")
    rule_name = get_first_match(str, F.lit(None).cast("string")).alias("rule")
    verdict = get_first_match(lambda rule: rule.verdict, model_verdict).alias("verdict")
    return scored_df.select(
        "page_id", "host", "path", rule_name, verdict, "block_score"
    )
