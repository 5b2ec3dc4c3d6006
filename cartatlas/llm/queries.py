"""Entry points that run the corpus operators with production settings on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartatlas.llm import inputs
from cartatlas.llm.decontamination import find_benchmark_items
from cartatlas.llm.licences import find_licences
from cartatlas.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from cartatlas.llm.neighbours import nearest_neighbours
from cartatlas.llm.packing import pack
from cartatlas.llm.quality import evaluate_quality
from cartatlas.llm.secret_scan import PATTERN_KINDS, find_secrets
from cartatlas.llm.substrings import remove_copied_passages
from cartatlas.llm.suffixes import remove_repeated_bytes
from cartatlas.llm.tokens import tokenize_and_chunk


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 50-word passages duplicated from earlier documents, and hash the remainder."""
    deduplicated = remove_copied_passages(
        inputs.read(spark, data_dir, "documents"), window=50
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in previously seen 100-byte substrings, and hash the remainder."""
    return remove_repeated_bytes(
        inputs.read(spark, data_dir, "documents"), length=100
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _filter_secrets_by_kind(*kinds: str) -> Column:
    return F.filter("secrets", lambda span: span["kind"].isin(*kinds))


def _listed(spans: Column) -> Column:
    return F.concat_ws(
        ",",
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        ),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a hash of each document's regex-matched secrets, plus the spans of all its secrets."""
    return find_secrets(inputs.read(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(_filter_secrets_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(_listed(_filter_secrets_by_kind(*PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        _listed(F.col("secrets")).alias("spans"),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and `kept` flag, using a model trained on documents labelled as good."""
    return evaluate_quality(
        inputs.read(spark, data_dir, "documents"),
        inputs.train_reference_model(spark, data_dir),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark test items and highest retrieval score."""
    matches = find_benchmark_items(
        inputs.read(spark, data_dir, "documents"),
        inputs.load_benchmark_items(spark, data_dir),
    )
    return matches.select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("long").alias("n_items"),
        F.concat_ws(",", F.col("matches.item_id").cast("array<string>")).alias(
            "item_ids"
        ),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence (null if none) and all licences detected in it."""
    best_match = F.get("licences", 0)
    return find_licences(inputs.read(spark, data_dir, "documents")).select(
        "doc_id",
        best_match["licence"].alias("licence"),
        best_match["dice"].alias("dice"),
        F.size("licences").cast("long").alias("n_licences"),
        F.concat_ws(",", "licences.licence").alias("licences"),
    )


def vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose `vec_id` is a multiple of 50."""
    embeddings = inputs.read(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings.filter("vec_id % 50 = 0"), embeddings, k=5)


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 1,024-token sequences and return each chunk's position and token id checksum."""
    chunks = tokenize_and_chunk(
        inputs.read(spark, data_dir, "documents"), max_length=1024
    )
    return pack(
        chunks.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        ),
        1024,
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and `kept` flag (3-word shingles, Jaccard threshold 0.85)."""
    return group_near_duplicates(
        inputs.read(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, similarity=0.85),
    )
