"""Load the corpus tables from a data directory and derive operator inputs from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartatlas.llm.kneser_ney import KneserNeyModel
from cartatlas.llm.selection import filter_by_ids
from cartatlas.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `benchmark`, `pages` or `embeddings`."""
    return spark.read.parquet(table_path(data_dir, table_name))


def train_reference_model(spark: SparkSession, data_dir: str) -> KneserNeyModel:
    """Train a language model on all documents that are labelled high quality and not labelled toxic."""
    labels_df = read(spark, data_dir, "labels").filter(
        "quality = 1 AND toxic IS DISTINCT FROM 1"
    )
    return KneserNeyModel.train(
        filter_by_ids(read(spark, data_dir, "documents"), labels_df)
    )


def load_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the benchmark items and split each into a question and an answer.

    The table does not mark where an answer starts, so the last third of the words is treated as the answer.
    """
    words = F.regexp_extract_all("text", F.lit(r"\S+"), 0)
    question_length = F.size(words) - F.floor(F.size(words) / 3).cast("int")
    return read(spark, data_dir, "benchmark").select(
        "item_id",
        F.concat_ws(" ", F.slice(words, 1, question_length)).alias("question"),
        F.concat_ws(" ", F.slice(words, question_length + 1, F.size(words))).alias(
            "answer"
        ),
    )
