"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. Its result is written as Parquet
to the shared directory and read back, so executor loss recomputes at most part of one stage, and a rerun with the
same work directory skips completed stages.

The first stage drops rows with a null `doc_id` or text, and the second deduplicates by ID. Texts are never
truncated, and an empty input produces no sequences. Extra columns, regardless of name, pass unchanged through
every stage except the last.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartatlas.llm import inputs
from cartatlas.llm.decontamination import find_benchmark_items
from cartatlas.llm.near_duplicates import group_near_duplicates
from cartatlas.llm.packing import assemble_sequences, pack
from cartatlas.llm.quality import evaluate_quality
from cartatlas.llm.secret_scan import mask_secrets
from cartatlas.llm.selection import deduplicate_by_id, exclude_by_ids
from cartatlas.llm.stages import StageStore
from cartatlas.llm.tokens import tokenize_and_chunk
from cartatlas.session import start_session
from cartatlas.workspace import new_scratch_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with unusually high perplexity for their language under a model trained on trusted documents."""
    return exclude_by_ids(
        docs,
        evaluate_quality(docs, inputs.train_reference_model(spark, sf_dir)).filter(
            "NOT kept"
        ),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each group of exact and near duplicates."""
    docs = deduplicate_by_id(docs)
    return exclude_by_ids(docs, group_near_duplicates(docs).filter("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark test item."""
    return exclude_by_ids(
        docs,
        find_benchmark_items(docs, inputs.load_benchmark_items(spark, sf_dir)).filter(
            "size(matches) > 0"
        ),
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in each document and recompute `n_chars` if present."""
    masked_df = mask_secrets(docs)
    return (
        masked_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else masked_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk the documents, then pack the chunks and their token IDs into 1,024-token sequences."""
    return pack(tokenize_and_chunk(docs).withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run_in(spark: SparkSession, sf_dir: str, work_folder: str) -> DataFrame:
    """Run the stages that have no output in the shared `work_folder` yet, and return the packed chunks."""
    docs = inputs.read(spark, sf_dir, "documents")
    store = StageStore(spark, work_folder, sf_dir)
    for name, stage in STAGES:
        docs = store.result(name, partial(stage, spark, docs, sf_dir))
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed chunks."""
    return run_in(spark, sf_dir, new_scratch_path(spark, "corpus"))


def main() -> None:
    """Run the pipeline from the command line and store its padded sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new Parquet folder for the sequences")
    parser.add_argument(
        "--work-folder",
        help="a shared folder for the stages; name it again to finish a stopped run",
    )
    args, spark = parser.parse_args(), start_session()
    packed_chunks = run_in(
        spark, args.data_dir, args.work_folder or new_scratch_path(spark, "corpus")
    )
    assemble_sequences(packed_chunks).write.parquet(args.output)


if __name__ == "__main__":
    main()
