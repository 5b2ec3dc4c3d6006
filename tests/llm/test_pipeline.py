"""End-to-end pipeline tests on a corpus with injected bad records. The texts and the credential are synthetic."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from cartatlas.llm.tokens import default_tokenizer_file
from tests.llm.corpora import create_documents_df, random_words, text
from tests.support import create_df


def write_folder(spark, data_dir, rows):
    create_documents_df(spark, rows, ", lang string, n_chars bigint").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [(doc_id, 1, None) for doc_id in range(12)]
    create_df(spark, labels, "doc_id bigint, quality int, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark_items = [(0, text(70, 30)), (1, None)]
    create_df(spark, benchmark_items, "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_pipeline_removes_bad_data_and_packs_remaining_documents(spark, tmp_path):
    clean_texts = {doc_id: text(doc_id, 200) for doc_id in range(25)} | {
        25: text(25, 5000)
    }
    bad_rows = [
        (30, " | ".join(random_words(30, 100))),
        (31, None),
        (32, clean_texts[3]),
        (33, f"{clean_texts[20]} kalo"),
        (34, f"{text(34, 100)} {text(70, 30)} {text(35, 100)}"),
        (36, f"{text(36, 200)} password=kalomi77"),
        (None, text(37, 200)),
        (21, clean_texts[21]),
    ]
    data_dir = write_folder(
        spark,
        tmp_path,
        [(*row, "aa", None) for row in [*clean_texts.items(), *bad_rows]],
    )
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    tokens_by_doc = {}
    for chunk in corpus_pipeline.run(spark, data_dir).orderBy("start").collect():
        tokens_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    } == clean_texts | {36: f"{text(36, 200)} [REDACTED]"}


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_folder(spark, tmp_path, [])).collect() == []
