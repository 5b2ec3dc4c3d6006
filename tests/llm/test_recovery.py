"""Tests for recovering from shuffle file loss and resuming interrupted runs."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pytest

import corpus_pipeline
from cartatlas.llm import queries
from tests.support import assert_same_rows


@contextmanager
def losing_shuffle_files(spark, losses: int = 4) -> Iterator[list[int]]:
    """Simulate executor loss by unregistering all shuffle output while jobs run. Yield the affected job IDs."""
    status_tracker = spark.sparkContext.statusTracker()
    affected_job_ids = []
    stop_event = threading.Event()
    spark_env = spark.sparkContext._jsc.sc().env()

    def inject_faults() -> None:
        while len(affected_job_ids) < losses and not stop_event.wait(0.3):
            # Inject at most one fault per job so that no stage exhausts its retries.
            if (active_job_ids := status_tracker.getActiveJobsIds()) and min(
                active_job_ids
            ) > max(affected_job_ids, default=-2) + 1:
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                affected_job_ids.append(max(active_job_ids))

    injector_thread = threading.Thread(target=inject_faults)
    injector_thread.start()
    try:
        yield affected_job_ids
    finally:
        stop_event.set()
        injector_thread.join()


@pytest.mark.parametrize(
    "query",
    [
        queries.substring_dedup,
        queries.suffix_array_dedup,
        queries.minhash_dedup,
        queries.sequence_packing,
    ],
    ids=lambda query: query.__name__,
)
def test_shuffle_file_loss_does_not_change_results(spark, sample_dir, query):
    with losing_shuffle_files(spark) as affected_job_ids:
        recovered_rows = query(spark, sample_dir).collect()
    assert affected_job_ids
    assert_same_rows(recovered_rows, query(spark, sample_dir))


def test_resumed_pipeline_reruns_only_incomplete_stage(
    spark, sample_dir, tmp_path, monkeypatch
):
    calls, work_dir = [], str(tmp_path / "work")

    def first_stage(_spark, documents_df, _data_dir):
        calls.append("first")
        return documents_df.filter("doc_id BETWEEN 1 AND 3")

    def second_stage(_spark, documents_df, _data_dir):
        calls.append("second")
        return documents_df.selectExpr(
            "doc_id"
            if calls.count("second") > 1
            else "bigint(raise_error('stopped')) AS doc_id"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_in(spark, sample_dir, work_dir)
    assert_same_rows(
        corpus_pipeline.run_in(spark, sample_dir, work_dir), [(1,), (2,), (3,)]
    )
    assert calls == ["first", "second", "second"]


def test_rejects_work_dir_reuse_with_different_input(
    spark, sample_dir, larger_sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [
            (
                "ids",
                lambda _spark, documents_df, _data_dir: documents_df.select("doc_id"),
            )
        ],
    )
    corpus_pipeline.run_in(spark, sample_dir, str(tmp_path))
    with pytest.raises(ValueError, match="other data"):
        corpus_pipeline.run_in(spark, larger_sample_dir, str(tmp_path))
