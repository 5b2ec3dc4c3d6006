"""Shared configuration for the corpus tests."""

import pytest


@pytest.fixture(autouse=True)
def three_shards(configure, monkeypatch) -> None:
    """Force even the smallest table to be split across multiple shards."""
    configure({"spark.sql.shuffle.partitions": "3"})
    monkeypatch.setattr("cartatlas.llm.shards._SMALLEST_USEFUL_BYTES", 16)
