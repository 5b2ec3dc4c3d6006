"""Test restart recovery, late data and state retention in the streaming jobs."""

from datetime import datetime, timedelta

import pytest

from cartatlas.operators.subnet_index import CountryIndex
from cartatlas.sources.tables import SCHEMAS
from cartatlas.streaming.rankings import CategoryCounts, CountrySpend, TopProducts
from tests.support import (
    NEW_YEAR_TS,
    create_geo_blocks_df,
    create_df,
    make_purchase,
    stopping,
)

SECONDS_PER_DAY = 86_400
START_TS = NEW_YEAR_TS


def create_purchase_at_offsets(event_offset, arrival_offset=None, **fields):
    """Create a purchase with event and arrival times given as offsets in seconds from START_TS."""
    received_at = datetime(2024, 1, 1) + timedelta(
        seconds=event_offset if arrival_offset is None else arrival_offset
    )
    return make_purchase(
        event_ts=START_TS + event_offset, received_at=received_at, **fields
    )


def stream_purchases(job, *rows):
    input_dir = f"{job.folder}/inbox"
    if rows:
        create_df(job.spark, rows, "purchases").coalesce(1).write.mode(
            "append"
        ).parquet(input_dir)
    job.drain(job.spark.readStream.schema(SCHEMAS["purchases"]).parquet(input_dir))


@pytest.fixture(scope="module")
def index(spark):
    return CountryIndex(create_geo_blocks_df(spark, "10.0.0.0/8,,7"))


@pytest.mark.parametrize("kind", [CategoryCounts, TopProducts, CountrySpend])
def test_processes_rows_exactly_once_when_interrupted_before_or_after_commit(
    spark, tmp_path, index, kind
):
    def create_job():
        return (
            kind(spark, tmp_path, index)
            if kind is CountrySpend
            else kind(spark, tmp_path)
        )

    stream_purchases(create_job(), create_purchase_at_offsets(0))
    with stopping(before_commit=1):
        stream_purchases(
            create_job(),
            create_purchase_at_offsets(1),
            create_purchase_at_offsets(3 * SECONDS_PER_DAY),
        )
    with stopping(after_commit=1):
        stream_purchases(create_job())
    stream_purchases(create_job(), create_purchase_at_offsets(3 * SECONDS_PER_DAY + 1))
    assert sum(row.sales_count for row in create_job().result().collect()) == 4


def test_product_entering_top_ten_in_later_batch_keeps_cumulative_count(
    spark, tmp_path
):
    job = TopProducts(spark, tmp_path)
    stream_purchases(
        job,
        *(
            create_purchase_at_offsets(0, good=product)
            for product in "aabbccddeeffgghhiijjzz"
        ),
    )
    stream_purchases(job, create_purchase_at_offsets(1, good="z"))
    ranking = job.result().orderBy("place").collect()
    assert "".join(row.good for row in ranking) == "zabcdefghi"
    assert ranking[0].sales_count == 3
