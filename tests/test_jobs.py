"""Tests for failure recovery and idempotency of the batch jobs."""

from datetime import date

import pytest

from cartatlas.jobs.compaction import compact, get_file_counts
from cartatlas.jobs.geography_loads import (
    RangeHistory,
    load_blocks_table,
    read_country_index,
    store_country_index,
)
from cartatlas.jobs.purchase_loads import (
    DailySummary,
    ValidatedLoad,
    merge_delivery,
    open_history,
)
from cartatlas.jobs.report_changes import open_editable_copy, upsert_products
from cartatlas.sinks.row_changes import DELETE, INSERT, ChangeCounts, apply_requests
from cartatlas.sinks.versioned import VersionedTable
from cartatlas.sources.purchases import parse_purchase_lines
from cartatlas.sources.tables import SCHEMAS, table_path
from tests.support import (
    NEW_YEAR_TS,
    assert_same_rows,
    create_geo_blocks_df,
    create_df,
    geo_lines,
    make_purchase,
    stopping,
    write_tables,
)

SECONDS_PER_DAY = 86_400


def create_purchase_lines_df(spark, *file_line_pairs):
    return create_df(
        spark, [(i, *pair) for i, pair in enumerate(file_line_pairs)], "purchase_lines"
    )


def test_load_recovers_from_failure_and_skips_already_loaded_files(spark, tmp_path):
    valid_line = f"pot,1,{NEW_YEAR_TS},Toys,x"
    first_batch = [("a.csv", valid_line), ("a.csv", valid_line), ("a.csv", "")]
    with stopping(before_commit=2):
        ValidatedLoad(spark, tmp_path).load(
            create_purchase_lines_df(spark, *first_batch)
        )
    ValidatedLoad(spark, tmp_path).load(create_purchase_lines_df(spark, *first_batch))
    loader = ValidatedLoad(spark, tmp_path)
    loader.load(create_purchase_lines_df(spark, *first_batch, ("b.csv", valid_line)))

    assert_same_rows(
        loader.account(),
        [
            ("a.csv", "loaded", 2, 0),
            ("a.csv", "blank", 1, 2),
            ("b.csv", "loaded", 1, 3),
        ],
    )
    assert loader.loaded.parts_of([date(2024, 1, 1)]) == loader.loaded.parts


def test_loads_new_content_with_reused_file_name(spark, tmp_path):
    for good in ("pot", "pan", "pot"):
        ValidatedLoad(spark, tmp_path).load(
            create_purchase_lines_df(spark, ("a.csv", f"{good},1,{NEW_YEAR_TS},Toys,x"))
        )
    assert_same_rows(
        ValidatedLoad(spark, tmp_path).loaded.read().select("good"),
        [("pot",), ("pan",)],
    )


def test_compaction_rewrites_only_fragmented_partitions_and_recovers_from_failure(
    spark, tmp_path
):
    schema = "day int, good string"
    batches = [
        [(1, "a"), (2, "b"), (None, None)],
        [(2, "b"), (None, "c"), *[(3, "d")] * 40],
        [(3, "d")],
        [(3, "e")],
    ]
    table = VersionedTable(spark, tmp_path, schema, split_by="day")
    for rows in batches:
        table.append(create_df(spark, rows, schema).coalesce(1))
    unchanged_parts = table.parts_of([1])
    with stopping(before_commit=1):
        compact(table, rows_per_file=30)

    table = VersionedTable(spark, tmp_path)
    assert_same_rows(
        compact(table, rows_per_file=30),
        [(1, 1, 1), (2, 2, 2), (None, 2, 2), (3, 42, 3)],
    )
    assert_same_rows(
        get_file_counts(table), [(1, 1, 1), (2, 2, 1), (None, 2, 1), (3, 42, 2)]
    )
    assert table.parts_of([1]) == unchanged_parts
    table.append(create_df(spark, batches[0], schema))
    assert_same_rows(table.read(), sum(batches, batches[0]))


def test_merge_delivery_inserts_new_events_exactly_once(spark, tmp_path):
    source_path = table_path(
        write_tables(
            tmp_path,
            purchases=[make_purchase(), make_purchase(), make_purchase(category="")],
        ),
        "purchases",
    )
    lines = [
        f"kettle,1.0E0,{NEW_YEAR_TS},{category},10.0.0.1"
        for category in ("Kitchen", "", "")
    ]
    delivery_df = parse_purchase_lines(
        create_purchase_lines_df(spark, *(("a.csv", line) for line in lines))
    )
    open_history(spark, tmp_path / "history").start_from(source_path)

    with stopping(before_commit=1):
        merge_delivery(open_history(spark, tmp_path / "history"), delivery_df)
    history = open_history(spark, tmp_path / "history")
    assert_same_rows(
        merge_delivery(history, delivery_df),
        [(1, "kettle", 1.0, NEW_YEAR_TS, None, "10.0.0.1")],
    )
    assert merge_delivery(history, delivery_df).count() == 0
    assert history.read().filter("received_at IS NOT NULL").count() == 4
    assert spark.read.parquet(source_path).count() == 3


def test_daily_summary_rewrites_only_affected_partitions_and_is_idempotent(
    spark, tmp_path
):
    history_rows, late_rows = (
        [make_purchase(event_ts=NEW_YEAR_TS + day * SECONDS_PER_DAY) for day in days]
        for days in ((0, 1), (1, 2))
    )
    DailySummary(spark, tmp_path).add(
        create_df(spark, history_rows, "purchases"), "history"
    )
    unchanged_parts = DailySummary(spark, tmp_path).table.parts_of([date(2024, 1, 1)])

    with stopping(before_commit=1):
        DailySummary(spark, tmp_path).add(
            create_df(spark, late_rows, "purchases"), "late"
        )
    for _ in range(2):
        DailySummary(spark, tmp_path).add(
            create_df(spark, late_rows, "purchases"), "late"
        )

    table = DailySummary(spark, tmp_path).table
    summary_df = table.read().selectExpr("day(sale_date)", "sales_count", "delivery_id")
    assert_same_rows(summary_df, [(1, 1, "history"), (2, 2, "late"), (3, 1, "late")])
    assert len(unchanged_parts) == 1
    assert table.parts_of([date(2024, 1, 1)]) == unchanged_parts


def test_reloading_geo_blocks_overwrites_table(spark, tmp_path):
    load_blocks_table(geo_lines(spark, "10.0.0.0/8,,1"), tmp_path)
    load_blocks_table(geo_lines(spark, "0.0.0.9/30,,2"), tmp_path)
    assert_same_rows(
        spark.sql("SELECT * FROM geo_blocks"), [(1, "0.0.0.9/30", 2, 30, 8, 11)]
    )


def test_range_history_over_three_releases(spark, tmp_path):
    april, may = date(2024, 4, 1), date(2024, 5, 1)
    RangeHistory(spark, tmp_path).start_with(
        create_geo_blocks_df(spark, "0.0.0.0/30,,1", "0.0.0.4/30,,1")
    )
    for _ in range(2):
        RangeHistory(spark, tmp_path).merge(
            create_geo_blocks_df(spark, "0.0.0.1/30,,2"), april
        )
    history = RangeHistory(spark, tmp_path)
    history.merge(create_geo_blocks_df(spark, "0.0.0.0/30,,2", "0.0.0.4/30,,3"), may)

    assert history.table.version == 3
    assert_same_rows(
        history.table.read().drop("prefix_len"),
        [
            (0, 1, None, april, "moved_from"),
            (0, 2, april, None, "same"),
            (4, 1, None, april, "removed"),
            (4, 3, may, None, "added"),
        ],
    )
    with pytest.raises(ValueError, match="later release"):
        history.merge(create_geo_blocks_df(spark), date(2024, 4, 15))


def test_apply_requests_is_idempotent_and_does_not_reuse_ids(spark, tmp_path):
    table_name = "stored_country_totals"
    schema = "request_id bigint, request_kind string, id bigint, country_id string, total double"
    initial_rows = [(1, "5", 1.0), (2, "6", 2.0), (9, "7", 3.0)]
    source_path = table_path(
        write_tables(tmp_path, stored_country_totals=initial_rows), table_name
    )
    requests = [
        (1, "update", 1, "early", 8.0),
        (2, "update", 1, None, None),
        (3, "delete", 9, None, None),
        (4, "update", 9, "gone", 8.0),
        (5, "insert", 0, "new", 4.0),
        (6, "delete", 10, None, None),
    ]
    requests = create_df(spark, requests, schema)

    def open_table():
        return open_editable_copy(
            spark, tmp_path / "copy", source_path, SCHEMAS[table_name]
        )

    with stopping(before_commit=2):
        apply_requests(open_table(), requests, "monday")
    assert_same_rows(
        open_table().read().select("id", "country_id", "total"), initial_rows
    )
    for _ in range(2):
        assert apply_requests(open_table(), requests, "monday") == ChangeCounts(
            inserted=1, updated=1, deleted=1
        )
    assert_same_rows(
        open_table().read().select("id", "country_id", "total"),
        [(1, None, None), initial_rows[1], (10, "new", 4.0)],
    )

    assert apply_requests(open_table(), requests, "tuesday", [DELETE]) == ChangeCounts(
        deleted=1
    )
    assert apply_requests(
        open_table(), requests, "wednesday", [INSERT]
    ) == ChangeCounts(inserted=1)
    assert_same_rows(open_table().read().select("id"), [(1,), (2,), (11,)])
    assert_same_rows(spark.read.parquet(source_path), initial_rows)


def test_upsert_products_is_idempotent(spark, tmp_path):
    table_name = "stored_product_sales"
    initial_rows = [
        (1, "Toys", "ball", 5),
        (4, "Toys", "ball", None),
        (2, None, None, 7),
    ]
    source_path = table_path(
        write_tables(tmp_path, stored_product_sales=initial_rows), table_name
    )
    table = open_editable_copy(
        spark, tmp_path / "copy", source_path, SCHEMAS[table_name]
    )
    ranking_df = create_df(
        spark,
        [(None, None, 8), ("Toys", "kite", 3)],
        "category string, good string, sales_count bigint",
    )
    for _ in range(2):
        upsert_products(table, ranking_df)
        merged_df = table.read().select("id", "category", "title", "sales_count")
        assert_same_rows(
            merged_df,
            [(4, "Toys", "ball", None), (2, None, None, 8), (6, "Toys", "kite", 3)],
        )


def test_stored_country_index_is_replaced_atomically(spark, tmp_path):
    index_dir = str(tmp_path / "index")
    ips_df = create_df(
        spark, zip(["10.0.1.9", "10.0.1.255", "11.0.0.1", None]), "ip string"
    )

    def get_countries_by_ip():
        return {
            row.ip: row.country_id
            for row in read_country_index(spark, index_dir).located(ips_df).collect()
        }

    store_country_index(
        create_geo_blocks_df(spark, "10.0.0.0/8,,1", "10.0.1.0/24,,2"), index_dir
    )
    with stopping(before_commit=1):
        store_country_index(create_geo_blocks_df(spark, "11.0.0.0/30,,3"), index_dir)
    assert get_countries_by_ip() == {"10.0.1.9": 2, "10.0.1.255": 1}
    store_country_index(create_geo_blocks_df(spark, "11.0.0.0/30,,3"), index_dir)
    assert get_countries_by_ip() == {"11.0.0.1": 3}
