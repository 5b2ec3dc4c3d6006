"""Test the report application and its database and folder stores, using synthetic input files."""

import uuid
from contextlib import closing
from unittest.mock import MagicMock

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from cartatlas.cli import main
from cartatlas.jobs.report_changes import serve_requests
from cartatlas.jobs.reports import (
    ALL_REPORTS,
    CATEGORY_REPORT,
    COUNTRY_REPORT,
    PRODUCT_REPORT,
    ReportRun,
)
from cartatlas.sinks.jdbc import SETTINGS_PREFIX, Connection, DatabaseSettings
from cartatlas.sinks.report_database import DatabaseReportStore
from cartatlas.sinks.report_folder import FolderReportStore
from cartatlas.sinks.report_store import CATEGORY_TABLE, COUNTRY_TABLE
from cartatlas.sinks.row_changes import ChangeCounts
from cartatlas.workspace import TABLE_FOLDER_SETTING
from tests.support import GEO_HEADER, assert_same_rows, create_df

PURCHASES_CSV = """\
pot,1.50,1,Kitchen,10.0.0.1
pot,2.25,1,Kitchen,10.0.0.2
pan,3.75,1,Kitchen,10.0.1.1
,n/a,1,,10.0.2.1
ball,9,1,Toys,unknown
"""
GEOGRAPHY_CSV = f"{GEO_HEADER}\n10.0.0.0/24,,10\n10.0.1.0/24,,9\n10.0.0.0/16,,7\n"
EXPECTED_REPORT = """\
Most purchased categories
   1. Kitchen: 3
   2. Toys: 1
   3. (none): 1
Most purchased goods
  Kitchen
     1. pot: 2
     2. pan: 1
  Toys
     1. ball: 1
  (none)
     1. (none): 1
Countries that spent most
   1. 9: 3.75
   2. 10: 3.75
   3. 7: 0.00
"""


@pytest.fixture
def files(tmp_path):
    (tmp_path / "purchases.csv").write_text(PURCHASES_CSV)
    (tmp_path / "geography.csv").write_text(GEOGRAPHY_CSV)
    return str(tmp_path / "purchases.csv"), str(tmp_path / "geography.csv")


@pytest.fixture
def database(spark):
    return DatabaseSettings.in_process(spark, f"test_{uuid.uuid4().hex}")


@pytest.fixture(params=["database", "folder"])
def store(request, spark, database, tmp_path):
    return (
        DatabaseReportStore(spark, database)
        if request.param == "database"
        else FolderReportStore(spark, tmp_path)
    )


def create_ranked_categories_df(spark, num_rows):
    rows = [(f"name {rank}", 100 - rank, rank) for rank in range(num_rows, 0, -1)]
    return create_df(spark, rows, "category string, sales_count bigint, place bigint")


def test_append_assigns_ids_in_rank_order_and_preserves_previous_runs(spark, store):
    first_receipt = store.append(
        CATEGORY_TABLE, create_ranked_categories_df(spark, 40), "first", 1
    )
    empty_receipt = store.append(
        CATEGORY_TABLE, create_ranked_categories_df(spark, 0), "empty", 1
    )
    second_receipt = store.append(
        CATEGORY_TABLE, create_ranked_categories_df(spark, 3), "second", 2
    )
    counts = [
        row.sales_count for row in store.read(CATEGORY_TABLE).orderBy("id").collect()
    ]
    assert counts == [*range(99, 59, -1), 99, 98, 97]
    assert [
        store.read(CATEGORY_TABLE, receipt).count()
        for receipt in (first_receipt, empty_receipt, second_receipt)
    ] == [40, 0, 3]
    assert store.receipt(CATEGORY_TABLE, "second") == second_receipt
    assert store.receipt(COUNTRY_TABLE, "second") is None


def test_append_commits_no_rows_on_task_failure(spark, store):
    category = F.when(F.col("id") == 80, F.raise_error("lost")).otherwise("name")
    df = (
        spark.range(1, 81, numPartitions=4)
        .select(category, "id", "id")
        .toDF("category", "sales_count", "place")
    )
    with pytest.raises(Exception, match="lost"):
        store.append(CATEGORY_TABLE, df, "run", 1)
    assert store.read(CATEGORY_TABLE).count() == 0
    assert store.receipt(CATEGORY_TABLE, "run") is None


def test_retried_tasks_write_rows_exactly_once(spark, configure, store):
    def fail_on_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 3 and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("lost")
            yield batch

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "400"})
    df = spark.range(1, 4001, numPartitions=2).selectExpr(
        "'name' AS category", "id AS sales_count", "id AS place"
    )
    receipt = store.append(
        CATEGORY_TABLE, df.mapInArrow(fail_on_first_attempt, df.schema), "run", 1
    )
    stored_rows = store.read(CATEGORY_TABLE).orderBy("id").collect()
    assert [row.sales_count for row in stored_rows] == list(range(1, 4001))
    assert (receipt.first_id, receipt.last_id) == (
        stored_rows[0].id,
        stored_rows[-1].id,
    )


def test_rejects_duplicate_report_for_same_run(spark, store):
    store.append(CATEGORY_TABLE, create_ranked_categories_df(spark, 2), "run", 1)
    with pytest.raises(Exception, match="duplicate key|already stored"):
        store.append(CATEGORY_TABLE, create_ranked_categories_df(spark, 2), "run", 1)
    assert store.read(CATEGORY_TABLE).count() == 2


def test_deduplicates_rows_staged_by_retried_tasks(spark, database):
    store = DatabaseReportStore(spark, database)
    store.append(
        CATEGORY_TABLE,
        create_ranked_categories_df(spark, 5).union(
            create_ranked_categories_df(spark, 2)
        ),
        "run",
        1,
    )
    assert [
        row.sales_count for row in store.read(CATEGORY_TABLE).orderBy("id").collect()
    ] == [99, 98, 97, 96, 95]


def test_failed_run_keeps_committed_reports_and_resumes_on_restart(
    spark, database, files, capsys
):
    def run_and_count():
        ReportRun(
            DatabaseReportStore(spark, database), run_id="nightly"
        ).execute_on_files(spark, *files)
        return [store.read(report.table).count() for report in ALL_REPORTS]

    store = DatabaseReportStore(spark, database)
    store.read(PRODUCT_REPORT.table)
    with closing(Connection(spark, database)) as connection:
        connection.execute(
            'ALTER TABLE sales_by_product ADD CONSTRAINT obstacle CHECK ("sales_count" > 1)'
        )
        with pytest.raises(Exception, match="OBSTACLE"):
            run_and_count()
        assert [store.read(report.table).count() for report in ALL_REPORTS] == [3, 0, 0]
        connection.execute("ALTER TABLE sales_by_product DROP CONSTRAINT obstacle")

    assert run_and_count() == [3, 4, 3]
    capsys.readouterr()
    assert run_and_count() == [3, 4, 3]
    assert capsys.readouterr().out == EXPECTED_REPORT
    assert [
        store.receipt(report.table, "nightly").attempt for report in ALL_REPORTS
    ] == [1, 2, 2]


def test_new_run_appends_same_report_with_new_ids(spark, store, files):
    runs = [ReportRun(store, [CATEGORY_REPORT], top=2) for _ in range(2)]
    for run in runs:
        run.execute_on_files(spark, files[0])
    first_rows, second_rows = (
        run.stored_rows(CATEGORY_REPORT).orderBy("id").collect() for run in runs
    )
    assert (
        [row[1:] for row in first_rows]
        == [row[1:] for row in second_rows]
        == [("Kitchen", 3), ("Toys", 1)]
    )
    assert first_rows[-1].id < second_rows[0].id


def test_crud_batch_is_idempotent_and_later_runs_get_new_ids(spark, store):
    store.append(CATEGORY_TABLE, create_ranked_categories_df(spark, 3), "first", 1)
    cases = [
        (("find", 1, None, None), (1, "name 1", 99)),
        (("update", 1, None, 5), (1, None, None)),
        (("find", 1, "ignored", 0), (1, None, 5)),
        (("delete", 3, None, None), (1, None, None)),
        (("delete", 3, None, None), (0, None, None)),
        (("update", 3, "gone", 1), (0, None, None)),
        (("insert", 0, "new", 7), (1, None, None)),
        (("update", 4, "too new", 1), (0, None, None)),
        (("delete", None, None, None), (0, None, None)),
        (("DELETE", 2, None, None), (0, None, None)),
    ]
    schema = "request_id bigint, request_kind string, id bigint, category string, sales_count bigint"
    requests = create_df(
        spark,
        [(request_id, *request) for request_id, (request, _) in enumerate(cases)],
        schema,
    )
    responses, counts = serve_requests(store, CATEGORY_TABLE, requests, "monday")
    assert_same_rows(
        responses,
        [
            (request_id, request[0], *response)
            for request_id, (request, response) in enumerate(cases)
        ],
    )
    assert (
        counts
        == store.apply(CATEGORY_TABLE, requests, "monday")
        == ChangeCounts(inserted=1, updated=1, deleted=1)
    )
    store.append(CATEGORY_TABLE, create_ranked_categories_df(spark, 1), "second", 1)
    assert_same_rows(
        store.read(CATEGORY_TABLE),
        [(1, None, 5), (2, "name 2", 98), (4, "new", 7), (5, "name 1", 99)],
    )


def test_append_executes_expected_mysql_statements(spark, monkeypatch):
    connection = MagicMock(
        quoted="`{}`".format,
        **{"has_table.return_value": False, "execute.return_value": [0]},
    )
    monkeypatch.setattr(
        "cartatlas.sinks.report_database.Connection", lambda *_: connection
    )
    store = DatabaseReportStore(spark, DatabaseSettings("jdbc:mysql://db.invalid/shop"))
    store.append(COUNTRY_TABLE, MagicMock(), "r", 1)
    *statements, drop_statement = (
        call.args[0] for call in connection.execute.call_args_list
    )
    key_ddl = "id BIGINT AUTO_INCREMENT PRIMARY KEY"
    columns_ddl = "`country_id` LONGTEXT, `sum` DOUBLE PRECISION"
    assert [
        statement.replace(drop_statement.removeprefix("DROP TABLE "), "batch")
        for statement in statements[2:]
    ] == [
        f"CREATE TABLE sales_total_by_country ({key_ddl}, {columns_ddl})",
        f"CREATE TABLE batch ({key_ddl}, `place` BIGINT, {columns_ddl})",
        "SELECT MAX(id) FROM sales_total_by_country",
        "INSERT INTO sales_total_by_country (`country_id`, `sum`) SELECT `country_id`, `sum` FROM batch AS staged "
        "JOIN (SELECT MIN(id) AS id FROM batch GROUP BY `place`) AS once ON staged.id = once.id ORDER BY `place`",
        "SELECT MAX(id) FROM sales_total_by_country",
        "INSERT INTO sales_report_runs VALUES (?, ?, ?, ?, ?)",
    ]


def test_new_session_reads_reports_and_geography_by_table_name(
    spark, configure, files, tmp_path, capsys
):
    configure({TABLE_FOLDER_SETTING: str(tmp_path / "tables")})
    main(["report", "--purchases", files[0], "--geography", files[1]])
    main(["load-geography", files[1]])
    # Simulate a new application, which starts with an empty catalog.
    spark.sql("DROP TABLE geo_blocks")
    spark.sql("DROP VIEW sales_total_by_country")
    capsys.readouterr()
    main(
        [
            "sql",
            "SELECT network, total FROM geo_blocks JOIN sales_total_by_country USING (country_id)",
        ]
    )
    assert "|10.0.1.0/24| 3.75|" in capsys.readouterr().out


def test_country_report_requires_geography(spark, store, files):
    run = ReportRun(store, [COUNTRY_REPORT])
    with pytest.raises(ValueError, match="geography"):
        run.execute_on_files(spark, files[0])
    with pytest.raises(LookupError):
        run.stored_rows(COUNTRY_REPORT)


def test_settings_load_from_session_and_hide_password_in_repr(spark, configure):
    # These are dummy credentials; no connection is opened.
    options = {
        "url": "jdbc:mysql://db.invalid/shop",
        "user": "reporter",
        "password": "not-real",
        "maxConnections": "2",
    }
    configure({SETTINGS_PREFIX + name: value for name, value in options.items()})
    settings = DatabaseSettings.from_session(spark)
    assert settings == DatabaseSettings(options["url"], "reporter", "not-real", None, 2)
    assert "not-real" not in repr(settings)


def test_report_command_prints_report_and_writes_to_database(
    spark, configure, database, files, capsys
):
    jdbc_options = {
        "url": database.url,
        "driverClass": "org.apache.derby.jdbc.EmbeddedDriver",
    }
    configure({SETTINGS_PREFIX + name: value for name, value in jdbc_options.items()})
    main(["report", "--purchases", files[0], "--geography", files[1]])
    assert capsys.readouterr().out == EXPECTED_REPORT
    stored_df = (
        spark.read.jdbc(database.url, "sales_total_by_country")
        .orderBy("id")
        .select("country_id", "sum")
    )
    assert stored_df.collect() == [("9", 3.75), ("10", 3.75), ("7", 0.0)]


def test_report_command_requires_store(spark, files):
    with pytest.raises(SystemExit, match="--table-folder"):
        main(["report", "--purchases", files[0], "--geography", files[1]])


def test_queries_can_be_listed_and_run_by_name(spark, sample_dir, tmp_path, capsys):
    main(["list"])
    assert "top_categories" in capsys.readouterr().out
    main(["query", "top_categories", sample_dir, "--output", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == 10
