"""Read and write queries on the stored report tables."""

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartatlas.jobs.report_changes import (
    open_editable_copy,
    serve_requests,
    upsert_products,
)
from cartatlas.operators.paging import get_page
from cartatlas.plans import sales
from cartatlas.plans.stored_reports import (
    count_rows,
    find_by_id,
    filter_requests_by_kind,
)
from cartatlas.queries import inputs
from cartatlas.sinks.report_folder import FolderReportStore
from cartatlas.sinks.report_store import PRODUCT_TABLE
from cartatlas.sinks.row_changes import DELETE, FIND, INSERT, UPDATE, apply_requests
from cartatlas.sinks.versioned import VersionedTable
from cartatlas.sources.tables import SCHEMAS, read_table, table_path
from cartatlas.workspace import new_scratch_path, table_folder

_PRODUCT_TABLE_NAME = "stored_product_sales"
_PRODUCT_COLUMNS = ("id", "category", "title", "sales_count")

# Stored table name -> (name column, metric column).
_NAME_AND_METRIC_COLUMNS = {
    "stored_category_sales": ("category", "sales_count"),
    "stored_product_sales": ("category", "sales_count"),
    "stored_country_totals": ("country_id", "total"),
}
_LARGE_METRIC_THRESHOLD = 1000


def result_find_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the batch's requested ids in the stored product report."""
    lookups = filter_requests_by_kind(
        read_table(spark, data_dir, "row_requests"), FIND
    ).select("request_id", "id")
    return find_by_id(read_table(spark, data_dir, _PRODUCT_TABLE_NAME), lookups)


def result_count_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total rows, rows with a metric of at least 1000, and rows with a null name in each stored table."""
    counts = []
    for table_name, (name_col, metric_col) in _NAME_AND_METRIC_COLUMNS.items():
        conditions = {
            "large": (F.col(metric_col) >= _LARGE_METRIC_THRESHOLD)
            & ~F.isnan(metric_col),
            "unnamed": F.isnull(name_col),
        }
        table_counts = count_rows(read_table(spark, data_dir, table_name), conditions)
        counts.append(table_counts.select(F.lit(table_name).alias("table_name"), "*"))
    return reduce(lambda left, right: left.unionByName(right), counts)


def result_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of the stored product report and the page starting at its midpoint."""
    products = read_table(spark, data_dir, _PRODUCT_TABLE_NAME)
    first_page, middle_page = (
        get_page(products, offset=offset).select(
            F.lit(page_name).alias("page_name"), "*"
        )
        for page_name, offset in (("first", 0), ("middle", products.count() // 2))
    )
    return first_page.unionByName(middle_page)


def _copy_product_table(spark: SparkSession, data_dir: str) -> VersionedTable:
    folder = new_scratch_path(spark, "product-report")
    return open_editable_copy(
        spark,
        folder,
        table_path(data_dir, _PRODUCT_TABLE_NAME),
        SCHEMAS[_PRODUCT_TABLE_NAME],
    )


def _apply_product_requests(
    spark: SparkSession, data_dir: str, *kinds: str
) -> DataFrame:
    """Return a copy of the stored product report with requests of the given kinds applied."""
    table = _copy_product_table(spark, data_dir)
    apply_requests(
        table, read_table(spark, data_dir, "row_requests"), "row_requests", kinds
    )
    return table.read()


def _last_change_type(default: str) -> Column:
    kind = F.col("request_kind")
    return (
        F.when(kind == INSERT, "inserted")
        .when(kind == UPDATE, "updated")
        .otherwise(default)
    )


def _with_origin(products: DataFrame) -> DataFrame:
    source_id = F.when(F.col("request_kind") == INSERT, F.col("request_id")).otherwise(
        F.col("id")
    )
    return products.select(
        _last_change_type("stored").alias("origin"),
        source_id.alias("source_id"),
        *_PRODUCT_COLUMNS
    )


def result_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the batch's inserts to the stored product report, assigning each a new id."""
    return _with_origin(_apply_product_requests(spark, data_dir, INSERT))


def result_delete_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the batch's deletes to the stored product report by id."""
    return _apply_product_requests(spark, data_dir, DELETE).select(*_PRODUCT_COLUMNS)


def result_update_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the batch's updates to the stored product report, without inserting."""
    products = _apply_product_requests(spark, data_dir, UPDATE)
    return products.select(
        *_PRODUCT_COLUMNS, F.isnotnull("request_id").alias("is_updated")
    )


def result_apply_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the batch's inserts, updates and deletes into the stored product report in a single commit."""
    return _with_origin(
        _apply_product_requests(spark, data_dir, INSERT, UPDATE, DELETE)
    )


def result_upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the purchase history's top products by category and title, removing duplicates from earlier runs."""
    table = _copy_product_table(spark, data_dir)
    upsert_products(table, sales.top_products(inputs.purchases(spark, data_dir)))
    outcome = _last_change_type("kept")
    stored_id = F.when(outcome != "inserted", F.col("id")).alias("stored_id")
    return table.read().select(
        "category", "title", "sales_count", stored_id, outcome.alias("outcome")
    )


def report_table_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the table folder's sales_by_product from the stored report, run each request and return the responses."""
    store = FolderReportStore(spark, table_folder(spark))
    store.restore(PRODUCT_TABLE, table_path(data_dir, _PRODUCT_TABLE_NAME))
    responses, _ = serve_requests(
        store,
        PRODUCT_TABLE,
        read_table(spark, data_dir, "row_requests"),
        uuid.uuid4().hex,
    )
    return responses.withColumn(
        "table_count", F.lit(spark.table(PRODUCT_TABLE.name).count()).cast("long")
    )
