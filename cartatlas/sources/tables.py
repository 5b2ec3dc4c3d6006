"""Readers for the Parquet tables in a data directory. Schemas are explicit, so opening a table runs no Spark job."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "purchases": "good string, amount double, event_ts bigint, category string, ip string, received_at timestamp_ntz",
    "purchase_lines": "line_id bigint, file_name string, line_text string",
    "geo_lines": "line_id bigint, line_text string",
    "geo_next_lines": "line_id bigint, line_text string",
    "countries": "country_id string, country_name string, continent string",
    "stored_category_sales": "id bigint, category string, sales_count bigint",
    "stored_product_sales": "id bigint, category string, title string, sales_count bigint",
    "stored_country_totals": "id bigint, country_id string, total double",
    "buyer_labels": "label_id bigint, ip string, kind string",
    "row_requests": (
        "request_id bigint, request_kind string, id bigint, category string, title string, sales_count bigint"
    ),
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table's Parquet file or directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from `data_dir` using its predefined schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )
