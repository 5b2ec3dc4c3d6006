"""Purchase CSV: ``good,amount,event_ts,category,ip`` with no header.

Every non-blank line is one purchase. Empty or missing fields and unparseable numbers become null, extra fields are
ignored and nothing is trimmed, so a malformed line never fails a job.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartatlas.functions import money, text, times
from cartatlas.operators.columns import with_computed

EVENT_FIELDS = ("good", "amount", "event_ts", "category", "ip")
EVENT_SCHEMA = "good string, amount double, event_ts bigint, category string, ip string"
LOADED = "loaded"

# Matches a field and its trailing comma. Possessive quantifiers keep Java's regex engine from recursing on long fields.
_FIELD_PATTERN = r'(?s)("[^"\\]*+(?:\\.[^"\\]*+)*+"|[^,]*+),'


def _parse_field(position: int) -> Column:
    raw = f"get(fields, {position})"
    unquoted = rf"""replace(substr({raw}, 2, length({raw}) - 2), r'\"', '"')"""
    return F.expr(f"""nullif(if({raw} LIKE '"%"', {unquoted}, {raw}), '')""")


def _with_parsed_fields(lines: DataFrame) -> DataFrame:
    """Parse `line_text` into five typed columns and add `is_misshapen`, which flags an incorrect field count."""
    line = F.col("line_text")
    regex_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN)
    )
    fields = F.when(line.contains('"'), regex_fields).otherwise(
        F.split(line, ",", len(EVENT_FIELDS) + 1)
    )
    string_fields_df = with_computed(lines, fields=fields).select(
        *lines.columns,
        (F.size("fields") != len(EVENT_FIELDS)).alias("is_misshapen"),
        *(
            _parse_field(position).alias(name)
            for position, name in enumerate(EVENT_FIELDS)
        ),
    )
    return with_computed(
        string_fields_df,
        amount=text.parse_decimal("amount"),
        event_ts=text.parse_integer("event_ts", "bigint"),
    )


def _parse_purchases(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    return _with_parsed_fields(lines.filter(~text.is_blank("line_text"))).select(
        *passthrough_cols, *EVENT_FIELDS
    )


def read_purchase_files(spark: SparkSession, path: str) -> DataFrame:
    """Read purchases from a CSV file or a directory of CSV files."""
    return _parse_purchases(spark.read.text(path).selectExpr("value AS line_text"))


def stream_purchase_files(
    spark: SparkSession, input_dir: str, **options: str
) -> DataFrame:
    """Stream purchases from CSV files that land in `input_dir`. `options` are passed to Spark's file stream source."""
    return _parse_purchases(
        spark.readStream.options(**options)
        .text(input_dir)
        .selectExpr("value AS line_text")
    )


def unpack_purchase_lines(lines: DataFrame, output_dir: str) -> str:
    """Write an archived delivery to CSV files, preserving line content, and return `output_dir`."""
    lines.select("line_text").write.text(output_dir)
    return output_dir


def parse_purchase_lines(lines: DataFrame) -> DataFrame:
    """Return `line_id` and the five typed fields of each non-blank `line_text`. Also supports streaming DataFrames."""
    return _parse_purchases(lines, "line_id")


def parse_numbered_text(text_lines: DataFrame) -> DataFrame:
    """Parse purchases like `parse_purchase_lines`, from a `value` column prefixed with the line ID and a comma."""
    line_id = text.parse_integer(F.substring_index("value", ",", 1), "bigint").alias(
        "line_id"
    )
    return parse_purchase_lines(
        text_lines.select(
            line_id, F.expr("substr(value, instr(value, ',') + 1) AS line_text")
        )
    )


def validate_purchase_lines(lines: DataFrame) -> DataFrame:
    """Return every line with its typed fields and an `outcome`: the first failed validation check, or "loaded"."""
    outcome = (
        F.when(text.is_blank("line_text"), "blank")
        .when(F.col("is_misshapen"), "field_count")
        .when(F.isnull("amount") | ~money.is_finite("amount"), "bad_amount")
        .when(F.isnull("event_ts") | ~times.is_valid_time("event_ts"), "bad_time")
        .when(F.isnull("ip"), "no_ip")
        .otherwise(LOADED)
    )
    return _with_parsed_fields(lines).select(
        *lines.columns, *EVENT_FIELDS, outcome.alias("outcome")
    )


def with_sale_dates(purchases: DataFrame) -> DataFrame:
    """Filter to purchases with a valid `event_ts` and add its UTC `sale_date` and `month_start`."""
    date_cols = {
        "sale_date": times.utc_date("event_ts"),
        "month_start": times.utc_month("event_ts"),
    }
    return purchases.filter(times.is_valid_time("event_ts")).withColumns(date_cols)
