"""Geography files: ``network,used country,registered country,represented country,proxy,satellite``.

Lines are split on every comma, with no quote handling or trimming. The library uses three terms:

* the *header* is the first line, and every line equal to it;
* an *entry* is any other line whose third field is a 32-bit integer, its `country_id`;
* a *block* is an entry whose network is valid IPv4 CIDR notation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartatlas.functions import ipv4, text
from cartatlas.operators.columns import with_computed
from cartatlas.operators.ordering import with_global_row_number

# Positions of the fields in a line.
_NETWORK = 0
USED_COUNTRY = 1
REGISTERED_COUNTRY = 2
_PROXY = 4
_SATELLITE = 5


def read_geography_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a geography file, or a directory of them in filename order, as `line_id` and `line_text`."""
    # Spark reorders file splits across tasks but reads each split sequentially.
    file_position = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    lines = spark.read.text(path).select(
        file_position.alias("place"), F.col("value").alias("line_text")
    )
    return with_global_row_number(lines, ["place"], "line_id").select(
        "line_id", "line_text"
    )


def unpack_geography_lines(lines: DataFrame, output_dir: str) -> str:
    """Write an archived release to text files, preserving line content and order, and return `output_dir`."""
    lines.orderBy("line_id").select("line_text").write.text(output_dir)
    return output_dir


def _split_lines(lines: DataFrame) -> DataFrame:
    """Add the `fields` array and the `is_header` flag to each line."""
    header_row = lines.orderBy("line_id").select("line_text").first()
    is_header = (
        F.lit(False)
        if header_row is None
        else F.col("line_text") == header_row.line_text
    )
    return with_computed(lines, fields=F.split("line_text", ","), is_header=is_header)


def _get_field(position: int) -> Column:
    return F.get("fields", position)


def parse_entries(
    lines: DataFrame, country_field: int = REGISTERED_COUNTRY
) -> DataFrame:
    """Return one row per entry. `prefix_len`, `first_addr` and `last_addr` are null unless it is a valid block.

    Pass `USED_COUNTRY` to report by where networks are used instead of where they are registered.
    """
    network = _get_field(_NETWORK)
    parsed_df = with_computed(
        _split_lines(lines),
        country_id=text.parse_integer(_get_field(country_field)),
        prefix_len=ipv4.prefix_length(network),
        base=ipv4.network_address(network),
    )
    return parsed_df.filter("NOT is_header AND country_id IS NOT NULL").select(
        "line_id",
        network.alias("network"),
        "country_id",
        text.parse_integer(_get_field(USED_COUNTRY)).alias("used_country_id"),
        _get_field(_PROXY).eqNullSafe("1").alias("is_proxy"),
        _get_field(_SATELLITE).eqNullSafe("1").alias("is_satellite"),
        "prefix_len",
        ipv4.first_address("base", "prefix_len").alias("first_addr"),
        ipv4.last_address("base", "prefix_len").alias("last_addr"),
    )


def parse_blocks(
    lines: DataFrame, country_field: int = REGISTERED_COUNTRY
) -> DataFrame:
    """Return one row per block, including duplicates."""
    return parse_entries(lines, country_field).filter(F.isnotnull("prefix_len"))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that cannot geolocate any IPv4 purchase, each with the first `reason` that applies."""
    network = _get_field(_NETWORK)
    country = _get_field(REGISTERED_COUNTRY)
    reason = (
        F.when(F.col("is_header"), "header")
        .when(country.isNull(), "too_few_fields")
        .when(country == "", "no_country")
        .when(text.parse_integer(country).isNull(), "bad_country")
        .when(~ipv4.is_valid_cidr(network), "bad_network")
        .when(ipv4.prefix_length(network) > ipv4.MAX_PREFIX_WITH_HOSTS, "no_hosts")
    )
    return (
        _split_lines(lines)
        .select("line_id", "line_text", reason.alias("reason"))
        .filter(F.isnotnull("reason"))
    )
