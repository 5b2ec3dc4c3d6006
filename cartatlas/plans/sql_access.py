"""Temporary views and functions for querying purchases and subnets in SQL.

Two views wrap the equi-join of purchases and subnets, so a per-country query is a simple ``GROUP BY``:

``purchase_geography``
    The purchase's columns, `cents`, `network`, `country_id` and `is_chosen`, for each purchase and matching block.
``buyer_subnets(ip, country_id, network, sales_count, cents)``
    The same pairs aggregated by IP and network, which is much cheaper when only counts and spend are needed.

The base tables are ``purchases(ip, amount)`` and ``subnets(country_id, network, prefix_len, first_addr, last_addr)``.
Joining them on ``ip_in_subnet`` alone makes Spark compare every pair of rows.

The functions are SQL UDFs, so Spark inlines them into its generated code:

``ip_in_subnet(ip, network)``
    The subnet membership predicate used by the reports; false for null or malformed input.
``ip_number(ip)`` and ``block_start(addr, prefix_len)``
    The numeric address, and the first address of the enclosing block with that prefix length.
``to_money(sum(cents.whole), sum(cents.fraction), sum(cents.vast))``
    An exact monetary sum; see `functions.money`.
"""

from pyspark.sql import DataFrame, SparkSession

from cartatlas.functions import ipv4, money
from cartatlas.operators.ranking import DEFAULT_TOP_N
from cartatlas.operators.subnets import CHUNK_BITS, prefix_lengths_by_chunk
from cartatlas.operators.tallies import aggregate_sales
from cartatlas.plans.matches import purchases_with_geography

_SQL_FUNCTION_DEFINITIONS = (
    f"""ip_number(ip STRING) RETURNS BIGINT RETURN
        CASE WHEN ip RLIKE r'{ipv4.ADDRESS_PATTERN}' THEN
            (bigint(substring_index(ip, '.', 1)) << 24)
            + (bigint(substring_index(substring_index(ip, '.', 2), '.', -1)) << 16)
            + (bigint(substring_index(substring_index(ip, '.', -2), '.', 1)) << 8)
            + bigint(substring_index(ip, '.', -1))
        END""",
    """block_start(addr BIGINT, prefix_len INT) RETURNS BIGINT RETURN
        addr & ~(4294967295 >> prefix_len)""",
    f"""ip_in_subnet(ip STRING, network STRING) RETURNS BOOLEAN RETURN
        CASE WHEN left(ip, 1) = left(network, 1) AND network RLIKE r'{ipv4.NETWORK_PATTERN}' THEN
            ip_number(ip) - block_start(
                ip_number(substring_index(network, '/', 1)), try_cast(substring_index(network, '/', -1) AS INT))
            BETWEEN 1 AND (4294967295 >> try_cast(substring_index(network, '/', -1) AS INT)) - 1
        END IS TRUE""",
    """to_money(whole DECIMAL(38, 0), fraction DOUBLE, vast DOUBLE) RETURNS DOUBLE RETURN
        double(whole + if(whole + fraction < 0, ceil(fraction - 0.5D), floor(fraction + 0.5D))) / 100 + vast""",
)

# Larger blocks are split into subnets of this prefix length, so each join key covers at most about a million addresses.
_WIDEST_PIECE = 12

_BUYER_SUBNET_PAIRS_QUERY = f"""
    WITH candidates AS (
        -- The one-element explode keeps Spark from copying the parser into a filter on every purchase.
        SELECT /*+ BROADCAST(subnet_lengths) */ ip, sales_count, cents, addr, explode(lengths) AS candidate_len
        FROM (SELECT *, explode(array(number)) AS addr FROM (SELECT *, ip_number(ip) AS number FROM buyers))
        JOIN subnet_lengths ON chunk = shiftright(addr, {CHUNK_BITS})
    ),
    pieces AS (
        SELECT *, explode(sequence(first_addr, last_addr, {2 ** (ipv4.ADDRESS_BITS - _WIDEST_PIECE)}L)) AS piece_start
        FROM (SELECT *, count(*) AS copies FROM subnets GROUP BY ALL)
    )
    SELECT ip, country_id, network, sales_count * copies AS sales_count, cents, copies
    FROM candidates JOIN pieces
        ON prefix_len = candidate_len AND piece_start = block_start(addr, greatest(candidate_len, {_WIDEST_PIECE}))
    WHERE ip_in_subnet(ip, network)
"""

TOP_COUNTRIES_QUERY = """
    SELECT country_id, to_money(sum(cents.whole), sum(cents.fraction), sum(cents.vast)) AS spend
    FROM buyer_subnets GROUP BY country_id ORDER BY spend DESC, country_id LIMIT :top
"""

COUNTRY_CATEGORY_QUERY = """
    SELECT country_id, category,
        count(*) AS pair_count, to_money(sum(cents.whole), sum(cents.fraction), sum(cents.vast)) AS pair_spend,
        count(own) AS sales_count, coalesce(to_money(sum(own.whole), sum(own.fraction), sum(own.vast)), 0) AS spend
    FROM (SELECT *, if(is_chosen, cents, NULL) AS own FROM purchase_geography) GROUP BY country_id, category
"""


def register_functions(spark: SparkSession) -> None:
    """Register the SQL UDFs as temporary functions in this session."""
    for definition in _SQL_FUNCTION_DEFINITIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")


def register_views(purchases: DataFrame, entries: DataFrame) -> None:
    """Register the SQL UDFs and create temporary views for the base tables and ``buyer_subnets``."""
    spark = purchases.sparkSession
    register_functions(spark)
    purchases.select("ip", "amount").createOrReplaceTempView("purchases")
    entries.select(
        "country_id", "network", "prefix_len", "first_addr", "last_addr"
    ).createOrReplaceTempView("subnets")
    aggregate_sales(purchases, "ip").createOrReplaceTempView("buyers")
    prefix_lengths_by_chunk(entries).createOrReplaceTempView("subnet_lengths")
    pairs = spark.sql(_BUYER_SUBNET_PAIRS_QUERY).withColumn(
        "cents", money.multiply_cents("cents", "copies")
    )
    pairs.drop("copies").createOrReplaceTempView("buyer_subnets")


def register_joined_view(purchases: DataFrame, blocks: DataFrame) -> None:
    """Register the SQL UDFs and ``purchase_geography``. IPs are geolocated eagerly, once for all later queries."""
    register_functions(purchases.sparkSession)
    joined = purchases_with_geography(purchases, blocks).withColumn(
        "cents", money.to_cents("amount")
    )
    joined.createOrReplaceTempView("purchase_geography")


def top_countries(
    purchases: DataFrame, entries: DataFrame, top: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top countries by spend, summed in SQL over all matching purchase-subnet pairs."""
    register_views(purchases, entries)
    return purchases.sparkSession.sql(TOP_COUNTRIES_QUERY, args={"top": top})
