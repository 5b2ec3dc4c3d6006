"""Join IPv4 addresses to CIDR blocks with equi-joins instead of a cross join.

A block *contains* all addresses from its first to its last, inclusive. It *matches* an IP if the address lies strictly
between those two and the IP and network strings start with the same character. These functions return every pair;
`subnet_index` finds only the best match.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartatlas.functions import ipv4
from cartatlas.operators.columns import with_computed
from cartatlas.operators.joins import Lookup
from cartatlas.workspace import materialize

CHUNK_BITS = 16


def prefix_lengths_by_chunk(blocks: DataFrame) -> DataFrame:
    """Collect the prefix `lengths` of the blocks that overlap each /16 network (`chunk`).

    The result has at most 65,536 rows, so it can always be broadcast.
    """
    last_chunk = F.col("first_chunk") + F.shiftright(
        ipv4.host_mask("prefix_len"), CHUNK_BITS
    )
    return (
        blocks.select(
            F.shiftright("first_addr", CHUNK_BITS).alias("first_chunk"), "prefix_len"
        )
        .distinct()
        .select(
            F.explode(F.sequence("first_chunk", last_chunk)).alias("chunk"),
            "prefix_len",
        )
        .groupBy("chunk")
        .agg(F.collect_set("prefix_len").alias("lengths"))
    )


def _explode_lookup_keys(df: DataFrame, blocks: Lookup) -> DataFrame:
    """Probe `blocks` once per prefix length in each address's /16, since an address lies in one range per length."""
    probes = (
        df.join(
            F.broadcast(prefix_lengths_by_chunk(blocks.rows)),
            F.shiftright("addr", CHUNK_BITS) == F.col("chunk"),
        )
        .select(*df.columns, F.explode("lengths").alias("_length"))
        .select(
            *df.columns,
            (ipv4.first_address("addr", "_length") * 64 + F.col("_length")).alias(
                "_range_key"
            )
        )
    )
    return blocks.join_to(probes, ["_range_key"]).drop("_range_key")


def join_containing_blocks(
    df: DataFrame, blocks: DataFrame, *, repeated: bool = False
) -> DataFrame:
    """Join each row to every block (`first_addr`, `prefix_len`) that contains its `addr`.

    If the blocks fit the broadcast budget, the rows are not shuffled. Otherwise the probes are shuffled. Set `repeated`
    for rows not aggregated by IP: addresses are then deduplicated before the lookup and the results joined back.
    """
    lookup = Lookup(
        blocks.withColumn("_range_key", F.expr("first_addr * 64 + prefix_len"))
    )
    if lookup.fits_broadcast:
        return _explode_lookup_keys(df, lookup)
    if not repeated:
        return _explode_lookup_keys(materialize(df), lookup)
    return Lookup(
        _explode_lookup_keys(materialize(df.select("addr").distinct()), lookup)
    ).join_to(df, ["addr"])


def join_blocks_with_match_flags(
    df: DataFrame, blocks: DataFrame, *, repeated: bool = False
) -> DataFrame:
    """Join each row to every block that contains its `ip`, and add the `is_host` and `is_match` flags."""
    is_host = ipv4.is_host("addr", "first_addr", "last_addr")
    joined = join_containing_blocks(
        with_computed(df, addr=ipv4.parse_address("ip")), blocks, repeated=repeated
    )
    return joined.withColumns(
        {
            "is_host": is_host,
            "is_match": is_host & ipv4.first_character_matches("ip", "network"),
        }
    )


def join_matching_blocks(
    df: DataFrame, blocks: DataFrame, *, repeated: bool = False
) -> DataFrame:
    """Join each row to every block that matches its `ip`."""
    blocks = blocks.filter(F.col("prefix_len") <= ipv4.MAX_PREFIX_WITH_HOSTS)
    return (
        join_blocks_with_match_flags(df, blocks, repeated=repeated)
        .filter("is_match")
        .drop("addr", "is_host", "is_match")
    )
