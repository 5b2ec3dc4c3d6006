"""IPv4 addresses and CIDR networks as unsigned integers. Malformed input returns null or false instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartatlas.functions import ColumnOrName, as_column

ADDRESS_BITS = 32
MAX_PREFIX_WITH_HOSTS = 30

# One to three ASCII digits with a value below 256, parsed as decimal even with leading zeros.
_OCTET = r"\d{1,3}+(?<!25[6-9]|2[6-9]\d|[3-9]\d\d)"
_DOTTED_QUAD = r"\.".join([_OCTET] * 4)
ADDRESS_PATTERN = rf"\A{_DOTTED_QUAD}\z"
NETWORK_PATTERN = rf"\A{_DOTTED_QUAD}/0?(?:3[0-2]|[0-2]?\d)\z"


def _dotted_quad_to_long(ip: ColumnOrName) -> Column:
    octet_pairs = [F.substring_index(ip, ".", count) for count in (2, -2)]
    a, b, c, d = (
        F.substring_index(pair, ".", count).cast("long")
        for pair in octet_pairs
        for count in (1, -1)
    )
    return F.shiftleft(a, 24) + F.shiftleft(b, 16) + F.shiftleft(c, 8) + d


def is_address(ip: ColumnOrName) -> Column:
    """Return whether the string is exactly four dot-separated octets from 0 to 255."""
    return as_column(ip).rlike(ADDRESS_PATTERN)


def parse_address(ip: ColumnOrName) -> Column:
    """Parse an IPv4 address into an integer from 0 to 2**32 - 1."""
    return F.when(is_address(ip), _dotted_quad_to_long(ip))


def format_address(addr: ColumnOrName) -> Column:
    """Format a numeric address in dotted-decimal notation."""
    return F.concat_ws(
        ".",
        *(
            F.shiftright(addr, bits).bitwiseAND(255).cast("string")
            for bits in (24, 16, 8, 0)
        ),
    )


def is_valid_cidr(network: ColumnOrName) -> Column:
    """Return whether the string is valid CIDR notation with a prefix length from 0 to 32."""
    return as_column(network).rlike(NETWORK_PATTERN)


def prefix_length(network: ColumnOrName) -> Column:
    """Extract the prefix length from a CIDR string."""
    return F.when(
        is_valid_cidr(network), F.substring_index(network, "/", -1).cast("int")
    )


def network_address(network: ColumnOrName) -> Column:
    """Extract the numeric address from a CIDR string without clearing its host bits."""
    return F.when(
        is_valid_cidr(network), _dotted_quad_to_long(F.substring_index(network, "/", 1))
    )


def host_mask(prefix_len: ColumnOrName) -> Column:
    """Return the host mask for a prefix length, which equals the block size minus one."""
    return F.call_function("shiftright", F.lit(2**ADDRESS_BITS - 1), prefix_len)


def first_address(addr: ColumnOrName, prefix_len: ColumnOrName) -> Column:
    """Return the lowest address of the CIDR block with the given prefix length that contains `addr`."""
    return as_column(addr).bitwiseAND(F.bitwise_not(host_mask(prefix_len)))


def last_address(addr: ColumnOrName, prefix_len: ColumnOrName) -> Column:
    """Return the highest address of the CIDR block with the given prefix length that contains `addr`."""
    return as_column(addr).bitwiseOR(host_mask(prefix_len))


def is_host(
    addr: ColumnOrName, first_addr: ColumnOrName, last_addr: ColumnOrName
) -> Column:
    """Return whether `addr` is in the block, excluding its network and broadcast addresses."""
    addr = as_column(addr)
    return (addr > as_column(first_addr)) & (addr < as_column(last_addr))


def first_character_matches(ip: ColumnOrName, network: ColumnOrName) -> Column:
    """Check the reporting rule that first characters must match, so ``010.0.0.1`` is not in ``10.0.0.0/8``."""
    # A plain equality would become a second join key, and Spark's fastest hash table supports only a single key.
    return F.ascii(ip) - F.ascii(network) == 0


def in_subnet(
    ip: ColumnOrName,
    network: ColumnOrName,
    *,
    hosts_only: bool = True,
    same_first_character: bool = True,
) -> Column:
    """Return whether `ip` is in `network` under the reporting rules. Disable both flags for plain CIDR containment."""
    addr = parse_address(ip)
    network_addr = network_address(network)
    prefix_len = prefix_length(network)
    first_addr = first_address(network_addr, prefix_len)
    last_addr = last_address(network_addr, prefix_len)
    is_match = (
        is_host(addr, first_addr, last_addr)
        if hosts_only
        else addr.between(first_addr, last_addr)
    )
    if same_first_character:
        is_match = first_character_matches(ip, network) & is_match
    return F.coalesce(is_match, F.lit(False))


def in_any_subnet(ip: ColumnOrName, networks: ColumnOrName) -> Column:
    """Return whether `ip` matches any network in the `networks` array column."""
    return F.coalesce(
        F.exists(networks, lambda network: in_subnet(ip, network)), F.lit(False)
    )
