"""IPv6 addresses as 32 lowercase hex digits. Malformed input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartatlas.functions import ColumnOrName, as_column

ADDRESS_DIGITS = 32
_GROUP_DIGITS = 4

_GROUP = "[0-9a-fA-F]{1,4}"
_OPTIONAL_GROUPS = f"(?:{_GROUP}(?::{_GROUP}){{0,6}})?"
_FULL_PATTERN = rf"\A{_GROUP}(?::{_GROUP}){{7}}\z"
_COMPRESSED_PATTERN = rf"\A{_OPTIONAL_GROUPS}::{_OPTIONAL_GROUPS}\z"
_PREFIX_PATTERN = r"\A[^/]*/(?:12[0-8]|1[01][0-9]|0?[0-9]?[0-9])\z"


def _pad_groups(groups: Column) -> Column:
    non_empty_groups = F.array_remove(F.split(F.lower(groups), ":"), "")
    return F.array_join(
        F.transform(non_empty_groups, lambda group: F.lpad(group, _GROUP_DIGITS, "0")),
        "",
    )


def expand_address(ip: ColumnOrName) -> Column:
    """Expand an address to 32 hex digits. Brackets, zone IDs, embedded IPv4 notation and whitespace are invalid."""
    ip = as_column(ip)
    head, tail = (_pad_groups(F.substring_index(ip, "::", count)) for count in (1, -1))
    pad_length = ADDRESS_DIGITS - F.length(head) - F.length(tail)
    return F.when(ip.rlike(_FULL_PATTERN), head).when(
        ip.rlike(_COMPRESSED_PATTERN) & (pad_length > 0),
        F.concat(head, F.repeat(F.lit("0"), pad_length), tail),
    )


def expand_network_address(network: ColumnOrName) -> Column:
    """Expand the address part of a CIDR string to 32 hex digits."""
    return expand_address(F.substring_index(network, "/", 1))


def prefix_length(network: ColumnOrName) -> Column:
    """Extract the prefix length if the string has exactly one slash followed by a number from 0 to 128."""
    return F.when(
        as_column(network).rlike(_PREFIX_PATTERN),
        F.substring_index(network, "/", -1).cast("int"),
    )


def leading_bytes(hex_digits: ColumnOrName, byte_count: ColumnOrName) -> Column:
    """Return the hex digits of the first `byte_count` bytes of the address."""
    return F.left(hex_digits, as_column(byte_count) * 2)


def partial_byte_bits(hex_digits: ColumnOrName, prefix_len: ColumnOrName) -> Column:
    """Return the value of the zero to seven prefix bits after the prefix's last full byte."""
    prefix_len = as_column(prefix_len)
    next_byte = F.substring(
        F.concat(hex_digits, F.lit("00")), F.shiftright(prefix_len, 3) * 2 + 1, 2
    )
    return F.call_function(
        "shiftright", F.conv(next_byte, 16, 10).cast("int"), 8 - prefix_len % 8
    )
