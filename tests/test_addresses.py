"""Tests for IP address and network parsing, against hand-picked cases and Python's ipaddress module."""

import random
from ipaddress import IPv4Address, IPv4Network, IPv6Address

from pyspark.sql import functions as F

from cartatlas.functions import ipv4, ipv6
from cartatlas.plans.sql_access import register_functions
from tests.support import assert_same_rows, create_df

# Synthetic (ip, network) pairs, some deliberately malformed, followed by the expected match under the default
# report rules, without the first-character rule, and under plain CIDR containment.
SUBNET_CASES = [
    ("10.0.0.1", "10.0.0.0/24", True, True, True),
    ("10.0.0.254", "10.0.0.0/24", True, True, True),
    ("10.0.0.0", "10.0.0.0/24", False, False, True),
    ("10.0.0.255", "10.0.0.0/24", False, False, True),
    ("10.0.1.0", "10.0.0.0/24", False, False, False),
    ("10.0.0.1", "10.0.0.0/30", True, True, True),
    ("10.0.0.1", "10.0.0.0/31", False, False, True),
    ("10.0.0.1", "10.0.0.1/32", False, False, True),
    ("10.0.0.9", "10.0.0.77/024", True, True, True),
    ("12.0.0.1", "8.0.0.0/5", False, True, True),
    ("1.2.3.4", "0.0.0.0/0", False, True, True),
    ("0.0.0.0", "0.0.0.0/0", False, False, True),
    ("255.255.255.254", "200.0.0.0/1", True, True, True),
    ("010.0.0.1", "10.0.0.0/8", False, True, True),
    ("10.0.0.256", "10.0.0.0/8", False, False, False),
    ("10.0.0.0001", "10.0.0.0/8", False, False, False),
    ("10.0.0", "10.0.0.0/8", False, False, False),
    ("10.0.0.1x", "10.0.0.0/8", False, False, False),
    ("10.0.0.1\n", "10.0.0.0/8", False, False, False),
    (" 10.0.0.1", "10.0.0.0/8", False, False, False),
    ("10.0.0.７", "10.0.0.0/8", False, False, False),
    ("10.0.0.1", "10.0.0.0", False, False, False),
    ("10.0.0.1", "10.0.0.0/33", False, False, False),
    ("10.0.0.1", "10.0.0.0/8/8", False, False, False),
    ("10.0.0.1", "10.300.0.0/8", False, False, False),
    ("2001:db8::1", "2001:db8::/32", False, False, False),
    ("", "", False, False, False),
    (None, "10.0.0.0/8", False, False, False),
    ("10.0.0.1", None, False, False, False),
]


def evaluate_subnet_matches(spark, pairs):
    return create_df(spark, pairs, "ip string, network string").select(
        "*",
        ipv4.in_subnet("ip", "network"),
        ipv4.in_subnet("ip", "network", same_first_character=False),
        ipv4.in_subnet("ip", "network", same_first_character=False, hosts_only=False),
    )


def generate_random_cases(count):
    rng = random.Random(1)
    for _ in range(count):
        cidr = f"{IPv4Address(rng.getrandbits(32))}/{rng.randint(0, 32)}"
        network = IPv4Network(cidr, strict=False)
        offset = rng.choice(
            [0, network.num_addresses - 1, rng.randrange(network.num_addresses)]
        ) + rng.randint(-1, 1)
        ip = IPv4Address((int(network[0]) + offset) % 2**32)
        is_host = network[0] < ip < network[-1]
        yield str(ip), cidr, is_host and str(ip)[0] == cidr[0], is_host, ip in network


def test_in_subnet_in_all_modes(spark):
    cases = [*SUBNET_CASES, *generate_random_cases(2000)]
    assert_same_rows(
        evaluate_subnet_matches(spark, [case[:2] for case in cases]), cases
    )


def test_ip_in_subnet_sql_function(spark):
    cases = [case[:3] for case in [*SUBNET_CASES, *generate_random_cases(2000)]]
    register_functions(spark)
    pairs_df = create_df(spark, cases, "ip string, network string")
    assert_same_rows(pairs_df.selectExpr("*", "ip_in_subnet(ip, network)"), cases)
    assert spark.sql(
        "SELECT ip_in_subnet('10.0.0.1', '10.0.0.0/8'), ip_in_subnet('x', 'x')"
    ).first() == (True, False)


def test_octet_and_prefix_parsing_handles_zero_padding_and_range_limits(spark):
    tokens = {f"{number:0{width}}" for number in range(1100) for width in (1, 2, 3, 4)}
    parsed_df = create_df(
        spark, [(token,) for token in tokens], "number string"
    ).select(
        "number",
        ipv4.parse_address(F.concat("number", F.lit(".0.0."), "number")),
        ipv4.prefix_length(F.concat(F.lit("0.0.0.0/"), "number")),
    )
    values = {token: int(token) if len(token) <= 3 else 999 for token in tokens}
    expected = [
        (token, v * (2**24 + 1) if v <= 255 else None, v if v <= 32 else None)
        for token, v in values.items()
    ]
    assert_same_rows(parsed_df, expected)


def test_ipv4_parse_format_round_trip(spark):
    rows = [(ip,) for ip in ("0.0.0.0", "1.20.255.4", "255.255.255.255")]
    assert_same_rows(
        create_df(spark, rows, "ip string").select(
            ipv4.format_address(ipv4.parse_address("ip"))
        ),
        rows,
    )


def test_in_any_subnet_with_array_column(spark):
    cases = [
        ("10.0.0.1", "bad 10.0.0.0/30", True),
        ("10.0.0.3", "10.0.0.0/30", False),
        ("10.0.0.1", None, False),
    ]
    df = create_df(spark, cases, "ip string, networks string")
    assert_same_rows(
        df.select("*", ipv4.in_any_subnet("ip", F.split("networks", " "))), cases
    )


def test_ipv6_address_expansion(spark):
    valid = [
        "::",
        "::1",
        "1::",
        "2001:DB8::4d14",
        "1:2:3:4:5:6:7::",
        "::2:3:4:5:6:7:8",
        "0001:2:3:4:5:6:7:ffff",
    ]
    # Synthetic, deliberately malformed addresses.
    invalid = [
        None,
        "",
        ":",
        ":::",
        "1::2::3",
        "1:2:3:4::5:6:7:8",
        "1:2:3:4:5:6:7",
        "1:2:3:4:5:6:7:8:9",
        "12345::",
    ]
    invalid += [
        "[::1]",
        "::1%eth0",
        "::ffff:1.2.3.4",
        " ::1",
        "::1\n",
        ":1::2",
        "1::2:",
        "g::",
    ]
    expected = [(ip, IPv6Address(ip).packed.hex()) for ip in valid] + [
        (ip, None) for ip in invalid
    ]
    assert_same_rows(
        create_df(spark, expected, "ip string").select("ip", ipv6.expand_address("ip")),
        expected,
    )
