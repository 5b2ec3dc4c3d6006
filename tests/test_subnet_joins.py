"""Test IP geolocation against a brute-force block search. Addresses are synthetic, some deliberately malformed."""

import random
from collections import Counter
from ipaddress import IPv4Address, IPv4Network, IPv6Address, IPv6Network

import pytest

from cartatlas.operators.subnet_index import CountryIndex
from cartatlas.operators.subnets import join_matching_blocks
from cartatlas.plans import ipv6_spend, sql_access
from cartatlas.sources import geography
from tests.support import (
    assert_same_rows,
    create_geo_blocks_df,
    create_df,
    geo_lines,
    make_purchase,
)


@pytest.fixture(scope="module")
def geography_case():
    """Return nested CIDR blocks of every prefix length, IPs on and next to their boundaries, and expected matches."""
    rng = random.Random(3)
    seed_addresses = [0, 2**32 - 1, *(rng.getrandbits(32) for _ in range(3))]
    countries = [-(2**31), -1, 3, 2**31 - 1]
    blocks = [
        (
            f"{IPv4Address(seed_address ^ rng.getrandbits(min(32, 34 - prefix_len)))}/{prefix_len}",
            rng.choice(countries),
        )
        for seed_address in seed_addresses
        for prefix_len in [*range(33), *range(33)]
    ]
    networks = {cidr: IPv4Network(cidr, strict=False) for cidr, _ in blocks}
    boundaries = {
        int(network[index])
        for network in networks.values()
        for index in (0, network.num_addresses // 2, -1)
    }
    addresses = {
        IPv4Address((boundary + offset) % 2**32)
        for boundary in boundaries
        for offset in (-1, 0, 1)
    }
    expected_matches = [
        (str(ip), cidr, country)
        for ip in addresses
        for cidr, country in blocks
        if networks[cidr].network_address < ip < networks[cidr].broadcast_address
        and str(ip)[0] == cidr[0]
    ]
    return (
        [f"{cidr},,{country}" for cidr, country in blocks],
        [*map(str, addresses), None, "", "::1"],
        expected_matches,
    )


def test_join_returns_all_matching_blocks(spark, either_route, geography_case):
    lines, ips, expected_matches = geography_case
    result = join_matching_blocks(
        create_df(spark, zip(ips), "ip string"), create_geo_blocks_df(spark, *lines)
    )
    assert_same_rows(result.select("ip", "network", "country_id"), expected_matches)


@pytest.mark.parametrize("tallied", [False, True])
def test_longest_prefix_match_breaks_ties_by_lowest_country_id(
    spark, either_route, geography_case, tallied
):
    lines, ips, expected_matches = geography_case
    ranked_matches = sorted(
        (int(cidr.split("/")[1]), -country, ip)
        for ip, cidr, country in expected_matches
    )
    best_match_by_ip = {
        ip: (-negated_country, prefix_len)
        for prefix_len, negated_country, ip in ranked_matches
    }
    ips = ips if tallied else ips + [ranked_matches[-1][2], None] * 10_000
    result = CountryIndex(create_geo_blocks_df(spark, *lines)).locate(
        create_df(spark, zip(ips), "ip string"), tallied=tallied
    )
    assert_same_rows(
        result, [(ip, *best_match_by_ip.get(ip, (None, None))) for ip in ips]
    )


def test_sql_top_countries_applies_limit_and_keeps_views_registered(spark):
    purchases = create_df(
        spark,
        [make_purchase(ip=f"10.0.{n}.1", amount=float(n)) for n in range(5)],
        "purchases",
    )
    entries = geography.parse_entries(
        geo_lines(spark, "bad,,9", *(f"10.0.{n}.0/24,,{n}" for n in range(5)))
    )
    assert sql_access.top_countries(purchases, entries, top=2).collect() == [
        (4, 4.0),
        (3, 3.0),
    ]
    assert spark.sql(
        "SELECT country_id FROM subnets WHERE ip_in_subnet('10.0.2.9', network)"
    ).collect() == [(2,)]
    assert (spark.table("purchases").count(), spark.table("subnets").count()) == (5, 6)


def test_ipv6_spend_uses_longest_prefix_match(spark, either_route):
    rng = random.Random(5)
    seed_address = int(IPv6Address("2001:db8::"))
    prefix_lengths = [*range(3, 129), 64, 64, 128, 128]
    blocks = [
        (
            IPv6Address(seed_address ^ rng.getrandbits(129 - prefix_len)),
            prefix_len,
            rng.randint(-2, 40),
        )
        for prefix_len in prefix_lengths
    ]
    networks = [
        (IPv6Network((base, prefix_len), strict=False), country)
        for base, prefix_len, country in blocks
    ]
    ips = [
        network[index] + offset
        for network, _ in networks
        for index in (0, -1)
        for offset in (-1, 0, 1)
    ]
    matches_per_ip = (
        [
            (-network.prefixlen, country)
            for network, country in networks
            if ip in network
        ]
        for ip in ips
    )
    expected = Counter(min(matches)[1] for matches in matches_per_ip if matches)

    ip_strings = [
        rng.choice([ip.compressed, ip.exploded, ip.compressed.upper()]) for ip in ips
    ]
    ip_strings += [None, "10.0.0.1", "[2001:db8::1]", "2001:db8::1 "]
    lines = [
        f"{base}/{prefix_len:03},,{country}" for base, prefix_len, country in blocks
    ]
    lines += [
        "2001:db8::/129,,-9",
        "2001:db8::,,-9",
        "2001:db8::/32/32,,-9",
        "10.0.0.0/8,,-9",
    ]
    purchases = create_df(
        spark,
        [make_purchase(ip=ip_string, amount=0.25) for ip_string in ip_strings],
        "purchases",
    )

    def compute_spend(*extra_lines):
        return ipv6_spend.spend_by_country(
            purchases, geography.parse_entries(geo_lines(spark, *lines, *extra_lines))
        )

    assert_same_rows(
        compute_spend(),
        [(country, count, count / 4) for country, count in expected.items()],
    )
    expected[99] = len(ips) - expected.total()
    assert_same_rows(
        compute_spend("::/0,,99"),
        [(country, count, count / 4) for country, count in expected.items()],
    )
