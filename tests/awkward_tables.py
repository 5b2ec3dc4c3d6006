"""A small edge-case dataset with many ties, boundary values, nulls and extreme values.

All data is synthetic, including the deliberately malformed lines and IP addresses.
"""

import math
import random
from datetime import datetime, timedelta
from ipaddress import IPv4Address

from tests.support import GEO_HEADER, NEW_YEAR_TS

_DAY = 86_400
_GOODS = [
    None,
    "",
    " pot",
    "pot",
    "Pot",
    'tray 9" wide',
    "cups, set of 4",
    "～",
    "\U0001f375",
    "x" * 3000,
]
_GOODS += [f"lamp {number}" for number in range(12)]
_CATEGORIES = [
    None,
    "",
    " ",
    "Café",
    "CAFÉ ",
    "Toys",
    "toys",
    "Kitchen, dining",
    "～",
    "\U0001f375",
    "a",
    "b",
]
_AMOUNTS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -19.99,
    0.1,
    0.2,
    0.7,
    1.0,
    1.0,
    20.0,
    20.01,
    0.0041,
    5e9,
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    -1,
    1,
    4_102_444_799,
    4_102_444_800,
    NEW_YEAR_TS * 1000,
    -(2**63),
    2**63 - 1,
]
_BAD_IPS = [
    None,
    "",
    "unknown",
    "10.0.0",
    "10.0.0.256",
    " 10.0.0.1",
    "10.0.0.1\n",
    "10.0.0.1:80",
    "10.0.0.７",
    "::1",
]
_EVENT_GAPS = [0, 0, 1, 5, 59, 60, 900, 1799, 1800, 1801, 3600, 9 * _DAY]
_ARRIVAL_DELAYS = [
    -1,
    0,
    0,
    30,
    600,
    3000,
    40_000,
    _DAY,
    _DAY + 1,
    7 * _DAY,
    7 * _DAY + 1,
]
_COUNTRIES = [
    "5",
    "+5",
    "005",
    "-7",
    "0",
    "9",
    "10",
    "100",
    "2147483647",
    "-2147483648",
    *map(str, range(20, 26)),
]
_BAD_GEO_LINES = [
    GEO_HEADER,
    "",
    "10.0.0.0/8,1",
    "10.0.0.0/8,1,",
    "10.0.0.0/8,1, 5",
    '10.0.0.0/8,1,"5"',
    "10.0.0.0/8,1,2147483648",
    "10.0.0.0/8,1,5.0",
    ",1,5",
    "10.0.0.0/33,1,5",
    "10.0.0.0/0008,1,5",
    "10.0.0.0,1,5",
    "10.0.300.0/24,1,5",
    "2001:db8::/32,1,5",
]
_BAD_PURCHASE_LINES = [
    "",
    "   ",
    ",,,,",
    "pot",
    "good,sum,timestamp,category,ip",
    f'pot,"5,20",{NEW_YEAR_TS},Toys,10.0.0.1',
    f"pot,5d,{NEW_YEAR_TS},Toys,10.0.0.1",
    f"pot,0x10,{NEW_YEAR_TS},Toys,10.0.0.1",
    f"pot,+1.5e1,+{NEW_YEAR_TS},Toys,10.0.0.1,mobile",
    f"#1 pot,.5,{NEW_YEAR_TS}.5,Toys,10.0.0.1",
    f"pot,5.,{2**63},Toys,10.0.0.1",
    f'"pot","2","{NEW_YEAR_TS}","",""',
    f"back\\slash,2,{NEW_YEAR_TS},Toys,10.0.0.1,",
]
_BASE_ADDRESSES = [
    "0.0.0.0",
    "9.255.255.128",
    "10.0.0.0",
    "10.0.255.128",
    "99.255.255.128",
    "255.255.255.0",
]


def _format_ip(rng: random.Random, addr: int) -> str:
    ip = str(IPv4Address(min(max(addr, 0), 2**32 - 1)))
    return (
        ".".join(octet.zfill(3) for octet in ip.split("."))
        if rng.random() < 0.15
        else ip
    )


def _generate_networks(rng: random.Random) -> list[tuple[int, int]]:
    prefix_lengths = [
        0,
        1,
        5,
        7,
        8,
        12,
        15,
        16,
        17,
        18,
        19,
        23,
        *rng.choices(range(24, 33), k=70),
    ]
    networks = [
        (int(IPv4Address(rng.choice(_BASE_ADDRESSES))) + rng.randrange(256), prefix_len)
        for prefix_len in prefix_lengths
    ]
    return networks if rng.random() < 0.5 else networks[2:]


def _generate_geo_line(rng: random.Random, base_addr: int, prefix_len: int) -> str:
    flags = rng.choice(
        [",,0,0", ",,0,0", ",,1,0", ",,0,1", ",,1,1,more", ",,01, 1", ""]
    )
    network = f"{_format_ip(rng, base_addr)}/{prefix_len:0{rng.randint(1, 3)}}"
    return (
        f"{network},{rng.choice(['', '3', '+4', 'x'])},{rng.choice(_COUNTRIES)}{flags}"
    )


def _generate_release(rng: random.Random, lines: list[str]) -> list[tuple]:
    """Return shuffled lines with non-contiguous IDs. The first line, treated as the header, looks like a valid block."""
    body_lines = [*lines, *rng.sample(lines, 10), *_BAD_GEO_LINES]
    rng.shuffle(body_lines)
    numbered_lines = [
        (3 * position - 5, line)
        for position, line in enumerate([lines[-1], *body_lines])
    ]
    return rng.sample(numbered_lines, len(numbered_lines))


def _generate_ips(
    rng: random.Random, networks: list[tuple[int, int]]
) -> list[str | None]:
    ips = [*_BAD_IPS, "2001:DB8::7", "2001:0db8:0:0:0:0:0:7"]
    for base_addr, prefix_len in networks:
        size = 2 ** (32 - prefix_len)
        first_addr = base_addr - base_addr % size
        offsets = rng.sample([-1, 0, 1, size // 2, size - 2, size - 1, size], 3)
        ips += [_format_ip(rng, first_addr + offset) for offset in offsets]
    return ips


def _generate_purchases(rng: random.Random, ips: list[str | None]) -> list[tuple]:
    """Generate visits for every IP, a hot-key gateway IP with a third of the rows, and bursts that span midnight."""
    visits = [(ip, rng.randint(1, 6), _EVENT_GAPS) for ip in ips]
    visits += [("10.0.0.77", 12, _EVENT_GAPS)] * 40 + [
        (ip, 14, [0, 5, 6, 7, 9]) for ip in rng.sample(ips, 8)
    ]
    rows = []
    for ip, event_count, event_gaps in visits:
        ts = (
            NEW_YEAR_TS
            + rng.choice([1, 2, 31, 60, 69, 91, 92, 150, 152]) * _DAY
            - rng.choice([0, 1, 30, 1800])
        )
        for _ in range(event_count):
            event_ts = rng.choice(_EDGE_CASE_TIMESTAMPS) if rng.random() < 0.05 else ts
            event = (
                rng.choice(_GOODS),
                rng.choice(_AMOUNTS),
                event_ts,
                rng.choice(_CATEGORIES),
                ip,
            )
            for _ in range(rng.choice([1, 1, 1, 1, 2])):
                rows.append(
                    (
                        *event,
                        datetime(1970, 1, 1)
                        + timedelta(seconds=ts + rng.choice(_ARRIVAL_DELAYS)),
                    )
                )
            ts += rng.choice(event_gaps)
    for chain_index in range(24):
        ts, received_at = NEW_YEAR_TS + chain_index, datetime(2024, 1, 1, 1)
        rows += [
            (f"chain {chain_index * 7 % 24}", 1.0, ts, "Toys", ip, received_at)
            for ip in ("10.0.0.200", "10.0.0.201")
        ]
    return rows


def _to_csv_line(event: tuple) -> str:
    missing_mask = [
        value is None or isinstance(value, float) and not math.isfinite(value)
        for value in event
    ]
    fields = [
        "" if is_missing else str(value).strip("\n")
        for value, is_missing in zip(event, missing_mask, strict=True)
    ]
    return ",".join(
        '"' + field.replace('"', '\\"') + '"' if set(field) & set(',"') else field
        for field in fields
    )


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate all nine tables as lists of rows, keyed by table name."""
    rng = random.Random(seed)
    networks = _generate_networks(rng)
    geo_lines = [_generate_geo_line(rng, *network) for network in networks]
    next_geo_lines = rng.sample(geo_lines, 50) + [
        _generate_geo_line(rng, *network)
        for network in rng.sample(networks + _generate_networks(rng), 30)
    ]
    ips = _generate_ips(rng, networks)
    purchases = _generate_purchases(rng, ips)
    incoming_purchases = rng.choices(purchases, k=60) + rng.sample(
        _generate_purchases(rng, ips), 400
    )
    purchase_lines = [
        _to_csv_line(row[:5]) for row in incoming_purchases
    ] + _BAD_PURCHASE_LINES * 2
    ids = [-(2**63), 0, *rng.sample(range(1, 4000), 2400), 2**62]
    requested_ids = [None, 0, -5, *rng.sample(ids, 40)]
    sales_counts = [None, 0, 7, 999, 1000, 2**40]
    request_kinds = [
        "find",
        "delete",
        "update",
        "update",
        "update",
        "insert",
        "UPDATE",
        None,
    ]

    def generate_product() -> tuple:
        return rng.choice(_CATEGORIES), rng.choice(_GOODS[:9]), rng.choice(sales_counts)

    return {
        "purchases": purchases,
        "purchase_lines": [
            (2 * number, f"file{number % 3}.csv", line)
            for number, line in enumerate(purchase_lines)
        ],
        "geo_lines": _generate_release(rng, geo_lines),
        "geo_next_lines": _generate_release(rng, next_geo_lines),
        "countries": [
            ("5", "Aland", "North"),
            ("-7", "Aland", None),
            ("09", "Padded", "South"),
            ("10", None, "South"),
        ],
        "stored_category_sales": [
            (n, rng.choice([*_CATEGORIES[:8], "Pagers"]), rng.choice(sales_counts))
            for n in range(30)
        ],
        "stored_product_sales": [(row_id, *generate_product()) for row_id in ids],
        "stored_country_totals": [
            (n, rng.choice([None, "", *_COUNTRIES]), rng.choice(_AMOUNTS))
            for n in range(60)
        ],
        "row_requests": [
            (
                7 * n - 50,
                rng.choice(request_kinds),
                rng.choice(requested_ids),
                *generate_product(),
            )
            for n in range(160)
        ],
    }
