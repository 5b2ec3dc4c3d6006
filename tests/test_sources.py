"""Test the purchase and geography file readers. Input lines are synthetic, and many are deliberately malformed."""

import gzip

from cartatlas.sources import geography
from cartatlas.sources.purchases import (
    parse_purchase_lines,
    read_purchase_files,
    stream_purchase_files,
    validate_purchase_lines,
)
from tests.support import GEO_HEADER, assert_same_rows, create_df, geo_lines

# Each case is (raw line, expected parsed purchase, expected validation outcome).
PURCHASE_LINES = [
    ("pot,2.5,100,Toys,10.0.0.1", ("pot", 2.5, 100, "Toys", "10.0.0.1"), "loaded"),
    ('"a, \\"b\\"",-1E1,+7,"x,y", ip ', ('a, "b"', -10.0, 7, "x,y", " ip "), "loaded"),
    ("#1 pot,1,1,,x", ("#1 pot", 1.0, 1, None, "x"), "loaded"),
    ("pot,1,1,Toys,10.0.0.1,extra", ("pot", 1.0, 1, "Toys", "10.0.0.1"), "field_count"),
    ("pot,1", ("pot", 1.0, None, None, None), "field_count"),
    (
        "good,sum,timestamp,category,ip",
        ("good", None, None, "category", "ip"),
        "bad_amount",
    ),
    ('pot,"5,20",1,Toys,x', ("pot", None, 1, "Toys", "x"), "bad_amount"),
    (",,,,", (None, None, None, None, None), "bad_amount"),
    ("pot,1,1.5,Toys,x", ("pot", 1.0, None, "Toys", "x"), "bad_time"),
    ("pot,1,0,Toys,x", ("pot", 1.0, 0, "Toys", "x"), "bad_time"),
    ('pot,1,1,Toys,""', ("pot", 1.0, 1, "Toys", None), "no_ip"),
    ("\t", ("\t", None, None, None, None), "field_count"),
    (" \t ", (" \t ", None, None, None, None), "field_count"),
    ("pot,1,1,Toys,x" + "," * 1_100_000, ("pot", 1.0, 1, "Toys", "x"), "field_count"),
    ('"pot",1,1,Toys,x' + "," * 1_100_000, ("pot", 1.0, 1, "Toys", "x"), "field_count"),
    (
        '"' + 'a,\\"' * 50_000 + '",1,1,Toys,x',
        ('a,"' * 50_000, 1.0, 1, "Toys", "x"),
        "loaded",
    ),
    ("", None, "blank"),
    ("   ", None, "blank"),
]
PURCHASES = [row for _, row, _ in PURCHASE_LINES if row]


def create_purchase_lines_df(spark, lines):
    return create_df(
        spark,
        [(line_id, "a.csv", line) for line_id, line in enumerate(lines)],
        "purchase_lines",
    )


def test_reads_directory_of_plain_and_compressed_files(spark, tmp_path):
    lines = [line for line, _, _ in PURCHASE_LINES]
    (tmp_path / "unix.csv").write_text("\n".join(lines))
    (tmp_path / "windows.csv.gz").write_bytes(
        gzip.compress("\r\n".join(lines).encode())
    )
    assert_same_rows(read_purchase_files(spark, str(tmp_path / "unix.csv")), PURCHASES)
    assert_same_rows(read_purchase_files(spark, str(tmp_path)), PURCHASES * 2)


def test_streaming_reader_matches_batch_reader(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "a.csv").write_text(
        "\n".join(line for line, _, _ in PURCHASE_LINES)
    )
    writer = stream_purchase_files(spark, str(tmp_path / "inbox")).writeStream.trigger(
        availableNow=True
    )
    writer.start(
        str(tmp_path / "out"), checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert_same_rows(spark.read.parquet(str(tmp_path / "out")), PURCHASES)


def test_archived_lines_parse_like_files_and_report_first_validation_failure(spark):
    lines = create_purchase_lines_df(spark, [line for line, _, _ in PURCHASE_LINES])
    assert_same_rows(parse_purchase_lines(lines).drop("line_id"), PURCHASES)
    outcomes = validate_purchase_lines(lines).select("line_text", "outcome")
    assert_same_rows(outcomes, [(line, outcome) for line, _, outcome in PURCHASE_LINES])


def test_malformed_lines_produce_one_row_each(spark, tmp_path):
    malformed_lines = [
        '"open,1,1,Toys,x',
        'a"b,NaN,1,Toys,x',
        '"a"b"c",1e999, 1 ,Toys,x',
        '"',
        "\\",
        "a\x00b,1",
        "," * 30_000,
    ]
    (tmp_path / "broken.csv").write_text("\n".join(malformed_lines))
    assert len(read_purchase_files(spark, str(tmp_path)).collect()) == len(
        malformed_lines
    )
    assert len(
        parse_purchase_lines(create_purchase_lines_df(spark, malformed_lines)).collect()
    ) == len(malformed_lines)


def test_geography_reader_preserves_line_order_across_input_splits(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "10",
        }
    )
    lines = [GEO_HEADER, *(f"10.0.{i}.0/24,,{i}" for i in range(200))]
    (tmp_path / "a.csv").write_text("\n".join(lines[:3]))
    (tmp_path / "b.csv").write_text("\n".join(lines[3:]))
    result = geography.read_geography_files(spark, str(tmp_path))
    assert [row.line_text for row in result.orderBy("line_id").collect()] == lines


def test_first_line_is_treated_as_header_even_if_valid_block(spark):
    lines = create_df(
        spark,
        [(9, "10.0.0.0/8,,1"), (-3, "10.0.0.0/8,,1"), (4, "11.0.0.0/8,,2")],
        "geo_lines",
    )
    assert_same_rows(geography.parse_entries(lines).select("line_id"), [(4,)])
    assert_same_rows(
        geography.rejected_lines(lines).select("line_id", "reason"),
        [(9, "header"), (-3, "header")],
    )


def test_entries_keep_invalid_networks_and_blocks_clear_host_bits(spark):
    lines = geo_lines(
        spark, "10.0.0.77/24,7,+05,,1", "::/0,x,-1,,,1", "10.0.0.0/8,7, 5"
    )
    assert_same_rows(
        geography.parse_entries(lines),
        [
            (1, "10.0.0.77/24", 5, 7, True, False, 24, 10 << 24, (10 << 24) + 255),
            (2, "::/0", -1, None, False, True, None, None, None),
        ],
    )
    assert geography.parse_blocks(lines).count() == 1
    assert_same_rows(
        geography.parse_blocks(lines, geography.USED_COUNTRY).select(
            "line_id", "country_id"
        ),
        [(1, 7), (3, 7)],
    )
