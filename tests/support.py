"""Helpers for building small tables and comparing results."""

import itertools
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from cartatlas.sinks.versioned import VersionedTable
from cartatlas.sources import geography
from cartatlas.sources.tables import SCHEMAS, table_path

GEO_HEADER = "network,used,registered,represented,is_proxy,is_satellite"
NEW_YEAR_TS = 1_704_067_200

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def _to_arrow_table(rows: Sequence[tuple], schema: str) -> pa.Table:
    fields = [field.split() for field in schema.split(",")]
    columns = {
        name: pa.array([row[i] for row in rows], _ARROW_TYPES[dtype])
        for i, (name, dtype) in enumerate(fields)
    }
    return pa.table(columns)


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples. `schema` is a table name in `SCHEMAS` or a flat DDL string."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(_to_arrow_table(list(rows), schema), schema)


def make_purchase(
    good="kettle",
    amount=1.0,
    event_ts=NEW_YEAR_TS,
    category="Kitchen",
    ip="10.0.0.1",
    received_at=None,
):
    """Build a row for the purchases table."""
    return (
        good,
        amount,
        event_ts,
        category,
        ip,
        received_at or datetime(2024, 1, 1, 0, 59, 59),
    )


def geo_lines(spark: SparkSession, *lines: str) -> DataFrame:
    """Create a raw geo release DataFrame with a header followed by the given lines."""
    return create_df(spark, enumerate([GEO_HEADER, *lines]), "geo_lines")


def create_geo_blocks_df(spark: SparkSession, *lines: str) -> DataFrame:
    """Parse the given geo release lines into a DataFrame of network blocks."""
    return geography.parse_blocks(geo_lines(spark, *lines))


def write_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write every source table as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
            )
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


@contextmanager
def stopping(
    before_commit: int | None = None, after_commit: int | None = None
) -> Iterator[None]:
    """Inject and expect a failure just before or after the enclosed job's n-th commit to a versioned table."""
    original_commit = VersionedTable.commit
    commit_counter = itertools.count(1)

    def failing_commit(*args):
        commit_number = next(commit_counter)
        if commit_number != before_commit:
            original_commit(*args)
        if commit_number in (before_commit, after_commit):
            raise RuntimeError("stopped on purpose")

    with patch.object(VersionedTable, "commit", failing_commit), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def _normalize_value(value):
    """Recursively convert rows, structs and lists to tuples, and normalize NaN and signed zero."""
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else value + 0.0
    return value


def _is_close(actual, expected) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match in any order, including duplicates. Doubles are compared with a small tolerance."""
    actual, expected = (
        sorted(
            map(
                _normalize_value,
                rows.collect() if isinstance(rows, DataFrame) else rows,
            ),
            key=repr,
        )
        for rows in (actual, expected)
    )
    differences = [
        pair for pair in zip(actual, expected, strict=False) if not _is_close(*pair)
    ]
    assert (
        not differences
    ), f"{len(differences)} rows differ, first (actual, expected): {differences[0]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
