"""Report tables in a relational database.

Spark's JDBC writer commits per task, so a failed job leaves a partial write and a retried task can insert duplicates.
Executors therefore write to a staging table. A single database transaction then deduplicates the rows by `place`,
inserts them into the report table, which assigns the ids, and records the commit receipt.
"""

import hashlib
from collections.abc import Iterator
from contextlib import AbstractContextManager, closing, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartatlas.sinks.jdbc import Connection, DatabaseSettings
from cartatlas.sinks.report_store import CommitReceipt, ReportStore, ReportTable
from cartatlas.sinks.row_changes import (
    DELETE,
    INSERT,
    UPDATE,
    ChangeCounts,
    collapse_updates_and_deletes,
)

RECEIPTS_TABLE = "sales_report_runs"
_RECEIPT_COLUMNS = (
    "run_id VARCHAR(128) NOT NULL, report_table VARCHAR(64) NOT NULL, attempt INTEGER NOT NULL, "
    "first_id BIGINT NOT NULL, last_id BIGINT NOT NULL, PRIMARY KEY (run_id, report_table)"
)
BATCHES_TABLE = "sales_report_batches"
_BATCH_COLUMNS = (
    "batch_id VARCHAR(128) NOT NULL, report_table VARCHAR(64) NOT NULL, inserted BIGINT NOT NULL, "
    "updated BIGINT NOT NULL, deleted BIGINT NOT NULL, PRIMARY KEY (batch_id, report_table)"
)

# Integer codes for the staging table's `kind` column.
_KIND_CODES = {INSERT: 0, UPDATE: 1, DELETE: 2}

# DataFrame column name -> database column name, where they differ.
_DATABASE_COLUMN_NAMES = {"total": "sum"}

_STANDARD_TYPES = {
    "id": "BIGINT GENERATED BY DEFAULT AS IDENTITY",
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
}
_MYSQL_TYPES = {**_STANDARD_TYPES, "id": "BIGINT AUTO_INCREMENT", "string": "LONGTEXT"}
_TYPES_BY_PRODUCT = {
    "derby": {**_STANDARD_TYPES, "string": "CLOB"},
    "postgresql": {**_STANDARD_TYPES, "string": "TEXT"},
    "mysql": _MYSQL_TYPES,
    "mariadb": _MYSQL_TYPES,
}


class DatabaseReportStore(ReportStore):
    """Report store backed by MySQL, MariaDB, PostgreSQL or Derby. Missing tables are created automatically."""

    def __init__(self, spark: SparkSession, settings: DatabaseSettings):
        if settings.product not in _TYPES_BY_PRODUCT:
            raise ValueError(
                f"Unsupported database {settings.product!r}; use one of {sorted(_TYPES_BY_PRODUCT)}."
            )
        self._spark = spark
        self._settings = settings
        with self._connect() as connection:
            for name, columns in (
                (RECEIPTS_TABLE, _RECEIPT_COLUMNS),
                (BATCHES_TABLE, _BATCH_COLUMNS),
            ):
                if not connection.has_table(name):
                    connection.execute(f"CREATE TABLE {name} ({columns})")

    def _connect(self) -> AbstractContextManager[Connection]:
        return closing(Connection(self._spark, self._settings))

    def _create_if_missing(self, connection: Connection, table: ReportTable) -> None:
        if not connection.has_table(table.name):
            types = _TYPES_BY_PRODUCT[self._settings.product]
            columns = zip(
                _quoted_columns(connection, table), table.columns.values(), strict=True
            )
            definitions = ", ".join(
                f"{name} {types[data_type]}" for name, data_type in columns
            )
            connection.execute(
                f"CREATE TABLE {table.name} (id {types['id']} PRIMARY KEY, {definitions})"
            )

    @contextmanager
    def staged(
        self, table: ReportTable, df: DataFrame, run_id: str, *extra_bigint_cols: str
    ) -> Iterator[str]:
        """Write `df` to a staging table, yield its name and drop it on exit.

        The name is derived from the run id, so a restart replaces any staging table left by a killed attempt.
        """
        name = (
            "staged_"
            + hashlib.sha256(f"{table.name} {run_id}".encode()).hexdigest()[:32]
        )
        staging = ReportTable(
            name,
            {**dict.fromkeys(("place", *extra_bigint_cols), "bigint"), **table.columns},
        )
        with self._connect() as connection:
            if connection.has_table(staging.name):
                connection.execute(f"DROP TABLE {staging.name}")
            self._create_if_missing(connection, table)
            self._create_if_missing(connection, staging)
        try:
            writer = (
                df.select(*staging.columns)
                .withColumnsRenamed(_DATABASE_COLUMN_NAMES)
                .write
            )
            writer.format("jdbc").options(
                **self._settings.spark_options(), dbtable=staging.name
            ).mode("append").save()
            yield staging.name
        finally:
            with self._connect() as connection:
                connection.execute(f"DROP TABLE {staging.name}")

    def publish(
        self, table: ReportTable, batch: str, run_id: str, attempt: int
    ) -> CommitReceipt:
        with self._connect() as connection, connection.transaction():
            columns = ", ".join(_quoted_columns(connection, table))
            sequence_col = connection.quoted("place")
            [max_id_before] = connection.execute(f"SELECT MAX(id) FROM {table.name}")
            connection.execute(
                f"INSERT INTO {table.name} ({columns}) SELECT {columns} FROM {_deduplicate_staged_sql(batch, sequence_col)} ORDER BY {sequence_col}"
            )
            [max_id_after] = connection.execute(f"SELECT MAX(id) FROM {table.name}")
            receipt = CommitReceipt(attempt, max_id_before + 1, max_id_after)
            values = (
                run_id,
                table.name,
                receipt.attempt,
                receipt.first_id,
                receipt.last_id,
            )
            connection.execute(
                f"INSERT INTO {RECEIPTS_TABLE} VALUES (?, ?, ?, ?, ?)", *values
            )
        return receipt

    def apply(
        self, table: ReportTable, requests: DataFrame, batch_id: str
    ) -> ChangeCounts:
        query = f"SELECT inserted, updated, deleted FROM {BATCHES_TABLE} WHERE batch_id = ? AND report_table = ?"
        with self._connect() as connection:
            if counts := connection.execute(query, batch_id, table.name):
                return ChangeCounts(*counts)
        with self.staged(
            table, _net_changes(table, requests), f"batch {batch_id}", "target", "kind"
        ) as staging_table:
            with self._connect() as connection, connection.transaction():
                counts = _apply_staged_changes(connection, table, staging_table)
                connection.execute(
                    f"INSERT INTO {BATCHES_TABLE} VALUES (?, ?, ?, ?, ?)",
                    batch_id,
                    table.name,
                    *counts,
                )
        return ChangeCounts(*counts)

    def receipt(self, table: ReportTable, run_id: str) -> CommitReceipt | None:
        query = f"SELECT attempt, first_id, last_id FROM {RECEIPTS_TABLE} WHERE run_id = ? AND report_table = ?"
        with self._connect() as connection:
            row = connection.execute(query, run_id, table.name)
        return CommitReceipt(*row) if row else None

    def read(
        self, table: ReportTable, receipt: CommitReceipt | None = None
    ) -> DataFrame:
        if receipt:
            min_id, max_id = receipt.first_id, receipt.last_id
        else:
            with self._connect() as connection:
                self._create_if_missing(connection, table)
                min_id, max_id = connection.execute(
                    f"SELECT MIN(id), MAX(id) FROM {table.name}"
                )
        reader = self._spark.read.format("jdbc").options(
            **self._settings.spark_options(), dbtable=table.name
        )
        df = reader.options(
            partitionColumn="id", lowerBound=min_id, upperBound=max_id + 1
        ).load()
        columns = (
            F.col(_DATABASE_COLUMN_NAMES.get(name, name)).alias(name)
            for name in ("id", *table.columns)
        )
        return df.filter(F.col("id").between(min_id, max_id)).select(*columns)


def _quoted_columns(connection: Connection, table: ReportTable) -> list[str]:
    return [
        connection.quoted(_DATABASE_COLUMN_NAMES.get(name, name))
        for name in table.columns
    ]


def _deduplicate_staged_sql(staging_table: str, sequence_col: str) -> str:
    """Build a SQL table expression for the staged rows that excludes duplicates from task retries."""
    return f"{staging_table} AS staged JOIN (SELECT MIN(id) AS id FROM {staging_table} GROUP BY {sequence_col}) AS once ON staged.id = once.id"


def _net_changes(table: ReportTable, requests: DataFrame) -> DataFrame:
    """Return one row per insert and one per updated or deleted id."""
    kind = F.col("request_kind")
    updates_and_deletes = collapse_updates_and_deletes(
        requests.filter(kind.isin(UPDATE, DELETE)), ["request_id", *table.columns]
    ).select(
        "latest.*",
        F.col("id").alias("target"),
        F.when(F.col("is_deleted"), _KIND_CODES[DELETE])
        .otherwise(_KIND_CODES[UPDATE])
        .alias("kind"),
    )
    inserts = requests.filter(kind == INSERT).selectExpr(
        "request_id", *table.columns, f"{_KIND_CODES[INSERT]} AS kind"
    )
    return updates_and_deletes.unionByName(
        inserts, allowMissingColumns=True
    ).withColumnRenamed("request_id", "place")


def _apply_staged_changes(
    connection: Connection, table: ReportTable, staging_table: str
) -> list[int]:
    """Apply staged changes and return the insert, update and delete counts.

    Updated rows are deleted and reinserted because UPDATE join syntax is not portable across databases.
    """
    columns = ", ".join(_quoted_columns(connection, table))
    sequence_col, target_col, kind_col = map(
        connection.quoted, ("place", "target", "kind")
    )
    from_clauses = {
        kind: f"FROM {_deduplicate_staged_sql(staging_table, sequence_col)} WHERE {kind_col} = {code}"
        for kind, code in _KIND_CODES.items()
    }
    target_exists = f"EXISTS (SELECT 1 FROM {table.name} WHERE {table.name}.id = {staging_table}.{target_col})"
    connection.execute(
        f"DELETE FROM {staging_table} WHERE {kind_col} <> {_KIND_CODES[INSERT]} AND NOT {target_exists}"
    )
    connection.execute(
        f"INSERT INTO {table.name} ({columns}) SELECT {columns} {from_clauses[INSERT]} ORDER BY {sequence_col}"
    )
    connection.execute(
        f"DELETE FROM {table.name} WHERE id IN (SELECT {target_col} FROM {staging_table})"
    )
    connection.execute(
        f"INSERT INTO {table.name} (id, {columns}) SELECT {target_col}, {columns} {from_clauses[UPDATE]}"
    )
    return [
        connection.execute(f"SELECT COUNT(*) {from_clause}")[0]
        for from_clause in from_clauses.values()
    ]
