"""Register versioned tables in the Spark catalog.

A Hive metastore persists registrations, but Spark's default in-memory catalog loses them when the application exits.
Each table therefore records its registration type in its commit metadata, so `register_stored_tables` can restore
the same names in a later session without touching any data.
"""

from pyspark.sql import DataFrame, SparkSession

from cartatlas.sinks.files import Folder
from cartatlas.sinks.versioned import VersionedTable

# Commit metadata: AS_TABLE if the table always consists of a single write, AS_VIEW if it may span several.
AS_TABLE = {"offered_as": "table"}
AS_VIEW = {"offered_as": "view"}


def _check_external_table(spark: SparkSession, name: str) -> bool:
    """Return whether the table exists; raise ValueError if it exists but is not external."""
    exists = spark.catalog.tableExists(name)
    if exists and spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(
            f"{name} exists and is not an external table, so it is not safe to replace."
        )
    return exists


def register_table(table: VersionedTable, name: str) -> None:
    """Atomically point `name` at the table's current version, so the catalog entry is never missing."""
    spark, paths = table.spark, table.paths()
    if AS_VIEW.items() <= table.notes.items():
        columns = ", ".join(f"`{column}`" for column in table.schema.names)
        selects = (
            f"SELECT {columns} FROM parquet.`{path.replace('`', '``')}`"
            for path in paths
        )
        spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS {' UNION ALL '.join(selects)}")
    elif _check_external_table(spark, name):
        location = paths[0].replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) SET LOCATION '{location}'",
            args={"name": name},
        )
    else:
        spark.catalog.createTable(
            name, path=paths[0], source="parquet", schema=table.schema
        )


class StagedTableLoad:
    """A staged overwrite of the external table `name`. Data is written immediately but hidden until `publish`."""

    def __init__(self, df: DataFrame, name: str, folder: str):
        _check_external_table(df.sparkSession, name)
        self._name = name
        self._table = VersionedTable(df.sparkSession, folder, df.schema.toNullable())
        self._parts = self._table.stage(df)

    def publish(self) -> DataFrame:
        """Commit the overwrite and return the table. Running queries can still read the previous version's files."""
        self._table.commit(self._parts, AS_TABLE)
        register_table(self._table, self._name)
        return self._table.spark.table(self._name)


def register_stored_tables(spark: SparkSession, folder: str) -> None:
    """Register the tables stored in `folder` by earlier sessions, using subfolder names as table names."""
    for name in Folder(spark, folder).names("."):
        if VersionedTable.exists(spark, f"{folder}/{name}"):
            table = VersionedTable(spark, f"{folder}/{name}")
            if AS_TABLE.keys() <= table.notes.keys():
                register_table(table, name)
