"""Load geography releases into a catalog table, a lookup index, or an SCD Type 2 history of IP range countries."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartatlas.operators.subnet_index import (
    CountryIndex,
    StoredCountryIndex,
    build_country_buckets,
)
from cartatlas.plans.networks import distinct_ranges
from cartatlas.sinks.catalog import StagedTableLoad
from cartatlas.sinks.versioned import VersionedTable, publish
from cartatlas.sources import geography
from cartatlas.workspace import table_folder

BLOCKS_TABLE = "geo_blocks"


def stage_blocks_table(lines: DataFrame, folder: str | None = None) -> StagedTableLoad:
    """Stage a release as the next version of ``geo_blocks``, by default in the session's table folder."""
    columns = (
        "line_id",
        "network",
        "country_id",
        "prefix_len",
        "first_addr",
        "last_addr",
    )
    folder = folder or f"{table_folder(lines.sparkSession)}/{BLOCKS_TABLE}"
    return StagedTableLoad(
        geography.parse_entries(lines).select(*columns), BLOCKS_TABLE, folder
    )


def load_blocks_table(lines: DataFrame, folder: str | None = None) -> DataFrame:
    """Publish a release as a catalog table for SQL queries, fully overwriting any previous load."""
    return stage_blocks_table(lines, folder).publish()


def load_geography_file(spark: SparkSession, path: str) -> DataFrame:
    """Load a geography file, or a directory of part files, into the persistent ``geo_blocks`` table."""
    return load_blocks_table(geography.read_geography_files(spark, path))


def store_country_index(blocks: DataFrame, folder: str) -> None:
    """Resolve a release's overlapping ranges once and persist the index, fully overwriting any previous one."""
    publish(build_country_buckets(blocks), folder)


def read_country_index(spark: SparkSession, folder: str) -> CountryIndex:
    """Read the latest index written to `folder` by this or any earlier session."""
    return StoredCountryIndex(VersionedTable(spark, folder).read())


def _make_version_struct(
    country_id: Column, valid_from: Column, valid_to: Column, change_kind: Column
) -> Column:
    return F.struct(
        country_id.alias("country_id"),
        valid_from.alias("valid_from"),
        valid_to.alias("valid_to"),
        change_kind.alias("change_kind"),
    )


class RangeHistory:
    """SCD Type 2 history of each IP range's country. Rows with a null `valid_to` form the current release.

    `change_kind` records the result of the last merge that compared the row: "same", "added", "removed", or
    "moved_from" and "moved_to" for the old and new rows of a range that changed country.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = "first_addr bigint, prefix_len int, country_id int, valid_from date, valid_to date, change_kind string"
        self.table = VersionedTable(spark, folder, schema)

    def start_with(self, blocks: DataFrame) -> None:
        """Initialize a new history with a baseline release, treated as having always been valid."""
        if self.table.version == 0:
            null_columns = dict.fromkeys(
                ("valid_from", "valid_to", "change_kind"), F.lit(None)
            )
            self.table.replace(distinct_ranges(blocks).withColumns(null_columns))

    def merge(self, blocks: DataFrame, effective_date: date) -> None:
        """Merge a full release snapshot as of `effective_date`, skipping dates that were already merged."""
        merged_dates = self.table.notes.get("merged_dates", [])
        if effective_date.isoformat() in merged_dates:
            return
        if merged_dates and effective_date.isoformat() < merged_dates[-1]:
            raise ValueError(
                f"The history already holds the later release of {merged_dates[-1]}."
            )

        old = F.col("country_id")
        new = F.col("new_country_id")
        as_of = F.lit(effective_date.isoformat()).cast("date")
        has_changed = ~old.eqNullSafe(new)
        change_kind = (
            F.when(~has_changed, "same")
            .when(new.isNull(), "removed")
            .otherwise("moved_from")
        )
        old_version = _make_version_struct(
            old, F.col("valid_from"), F.when(has_changed, as_of), change_kind
        )
        new_version = _make_version_struct(
            F.when(has_changed, new),
            as_of,
            F.lit(None),
            F.when(old.isNull(), "added").otherwise("moved_to"),
        )

        history = self.table.read()
        release = distinct_ranges(blocks).withColumnRenamed(
            "country_id", "new_country_id"
        )
        merged_rows = (
            history.filter(F.isnull("valid_to"))
            .join(release, ["first_addr", "prefix_len"], "full")
            .select(
                "first_addr", "prefix_len", F.inline(F.array(old_version, new_version))
            )
            .filter(F.isnotnull("country_id"))
        )
        expired_rows = history.filter(F.isnotnull("valid_to"))
        self.table.replace(
            merged_rows.unionByName(expired_rows),
            {"merged_dates": [*merged_dates, effective_date.isoformat()]},
        )
