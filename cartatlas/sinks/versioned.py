"""Parquet tables with atomic commits, for clusters without a transactional table format.

Spark writes each change to a new subdirectory. A small JSON manifest per version then lists the data directories
("parts") that make up the table, so readers never see an incomplete write::

    table/_versions/0000000002.json
    table/write_id=4f.../sale_date=2024-07-01/part-....parquet

Files are never overwritten or deleted. `unused_paths` lists what a retention job may delete; manifests must be kept.
"""

import bisect
import itertools
import json
import posixpath
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartatlas.sinks.files import Folder

CommitMetadata = Mapping[str, Any]

_WRITE_PREFIX = "write_id="
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Repeated in a write directory's name once per compaction level.
_MERGED = "m"
_WRITES_PER_MERGE = 16


def _version_file_path(version: int) -> str:
    return f"_versions/{version:010d}.json"


def _find_latest_version(folder: Folder) -> int:
    """Return the latest version, or 0 if there is none. Versions are contiguous, so this takes O(log n) probes."""
    upper_bound = 1
    while folder.has(_version_file_path(upper_bound)):
        upper_bound *= 2
    return (
        bisect.bisect(
            range(upper_bound),
            False,
            lo=upper_bound // 2 + 1,
            key=lambda n: not folder.has(_version_file_path(n)),
        )
        - 1
    )


def _get_write_dir(part: str) -> str:
    return part.partition("/")[0]


class VersionedTable:
    """A snapshot of the latest table version at open time, plus any commits made through this instance.

    `notes` holds JSON metadata that is committed atomically with the data. Jobs record their progress there so
    they can restart safely. A commit raises FileExistsError if another writer has committed in the meantime.

    A new table requires a `schema` and takes an optional partition column, `split_by`. An existing table loads both
    from its manifest.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        split_by: str | None = None,
    ):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.version = _find_latest_version(self._folder)
        if self.version:
            self._state = json.loads(
                self._folder.read_text(_version_file_path(self.version))
            )
        elif schema is not None:
            schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            self._state = {
                "schema": schema.jsonValue(),
                "split_by": split_by,
                "parts": [],
                "notes": {},
            }
        else:
            raise FileNotFoundError(f"There is no table in {path}.")
        self.schema = StructType.fromJson(self._state["schema"])
        self.split_by = self._state["split_by"]

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether a committed table exists at `path`."""
        return Folder(spark, path).has(_version_file_path(1))

    @property
    def notes(self) -> CommitMetadata:
        """The merged metadata of all commits so far, with the latest value for each key."""
        return self._state["notes"]

    @property
    def parts(self) -> list[str]:
        """The data directories of this version."""
        return list(self._state["parts"])

    def parts_of(self, values: Iterable[date | int | str | None]) -> list[str]:
        """Return the parts for the given partition values."""
        partitions = {
            f"{self.split_by}={_NULL_PARTITION if value is None else value}"
            for value in values
        }
        return [part for part in self.parts if posixpath.basename(part) in partitions]

    def parts_but(self, excluded: Iterable[str]) -> list[str]:
        """Return all parts except those in `excluded`."""
        excluded = set(excluded)
        return [part for part in self.parts if part not in excluded]

    def paths(self) -> list[str]:
        """Return the full path of each part."""
        return list(map(self._full_path, self.parts))

    def read(self, parts: Sequence[str] | None = None) -> DataFrame:
        """Read this version of the table, or only the given parts."""
        parts = self.parts if parts is None else parts
        if not parts:
            return self.spark.range(0).select(
                *(F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema)
            )
        reader = self.spark.read.schema(self.schema)
        if self.split_by:
            reader = reader.option("basePath", self._folder.path)
        return reader.parquet(*map(self._full_path, parts)).select(*self.schema.names)

    def start_from(self, parquet_path: str) -> None:
        """Initialize a new, unpartitioned table as a shallow clone of an unpartitioned Parquet file or directory.

        The source is referenced, never copied or modified. It must not change while any version still references it.
        """
        if self.version == 0:
            self.commit([Folder(self.spark, parquet_path).path])

    def append(self, df: DataFrame, metadata: CommitMetadata | None = None) -> None:
        """Append `df` to the table."""
        self.commit(self.parts + self.stage(df), metadata)

    def replace(self, df: DataFrame, metadata: CommitMetadata | None = None) -> None:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        self.commit(self.stage(df), metadata)

    def replace_splits(
        self, df: DataFrame, metadata: CommitMetadata | None = None
    ) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        parts = self.stage(df)
        replaced_partitions = set(map(posixpath.basename, parts))
        self.commit(
            [
                part
                for part in self.parts
                if posixpath.basename(part) not in replaced_partitions
            ]
            + parts,
            metadata,
        )

    def merge_writes(self) -> None:
        """Compact the table so that the number of live writes stays logarithmic in the number of appends.

        Once a compaction level has sixteen writes, they are merged into one at the next level. The data is unchanged.
        """
        for level in itertools.count():
            parts = [
                part
                for part in self.parts
                if part.startswith(f"{_WRITE_PREFIX}{_MERGED * level}w")
            ]
            if len(set(map(_get_write_dir, parts))) < _WRITES_PER_MERGE:
                return
            df = self.read(parts).hint("rebalance", *filter(None, [self.split_by]))
            self.commit(self.parts_but(parts) + self.stage(df, level + 1))

    def stage(self, df: DataFrame, compaction_level: int = 0) -> list[str]:
        """Write `df` without making it visible to readers, and return the parts to pass to `commit`."""
        write_dir = f"{_WRITE_PREFIX}{_MERGED * compaction_level}w{uuid.uuid4().hex}"
        typed_df = df.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )
        typed_df.write.parquet(self._full_path(write_dir), partitionBy=self.split_by)
        if not self.split_by:
            return [write_dir]
        return [
            f"{write_dir}/{partition}"
            for partition in self._folder.names(write_dir)
            if partition.startswith(f"{self.split_by}=")
        ]

    def commit(
        self, parts: Sequence[str], metadata: CommitMetadata | None = None
    ) -> None:
        """Commit a new version consisting of exactly the given parts."""
        state = {
            **self._state,
            "parts": list(parts),
            "notes": {**self.notes, **(metadata or {})},
        }
        self._folder.create_text(
            _version_file_path(self.version + 1), json.dumps(state)
        )
        self.version += 1
        self._state = state

    def unused_paths(self) -> list[str]:
        """The subfolders that this version does not read: superseded data and writes that were never committed."""
        referenced_dirs = set(map(_get_write_dir, self.parts))
        write_dirs = (
            name for name in self._folder.names(".") if name.startswith(_WRITE_PREFIX)
        )
        return [
            self._full_path(name) for name in write_dirs if name not in referenced_dirs
        ]

    def _full_path(self, part: str) -> str:
        return f"{self._folder.path}/{part}" if part.startswith(_WRITE_PREFIX) else part


def publish(df: DataFrame, path: str, split_by: str | None = None) -> DataFrame:
    """Overwrite the versioned table at `path` with `df` and return the committed data.

    Rebalancing coalesces a small partition into one file and spreads a large one across many tasks.
    """
    table = VersionedTable(df.sparkSession, path, df.schema.toNullable(), split_by)
    table.replace(df.hint("rebalance", split_by) if split_by else df)
    return table.read()
