"""Checkpointing of pipeline stages, so that an interrupted run resumes after the last completed stage."""

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartatlas.sinks.files import Folder


class StageStore:
    """Checkpoint directory for one run over the data in `source`.

    Each stage attempt writes to its own Parquet directory, then commits a small manifest that points to it. Nothing
    is overwritten, and partial output from an interrupted attempt is never read.
    """

    def __init__(self, spark: SparkSession, path: str, source: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._source = str(source).rstrip("/")

    def result(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return a stage's checkpointed output, computing it first if no earlier attempt completed."""
        manifest_file = f"{name}.json"
        if not self._folder.has(manifest_file):
            df = compute()
            attempt_dir = f"{name}-{uuid.uuid4().hex}"
            df.write.parquet(f"{self._folder.path}/{attempt_dir}")
            manifest = {
                "source": self._source,
                "part": attempt_dir,
                "schema": df.schema.jsonValue(),
            }
            self._folder.create_text(manifest_file, json.dumps(manifest))
        manifest = json.loads(self._folder.read_text(manifest_file))
        if manifest["source"] != self._source:
            raise ValueError(
                f"{self._folder.path} holds a run over other data: {manifest['source']}."
            )
        reader = self._spark.read.schema(StructType.fromJson(manifest["schema"]))
        return reader.parquet(f"{self._folder.path}/{manifest['part']}")
