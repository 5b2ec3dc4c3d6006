"""SparkSession setup with default configuration for this library's jobs."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

from cartatlas.sinks.catalog import register_stored_tables
from cartatlas.workspace import TABLE_FOLDER_SETTING

# These settings only affect performance, cleanup and verbosity, not query results.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, spark-submit sets it.

    If a table folder is configured, tables stored there by earlier sessions are registered in the catalog.
    """
    conf = (
        SparkConf()
        .setAppName("cartatlas")
        .setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    )
    if master:
        conf.setMaster(master)
    spark = SparkSession.builder.config(conf=conf).getOrCreate()
    if folder := spark.conf.get(TABLE_FOLDER_SETTING, None):
        register_stored_tables(spark, folder)
    return spark
