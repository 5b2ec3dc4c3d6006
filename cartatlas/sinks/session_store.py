"""Select a session's report store from its configuration, regardless of cluster type."""

import logging

from pyspark.sql import SparkSession

from cartatlas.sinks.jdbc import DatabaseSettings
from cartatlas.sinks.report_database import DatabaseReportStore
from cartatlas.sinks.report_folder import FolderReportStore
from cartatlas.sinks.report_store import ReportStore
from cartatlas.workspace import table_folder

logger = logging.getLogger(__name__)


def get_report_store(spark: SparkSession) -> ReportStore:
    """Return a report store for the configured database, falling back to the session's table folder."""
    if settings := DatabaseSettings.from_session(spark):
        logger.info("Reports are kept in the configured %s database", settings.product)
        return DatabaseReportStore(spark, settings)
    logger.info(
        "No database is configured, so reports are kept in %s and offered to Spark SQL",
        table_folder(spark),
    )
    return FolderReportStore(spark, table_folder(spark))
