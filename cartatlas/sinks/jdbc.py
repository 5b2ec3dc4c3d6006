"""Database settings and a connection wrapper for statements that Spark's JDBC data source cannot execute."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

SETTINGS_PREFIX = "spark.cartatlas.jdbc."


@dataclass(frozen=True)
class DatabaseSettings:
    """JDBC connection settings. The JAR containing `driver_class` must be passed to spark-submit."""

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    driver_class: str | None = None
    max_connections: int = 5

    @classmethod
    def from_session(cls, spark: SparkSession) -> "DatabaseSettings | None":
        """Return the session's ``spark.cartatlas.jdbc.*`` settings, or None if no URL is configured."""
        url, user, password, driver_class, max_connections = (
            spark.conf.get(SETTINGS_PREFIX + name, None)
            for name in ("url", "user", "password", "driverClass", "maxConnections")
        )
        return (
            cls(
                url,
                user,
                password,
                driver_class,
                int(max_connections or cls.max_connections),
            )
            if url
            else None
        )

    @classmethod
    def in_process(cls, spark: SparkSession, name: str) -> "DatabaseSettings":
        """Return settings for an embedded in-memory Derby database, private to this JVM (local mode only)."""
        system = spark.sparkContext._jvm.java.lang.System
        # Derby would otherwise leave a log file in the working directory.
        system.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(f"jdbc:derby:memory:{name};create=true")

    @property
    def product(self) -> str:
        """The database type from the JDBC URL, such as "mysql"."""
        return self.url.split(":")[1]

    def credentials(self) -> dict[str, str]:
        """Return the user and password properties, omitting any that are unset."""
        return {
            name: value
            for name, value in (("user", self.user), ("password", self.password))
            if value
        }

    def spark_options(self) -> dict[str, str]:
        """Return the options for Spark's JDBC reader and writer."""
        # Derby's identity columns time out under concurrent inserts.
        num_connections = 1 if self.product == "derby" else self.max_connections
        options = {
            "url": self.url,
            "numPartitions": str(num_connections),
            **self.credentials(),
        }
        return (
            {**options, "driver": self.driver_class} if self.driver_class else options
        )


class Connection:
    """An open JDBC connection in the Spark driver's JVM. Not used to transfer table data."""

    def __init__(self, spark: SparkSession, settings: DatabaseSettings):
        jvm = spark.sparkContext._jvm
        properties = jvm.java.util.Properties()
        for name, value in settings.credentials().items():
            properties.setProperty(name, value)
        if settings.driver_class:
            self._connection = getattr(jvm, settings.driver_class)().connect(
                settings.url, properties
            )
        else:
            self._connection = jvm.java.sql.DriverManager.getConnection(
                settings.url, properties
            )
        self._serializable = jvm.java.sql.Connection.TRANSACTION_SERIALIZABLE

    def close(self) -> None:
        """Close the connection."""
        self._connection.close()

    def quoted(self, identifier: str) -> str:
        """Quote an identifier with the database's quote character."""
        quote = self._connection.getMetaData().getIdentifierQuoteString()
        return f"{quote}{identifier}{quote}"

    def has_table(self, name: str) -> bool:
        """Return whether a table with the given unquoted name exists in the current schema."""
        metadata = self._connection.getMetaData()
        stored_name = name.upper() if metadata.storesUpperCaseIdentifiers() else name
        tables = metadata.getTables(
            self._connection.getCatalog(),
            self._connection.getSchema(),
            stored_name,
            None,
        )
        with closing(tables):
            return tables.next()

    def execute(self, statement: str, *parameters: str | int) -> list[int] | None:
        """Execute a statement and return its first row as integers (NULL as 0), or None if it returns no rows."""
        with closing(self._connection.prepareStatement(statement)) as prepared:
            for position, value in enumerate(parameters, start=1):
                prepared.setObject(position, value)
            result = prepared.getResultSet() if prepared.execute() else None
            if result is None or not result.next():
                return None
            return [
                result.getLong(column + 1)
                for column in range(result.getMetaData().getColumnCount())
            ]

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Run the enclosed statements as one serializable transaction."""
        self._connection.setTransactionIsolation(self._serializable)
        self._connection.setAutoCommit(False)
        try:
            yield
            self._connection.commit()
        except BaseException:
            self._connection.rollback()
            raise
        finally:
            self._connection.setAutoCommit(True)
