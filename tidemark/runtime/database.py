"""JDBC database access. Executors read and write rows, while SQL statements run over a single connection."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass

from py4j.java_gateway import JavaClass, JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.names import quoted
from tidemark.runtime.dialects import get_dialect, quote_table_name
from tidemark.runtime.folders import is_local_mode

log = logging.getLogger(__name__)

SIZED_TYPES = ("CHAR", "VARCHAR", "NVARCHAR")
SCALED_TYPES = ("DECIMAL", "NUMERIC", "NUMBER")

# COUNT(*) returns a 32-bit integer in some databases.
ROW_COUNT_SQL = "COALESCE(SUM(CAST(1 AS BIGINT)), 0)"

# Embedded Derby settings: pages large enough to index long keys, a page cache that fits merges, and no log file.
DERBY_PROPERTIES = {
    "derby.storage.pageSize": "32768",
    "derby.storage.pageCacheSize": "20000",
    "derby.stream.error.method": "java.io.OutputStream.nullOutputStream",
}


@dataclass(frozen=True)
class BulkConnector:
    """A Spark data source that bulk loads a database from staged files, much faster than JDBC inserts.

    It receives ``options`` plus ``dbtable``, the quoted name of the table to create.
    """

    format: str
    options: Mapping[str, str]


class Transaction:
    """Runs SQL statements in a single atomic transaction."""

    def __init__(self, connection: JavaObject):
        self._connection = connection
        self._statement = connection.createStatement()

    def execute(self, sql: str) -> int:
        """Run a statement and return the number of affected rows."""
        return self._statement.executeLargeUpdate(sql)

    def first_row(self, sql: str) -> list[str | None]:
        """Run an aggregate query and return its single row as strings."""
        result_set = self._statement.executeQuery(sql)
        result_set.next()
        row = [
            result_set.getString(index + 1)
            for index in range(result_set.getMetaData().getColumnCount())
        ]
        result_set.close()
        return row

    def count(self, table: str) -> int:
        return int(
            self.first_row(f"SELECT {ROW_COUNT_SQL} FROM {quote_table_name(table)}")[0]
        )

    def name_folding(self) -> Callable[[str], str]:
        """Return the case-folding function that the database applies to unquoted identifiers."""
        metadata = self._connection.getMetaData()
        if metadata.storesUpperCaseIdentifiers():
            return str.upper
        return str.lower if metadata.storesLowerCaseIdentifiers() else str

    def table_exists(self, table: str) -> bool:
        catalog, schema, name = [None, None, *table.split(".")][-3:]
        result_set = self._connection.getMetaData().getTables(
            catalog or self._connection.getCatalog(),
            schema or self._connection.getSchema(),
            name,
            None,
        )
        # getTables treats the name as a LIKE pattern where "_" matches any character, so check for an exact match.
        matched_names = []
        while result_set.next():
            matched_names.append(result_set.getString("TABLE_NAME"))
        result_set.close()
        return name in matched_names

    def column_types(self, table: str) -> dict[str, str]:
        """Return a mapping from column name to DDL type."""
        result_set = self._statement.executeQuery(
            f"SELECT * FROM {quote_table_name(table)} WHERE 1 = 0"
        )
        metadata = result_set.getMetaData()
        types = {}
        for index in range(1, metadata.getColumnCount() + 1):
            sql_type = metadata.getColumnTypeName(index).upper()
            if sql_type in SCALED_TYPES:
                sql_type += (
                    f"({metadata.getPrecision(index)}, {metadata.getScale(index)})"
                )
            elif sql_type in SIZED_TYPES:
                sql_type += f"({metadata.getPrecision(index)})"
            types[metadata.getColumnName(index)] = sql_type
        result_set.close()
        return types


class Database:
    """A database accessed through a JDBC URL and Spark JDBC options, such as ``user`` and ``password``.

    Rows are written over at most ``connections`` connections, or by the ``bulk`` connector if one is provided.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        connections: int = 8,
        bulk: BulkConnector | None = None,
    ):
        self.spark = spark
        self.url = url
        self.connections = connections
        self.dialect = get_dialect(url)
        self._options = dict(options or {})
        self._bulk = bulk
        if self._java("java.time.ZoneId").systemDefault().normalized().getId() != "Z":
            log.warning(
                "the JVM does not run in UTC, so JDBC will shift times that have no zone"
            )

    def read(self, sql: str, predicates: Sequence[str] | None = None) -> DataFrame:
        """Read a query with one partition per entry in ``predicates``. Filters and projections are pushed down."""
        options = {"fetchsize": "10000", "preferTimestampNTZ": "true", **self._options}
        return self.spark.read.jdbc(
            self.url,
            f"({sql}) q",
            predicates=predicates and list(predicates),
            properties=options,
        )

    def create_table(
        self, table: str, df: DataFrame, column_types: Mapping[str, str] | None = None
    ) -> None:
        """Create a table and write ``df`` to it from the executors. ``column_types`` overrides Spark's type mapping."""
        jdbc_options = {
            "url": self.url,
            "batchsize": "10000",
            "numPartitions": str(self.connections),
            **self._options,
        }
        connector = self._bulk or BulkConnector("jdbc", jdbc_options)
        writer = df.write.format(connector.format).options(
            **connector.options, dbtable=quote_table_name(table)
        )
        if column_types:
            definitions = ", ".join(
                f"{quoted(name)} {sql_type}" for name, sql_type in column_types.items()
            )
            writer = writer.option("createTableColumnTypes", definitions)
        writer.save()

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits if the block exits normally and rolls back if it raises."""
        connection = self._connect(self.url)
        try:
            connection.setAutoCommit(False)
            yield Transaction(connection)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _connect(self, url: str) -> JavaObject:
        properties = self._java("java.util.Properties")()
        for name, value in self._options.items():
            properties.setProperty(name, value)
        # Use a configured driver class directly, because DriverManager cannot see JARs passed to spark-submit.
        if driver_class := properties.remove("driver"):
            return self._java(driver_class)().connect(url, properties)
        return self._java("java.sql.DriverManager").getConnection(url, properties)

    def _java(self, class_name: str) -> JavaClass:
        return getattr(self.spark._jvm, class_name)


class EmbeddedDatabase(Database):
    """An in-memory Derby database inside the Spark JVM, for local testing. It does not open a network port."""

    def __init__(self, spark: SparkSession):
        if not is_local_mode(spark):
            raise ValueError(
                "executors cannot see an embedded database; give the URL of one that they can reach"
            )
        self._address = f"jdbc:derby:memory:tidemark_{uuid.uuid4().hex}"
        super().__init__(spark, f"{self._address};create=true")
        for name, value in DERBY_PROPERTIES.items():
            self._java("java.lang.System").getProperties().putIfAbsent(name, value)

    def close(self) -> None:
        """Drop the database to free its memory. Derby signals a successful drop by raising an exception."""
        with suppress(Py4JJavaError):
            self._connect(f"{self._address};drop=true")
