"""Read and write relational database tables over JDBC."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType

from ballotmill.sources.folders import is_local_mode

_ROWS_PER_ROUND_TRIP = "10000"

# Derby reports a successful database drop as an exception with this SQLSTATE.
_DERBY_DROPPED_SQLSTATE = "08006"


@dataclass(frozen=True)
class Database:
    """JDBC connection settings for a database.

    ``properties`` are Spark's JDBC options, such as ``user`` and ``password``. ``connections`` is
    the maximum number of tasks that read or write one table concurrently.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def write(self, rows: DataFrame, table: str) -> None:
        """Write ``rows`` to ``table``, overwriting it if it exists."""
        options = {
            "batchsize": _ROWS_PER_ROUND_TRIP,
            "numPartitions": str(self.connections),
            **self.properties,
        }
        rows.write.jdbc(self.url, table, mode="overwrite", properties=options)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a full table, in parallel if it has integer columns.

        Rows are partitioned by the sum of those columns modulo the number of connections. Range
        partitioning on a single id would be skewed, with the largest city in one partition.
        """
        options = {"fetchsize": _ROWS_PER_ROUND_TRIP, **self.properties}
        df = spark.read.jdbc(self.url, table, properties=options)
        int_columns = [
            column.name
            for column in df.schema
            if isinstance(column.dataType, IntegralType)
        ]
        if not int_columns or self.connections == 1:
            return df
        sum_sql = " + ".join(
            f"COALESCE(MOD({_quote_identifier(name)}, {self.connections}), 0)"
            for name in int_columns
        )
        predicates = [
            f"ABS(MOD({sum_sql}, {self.connections})) = {partition}"
            for partition in range(self.connections)
        ]
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=options
        )


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Create an in-memory Derby database and drop it when the ``with`` block exits.

    It opens no port, so only tasks in the driver JVM can access it. Use it for local runs and
    tests; a cluster needs a ``Database`` that all executors can reach.
    """
    if not is_local_mode(spark):
        raise RuntimeError(
            "executors cannot see an embedded database; pass a Database that they can reach"
        )
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        # Disable predicate pushdown: Derby stores unbounded strings as CLOBs, which it cannot compare.
        yield Database(url, {"pushDownPredicate": "false"}, connections=1)
    finally:
        try:
            java.sql.DriverManager.getConnection(f"{url};drop=true")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() != _DERBY_DROPPED_SQLSTATE:
                raise


def _quote_identifier(identifier: str) -> str:
    return '"' + identifier.replace('"', '""') + '"'
