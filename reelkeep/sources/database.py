"""JDBC tables with idempotent writes, so task and job retries never duplicate rows."""

import re
import uuid
import zlib
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelkeep.schemas import INT, LONG, schema
from reelkeep.sources import files
from reelkeep.sources.tables import empty_table
from reelkeep.workspace import is_local, get_shared_folder

URL_CONF_KEY = "spark.reelkeep.database.url"

_BATCH_ID_COLUMN = "batch_id"
_MAX_LOAD_ATTEMPTS = 3
_JDBC_BATCH_SIZE = "5000"


class IncompleteLoadError(RuntimeError):
    """Raised when the source and target row counts still differ after all load attempts."""


@dataclass(frozen=True)
class DatabaseTable:
    """A table accessed over JDBC. Column names preserve case, so they must be quoted in SQL.

    `options` are Spark's JDBC options and connection properties, such as `user` and `password`.
    At most `connections` tasks read or write concurrently.
    """

    url: str = field(repr=False)
    table: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table in parallel over multiple connections.

        Where possible, the read is range-partitioned by the indexed `batch_id` column or, on
        PostgreSQL 14+, by page. Otherwise each connection runs a full table scan to find its
        partition; set `connections=1` to avoid the repeated scans.
        """
        reader = spark.read.options(**self._properties())
        table_df = reader.jdbc(self.url, self.table)
        with self._connect(spark) as connection:
            if _BATCH_ID_COLUMN in table_df.columns:
                min_batch_id, max_batch_id = (
                    connection.number(
                        f"SELECT {agg}({connection.quote(_BATCH_ID_COLUMN)}) FROM {self.table}"
                    )
                    for agg in ("MIN", "MAX")
                )
                partition_args = (
                    _BATCH_ID_COLUMN,
                    min_batch_id,
                    max_batch_id + 1,
                    self.connections,
                )
                return reader.jdbc(self.url, self.table, *partition_args).drop(
                    _BATCH_ID_COLUMN
                )
            predicates = self._page_ranges(connection) or self._shares(
                table_df, connection
            )
        return reader.jdbc(self.url, self.table, predicates=predicates)

    def overwrite(self, df: DataFrame) -> None:
        """Replace the table's contents with `df`, creating the table if it does not exist.

        Rows are loaded into a staging table, which is swapped in within a single transaction.
        Readers see the old contents until the swap, and a failed load leaves them unchanged. `df`
        is evaluated twice, and with low parallelism, so it should be a materialized table.
        """
        spark = df.sparkSession
        qualifier, name = re.fullmatch(r'(.*?)("[^"]+"|[^."]+)', self.table).groups()
        staging = replace(
            self, table=f"{qualifier}reelkeep_load_{zlib.crc32(name.encode()):08x}"
        )
        _load_with_count_check(
            df, lambda: staging._send(df, "overwrite"), lambda: staging._count(spark)
        )
        with self._connect(spark) as connection:
            if connection.has_table(self.table):
                connection.execute(f"DROP TABLE {self.table}")
            if self._is_derby:
                connection.execute(f"RENAME TABLE {staging.table} TO {name}")
            else:
                connection.execute(f"ALTER TABLE {staging.table} RENAME TO {name}")

    def create_for_batches(self, spark: SparkSession, columns: StructType) -> None:
        """Create the table for `write_batch`, with an indexed `batch_id`, if it does not exist."""
        with self._connect(spark) as connection:
            if connection.has_table(self.table):
                return
        self._send(empty_table(spark, schema(*columns, batch_id=LONG)), "errorifexists")
        with self._connect(spark) as connection:
            index = f"reelkeep_batch_{zlib.crc32(self.table.encode()):08x}"
            connection.execute(
                f"CREATE INDEX {index} ON {self.table} ({connection.quote(_BATCH_ID_COLUMN)})"
            )

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently, replacing any rows already written with this `batch_id`."""
        spark = df.sparkSession
        with self._connect(spark) as connection:
            batch_predicate = f"{connection.quote(_BATCH_ID_COLUMN)} = {batch_id:d}"

        def load() -> None:
            with self._connect(spark) as connection:
                connection.execute(f"DELETE FROM {self.table} WHERE {batch_predicate}")
            self._send(
                df.withColumn(_BATCH_ID_COLUMN, F.lit(batch_id).cast(LONG)), "append"
            )

        _load_with_count_check(df, load, lambda: self._count(spark, batch_predicate))

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _properties(self) -> dict[str, str]:
        defaults = {
            "batchsize": _JDBC_BATCH_SIZE,
            "fetchsize": _JDBC_BATCH_SIZE,
            "preferTimestampNTZ": "true",
        }
        if self._is_derby:
            # Derby cannot compare CLOB values, so disable predicate pushdown and filter in Spark.
            defaults["pushDownPredicate"] = "false"
        return {**defaults, **self.options}

    def _send(self, df: DataFrame, mode: str) -> None:
        properties = {**self._properties(), "numPartitions": str(self.connections)}
        df.write.jdbc(self.url, self.table, mode, properties)

    def _count(self, spark: SparkSession, predicate: str = "1 = 1") -> int:
        with self._connect(spark) as connection:
            return connection.number(
                f"SELECT COUNT(*) FROM {self.table} WHERE {predicate}"
            )

    def _page_ranges(self, connection: "_Connection") -> list[str]:
        """Build `ctid` predicates that partition a PostgreSQL table into page ranges.

        The last range has no upper bound. The list is empty for other databases, and for views
        and other relations with no pages of their own.
        """
        if not self.url.startswith("jdbc:postgresql:"):
            return []
        escaped_name = self.table.replace("'", "''")
        page_count_query = f"SELECT pg_relation_size('{escaped_name}') / current_setting('block_size')::int"
        num_pages = connection.number(page_count_query)
        starts = [
            f"'({page},0)'::tid"
            for page in range(0, num_pages, num_pages // self.connections + 1)
        ]
        ends = [*(f" AND ctid < {start}" for start in starts[1:]), ""]
        return [f"ctid >= {start}{end}" for start, end in zip(starts, ends)]

    def _shares(self, df: DataFrame, connection: "_Connection") -> list[str]:
        """Build modulo predicates that assign each row to exactly one connection.

        All `INT` and `LONG` columns are combined because no single column is evenly distributed.
        """
        int_columns = [
            connection.quote(c.name) for c in df.schema if c.dataType in (INT, LONG)
        ]
        n = self.connections
        hash_expr = (
            " + ".join(f"COALESCE(MOD({column}, {n}), 0)" for column in int_columns)
            or "0"
        )
        return [f"MOD(ABS({hash_expr}), {n}) = {bucket}" for bucket in range(n)]

    @contextmanager
    def _connect(self, spark: SparkSession) -> Iterator["_Connection"]:
        """Yield a connection for one transaction, using the same factory as Spark's JDBC tasks."""
        sql = spark._jvm.org.apache.spark.sql
        options = sql.execution.datasources.jdbc.JDBCOptions(
            self.url, self.table, spark._jvm.PythonUtils.toScalaMap(dict(self.options))
        )
        dialect = sql.jdbc.JdbcDialects.get(self.url)
        connection = dialect.createConnectionFactory(options).apply(-1)
        try:
            connection.setAutoCommit(False)
            yield _Connection(connection, dialect)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


def new_temp_table(spark: SparkSession, prefix: str) -> DatabaseTable:
    """Return a uniquely named table reference in the database configured for the session.

    A local session with no database URL falls back to the embedded Derby bundled with Spark,
    which is visible only to this process.
    """
    url = spark.conf.get(URL_CONF_KEY, None)
    if url is None and not is_local(spark):
        raise ValueError(
            f"set {URL_CONF_KEY} to a database that all executors can reach"
        )
    return DatabaseTable(
        url or _get_embedded_url(spark), f"{prefix}_{uuid.uuid4().hex[:12]}"
    )


def _get_embedded_url(spark: SparkSession) -> str:
    """Return the JDBC URL of this application's embedded Derby database.

    The database is stored in the shared folder if that is on local disk, otherwise in memory.
    """
    folder = get_shared_folder(spark)
    backend = "directory" if files.is_on_local_disk(spark, folder) else "memory"
    db_path = (
        f"{urlparse(folder).path}/reelkeep-database-{spark.sparkContext.applicationId}"
    )
    system_properties = spark._jvm.System.getProperties()
    system_properties.putIfAbsent("derby.stream.error.file", f"{db_path}.log")
    # In a large load, one task may escalate to a table lock; the others must wait, not time out.
    system_properties.putIfAbsent("derby.locks.waitTimeout", "-1")
    return f"jdbc:derby:{backend}:{db_path};create=true"


@dataclass(frozen=True)
class _Connection:
    jdbc: JavaObject
    dialect: JavaObject

    def quote(self, column: str) -> str:
        return self.dialect.quoteIdentifier(column)

    def execute(self, statement: str) -> None:
        self.jdbc.createStatement().executeUpdate(statement)

    def number(self, query: str) -> int:
        result = self.jdbc.createStatement().executeQuery(query)
        result.next()
        return result.getLong(1)

    def has_table(self, table: str) -> bool:
        """Check whether the table exists.

        Call this first in a transaction, because a missing table triggers a rollback.
        """
        exists_query = self.dialect.getTableExistsQuery(table)
        try:
            self.jdbc.createStatement().executeQuery(exists_query).close()
        except Py4JJavaError as error:
            if not self.dialect.isObjectNotFoundException(error.java_exception):
                raise
            self.jdbc.rollback()
            return False
        return True


def _load_with_count_check(
    df: DataFrame, load: Callable[[], None], count_loaded: Callable[[], int]
) -> None:
    """Run `load` until the target row count matches `df`, up to `_MAX_LOAD_ATTEMPTS` times.

    A task commits its rows before it reports success. If its executor is lost in between, Spark
    retries the task and inserts duplicate rows.
    """
    expected = df.count()
    for _ in range(_MAX_LOAD_ATTEMPTS):
        load()
        if (actual := count_loaded()) == expected:
            return
    raise IncompleteLoadError(f"sent {expected} rows, but the database holds {actual}")
