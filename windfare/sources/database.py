"""Read and write the star schema in a SQL database over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from windfare.costing import DateRange
from windfare.operators.changes import ACTION, DELETED, INSERTED, UPDATED
from windfare.operators.frames import filter_by_values, union_by_name
from windfare.schemas import Table
from windfare.session import checkpoint_dataframe, is_local_mode
from windfare.sources.files import create_empty_df

URL_SETTING = "spark.windfare.jdbc.url"

_JDBC_BATCH_SIZE = "10000"
_ROWS_PER_CONNECTION = 100_000
_ROW_NUMBER = "windfare_row"
_DERBY_DROPPED_SQLSTATE = "08006"

# Overrides for Spark's default JDBC type mappings. Derby cannot compare CLOBs. MySQL's TIMESTAMP drops fractional
# seconds and ends in 2038, and its default collations ignore case and trailing spaces.
_COLUMN_TYPES = {
    "derby": {"string": "VARCHAR(32672)"},
    "mysql": {
        "string": "LONGTEXT COLLATE utf8mb4_0900_bin",
        "timestamp": "DATETIME(6)",
    },
    "mariadb": {
        "string": "LONGTEXT COLLATE utf8mb4_nopad_bin",
        "timestamp": "DATETIME(6)",
    },
}
# Without these, the MySQL connector buffers the entire result set in memory and sends batches row by row.
_DEFAULT_OPTIONS = {
    "mysql": {"useCursorFetch": "true", "rewriteBatchedStatements": "true"}
}
_MYSQL_INDEX_PREFIX_LENGTH = 191


@dataclass(frozen=True)
class Database:
    """Connection settings. ``options``, such as user and password, are passed to Spark's JDBC source.

    A job opens one connection per 100,000 rows, capped at ``readers`` for reads and ``writers`` for writes.
    """

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    readers: int = 64
    writers: int = 32

    @property
    def dialect(self) -> str:
        return self.url.split(":")[1]

    @property
    def is_mysql(self) -> bool:
        return self.dialect in ("mysql", "mariadb")

    @property
    def settings(self) -> dict[str, str]:
        return {
            **_DEFAULT_OPTIONS.get(self.dialect, {}),
            **self.options,
            "url": self.url,
        }

    def index_columns(self, table: Table, columns: Sequence[str]) -> str:
        """Format an index column list, adding the prefix length that MySQL requires for text columns."""
        prefix = f"({_MYSQL_INDEX_PREFIX_LENGTH})" if self.is_mysql else ""
        return ", ".join(
            self.quoted(name) + (prefix if table.types[name] == "string" else "")
            for name in columns
        )

    def quoted(self, column: str) -> str:
        return f"`{column}`" if self.is_mysql else f'"{column}"'

    def identity(self, start: int) -> str:
        """Return the identity column clause. MySQL continues from the largest existing key, so ``start`` is unused."""
        return (
            "AUTO_INCREMENT"
            if self.is_mysql
            else f"GENERATED BY DEFAULT AS IDENTITY (START WITH {start})"
        )


@dataclass(frozen=True)
class DatabaseStore:
    """A store backed by database tables, with ``prefix`` prepended to each table name.

    Every write loads a staging table and then applies it to the target in one transaction. An existing table
    therefore keeps its definition, indexes and identity columns, and readers never see a partial write.
    """

    spark: SparkSession
    database: Database
    prefix: str = ""

    def read(
        self,
        table: Table,
        date_ranges: Sequence[DateRange] | None = None,
        only: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Read a table, optionally filtered by date ranges and column values.

        ``only`` is pushed down and then reapplied in Spark, as the database may ignore case or trailing spaces.
        """
        name = self.prefix + table.name
        if not self._exists(name):
            return create_empty_df(self.spark, table)
        raw_df = filter_by_values(
            self._reader(dbtable=name, **self._key_ranges(table)).load(), only
        )
        string_cols = [
            column for column, dtype in table.types.items() if dtype == "string"
        ]
        typed_df = raw_df.select(
            *(
                F.col(column).cast(dtype).alias(column)
                for column, dtype in table.types.items()
            )
        )
        if string_cols:
            # A generator blocks predicate pushdown, so later string filters run in Spark, where comparisons are exact.
            other_cols = (
                column for column in table.columns if column not in string_cols
            )
            typed_df = typed_df.select(
                *other_cols, F.inline(F.array(F.struct(*string_cols)))
            ).select(*table.columns)
        df = filter_by_values(typed_df, only)
        return df if date_ranges is None else df.filter(table.lies_in(date_ranges))

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows. Target columns not declared in ``table`` get their defaults, such as generated keys."""
        self._move_in(table, df, None)

    def overwrite(self, table: Table, df: DataFrame) -> None:
        self._move_in(table, df, ())

    def rewrite(self, table: Table, df: DataFrame, by_day: bool = False) -> None:
        self._move_in(table, df, ())

    def replace_rows(self, table: Table, df: DataFrame, key: Sequence[str]) -> None:
        self._move_in(table, df, key)

    def exchange_rows(
        self, table: Table, deletes: DataFrame, inserts: DataFrame, key: Sequence[str]
    ) -> None:
        change_sets = ((deletes, DELETED), (inserts, INSERTED))
        changes = union_by_name(
            df.select(*table.columns, F.lit(action).alias(ACTION))
            for df, action in change_sets
        )
        self.apply_changes(table, changes, key)

    def has(self, table: Table) -> bool:
        return self._exists(self.prefix + table.name)

    def refuse_taken(self, *tables: Table) -> None:
        if existing := [
            self.prefix + table.name for table in tables if self.has(table)
        ]:
            raise ValueError(
                f"the database already has {', '.join(existing)}; choose other names"
            )

    def create(
        self,
        table: Table,
        key: Sequence[str],
        index_cols: Sequence[str],
        first_generated: int | None = None,
    ) -> None:
        """Create an empty table with a primary key and a secondary index. Raise ``ValueError`` if it already exists.

        If ``first_generated`` is set, the single key column becomes an identity column starting at that value.
        """
        self.refuse_taken(table)
        name = self.prefix + table.name
        format_index = self.database.index_columns
        key_constraint = (
            " NOT NULL"
            if first_generated is None
            else f" NOT NULL {self.database.identity(first_generated)}"
        )
        column_defs = self._declared(table, dict.fromkeys(key, key_constraint))
        self._transact(
            f"CREATE TABLE {name} ({column_defs}, PRIMARY KEY ({format_index(table, key)}))",
            f"CREATE INDEX {name}_lookup ON {name} ({format_index(table, index_cols)})",
        )

    def largest(self, table: Table, column: str) -> int | None:
        name = self.prefix + table.name
        query = (
            f"SELECT MAX({self._quoted_columns(name)[column]}) AS highest FROM {name}"
        )
        return self._reader(query=query).load().first()[0]

    def apply_changes(
        self, table: Table, changes: DataFrame, key: Sequence[str]
    ) -> None:
        """Apply the deletes, updates and inserts in ``changes`` in one transaction, leaving other rows untouched."""
        if changes.isEmpty():
            return
        name = self.prefix + table.name
        quote = self.database.quoted
        target_cols = self._quoted_columns(name)
        with self._staged(
            replace(table, types={**table.types, ACTION: "string"}), changes
        ) as (staging_name, source):
            self._transact(
                f"CREATE INDEX {staging_name}_key ON {staging_name} ({self.database.index_columns(table, key)})"
            )
            match_clause = (
                f"FROM {staging_name} s WHERE {self._same_key(name, target_cols, key)}"
            )
            assignments = ", ".join(
                f"{target_cols[column]} = (SELECT DISTINCT s.{quote(column)} {match_clause})"
                for column in table.columns
                if column not in key
            )
            action = f"s.{quote(ACTION)}"
            self._transact(
                f"DELETE FROM {name} WHERE EXISTS (SELECT 1 {match_clause} AND {action} = '{DELETED}')",
                f"UPDATE {name} SET {assignments} WHERE EXISTS (SELECT 1 {match_clause} AND {action} = '{UPDATED}')",
                f"{self._insertion(table, target_cols, source)} WHERE {action} = '{INSERTED}'",
            )

    def _move_in(
        self, table: Table, df: DataFrame, upsert_key: Sequence[str] | None
    ) -> None:
        """Delete the target rows that match ``df`` on ``upsert_key``, then insert the rows of ``df`` in order.

        An empty key deletes all rows (overwrite), and ``None`` deletes nothing (append).
        """
        name = self.prefix + table.name
        with self._staged(table, df) as (staging_name, source):
            if not self._exists(name):
                self._transact(f"CREATE TABLE {name} ({self._declared(table, {})})")
            target_cols = self._quoted_columns(name)
            key_condition = self._same_key(name, target_cols, upsert_key or ())
            where_clause = (
                f" WHERE EXISTS (SELECT 1 FROM {staging_name} s WHERE {key_condition})"
                if key_condition
                else ""
            )
            delete_statements = (
                [] if upsert_key is None else [f"DELETE FROM {name}{where_clause}"]
            )
            order_by = (
                f" ORDER BY {self.database.quoted(_ROW_NUMBER)}"
                if len(target_cols) > len(table.columns)
                else ""
            )
            self._transact(
                *delete_statements,
                self._insertion(table, target_cols, source) + order_by,
            )

    @contextmanager
    def _staged(self, table: Table, df: DataFrame) -> Iterator[tuple[str, str]]:
        """Write ``df`` to a temporary staging table and yield its name and a deduplicated source to select from.

        A task retried after committing writes its rows twice. Rows are checkpointed and given unique IDs, so
        these retry duplicates can be distinguished from identical input rows.
        """
        name = f"{self.prefix}{table.name}_{uuid.uuid4().hex[:8]}"
        staging_table = replace(
            table, name=name, types={**table.types, _ROW_NUMBER: "bigint"}
        )
        numbered_df = checkpoint_dataframe(df.select(*table.columns)).withColumn(
            _ROW_NUMBER, F.monotonically_increasing_id()
        )
        row_count = numbered_df.count()
        try:
            self._write(staging_table, numbered_df, row_count)
            distinct_query = (
                f"(SELECT DISTINCT {self._listed(staging_table.columns)} FROM {name})"
            )
            yield name, name if self._row_count(name) == row_count else distinct_query
        finally:
            if self._exists(name):
                self._transact(f"DROP TABLE {name}")

    def _row_count(self, name: str) -> int:
        return self._reader(query=f"SELECT COUNT(*) AS n FROM {name}").load().first()[0]

    def _declared(self, table: Table, constraints: Mapping[str, str]) -> str:
        return ", ".join(
            f"{self.database.quoted(column)} {self._sql_type(dtype)}{constraints.get(column, '')}"
            for column, dtype in table.types.items()
        )

    def _insertion(
        self, table: Table, target_cols: Mapping[str, str], source: str
    ) -> str:
        column_list = ", ".join(target_cols[column] for column in table.columns)
        return f"INSERT INTO {self.prefix}{table.name} ({column_list}) SELECT {self._listed(table.columns)} FROM {source} s"

    def _same_key(
        self, name: str, target_cols: Mapping[str, str], key: Sequence[str]
    ) -> str:
        return " AND ".join(
            f"s.{self.database.quoted(column)} = {name}.{target_cols[column]}"
            for column in key
        )

    def _listed(self, columns: Sequence[str]) -> str:
        return ", ".join(map(self.database.quoted, columns))

    def _sql_type(self, dtype: str) -> str:
        """Return the database column type for ``dtype``: the dialect override if any, else Spark's JDBC default."""
        if override := _COLUMN_TYPES.get(self.database.dialect, {}).get(dtype):
            return override
        sql = self.spark._jvm.org.apache.spark.sql
        dialect = sql.jdbc.JdbcDialects.get(self.database.url)
        spark_type = sql.types.DataType.fromDDL(dtype)
        return sql.execution.datasources.jdbc.JdbcUtils.getJdbcType(
            spark_type, dialect
        ).databaseTypeDefinition()

    def _transact(self, *statements: str) -> None:
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()

    def _reader(self, **options: object) -> DataFrameReader:
        settings = {"fetchsize": _JDBC_BATCH_SIZE, **self.database.settings, **options}
        return self.spark.read.format("jdbc").options(**settings)

    def _quoted_columns(self, name: str) -> dict[str, str]:
        """Map a table's lowercase column names to their quoted identifiers in the database."""
        return {
            column.lower(): self.database.quoted(column)
            for column in self._reader(dbtable=name).load().columns
        }

    def _key_ranges(self, table: Table) -> dict[str, object]:
        """Return JDBC options to read a large table in parallel, partitioned on its first bigint column."""
        partition_col = next(
            (column for column, dtype in table.types.items() if dtype == "bigint"), None
        )
        if partition_col is None:
            return {}
        name = self.prefix + table.name
        quoted_col = self._quoted_columns(name)[partition_col]
        query = f"SELECT MIN({quoted_col}) AS lowest, MAX({quoted_col}) AS highest, COUNT(*) AS n FROM {name}"
        lower, upper, row_count = self._reader(query=query).load().first()
        num_partitions = min(
            _estimate_connection_count(row_count), self.database.readers
        )
        if lower is None or num_partitions < 2:
            return {}
        return {
            "partitionColumn": partition_col,
            "numPartitions": num_partitions,
            "lowerBound": lower,
            "upperBound": upper,
        }

    def _write(self, table: Table, df: DataFrame, row_count: int) -> None:
        """Create a table and write ``df`` to it."""
        settings = {
            "batchsize": _JDBC_BATCH_SIZE,
            "numPartitions": min(
                _estimate_connection_count(row_count), self.database.writers
            ),
        }
        is_derby = self.database.dialect == "derby"
        string_cols = [
            column
            for column, dtype in table.types.items()
            if dtype == "string" and is_derby
        ]
        # Spark binds null strings as CLOBs, which Derby's VARCHAR columns reject, so write a sentinel in their place.
        sentinel = uuid.uuid4().hex
        df = df.withColumns(
            {
                column: F.when(F.isnull(column), sentinel).otherwise(F.col(column))
                for column in string_cols
            }
        )
        self._transact(f"CREATE TABLE {table.name} ({self._declared(table, {})})")
        writer = df.select(*table.columns).write.format("jdbc").mode("append")
        writer.options(
            **{**settings, **self.database.settings}, dbtable=table.name
        ).save()
        for quoted_col in map(self.database.quoted, string_cols):
            self._transact(
                f"UPDATE {table.name} SET {quoted_col} = NULL WHERE {quoted_col} = '{sentinel}'"
            )

    @contextmanager
    def _connection(self) -> Iterator:
        """Open a connection through Spark's JDBC source, so that it honours the same options."""
        jvm = self.spark._jvm
        sql = jvm.org.apache.spark.sql
        settings = {**self.database.settings, "dbtable": "none"}
        options = sql.execution.datasources.jdbc.JDBCOptions(
            jvm.PythonUtils.toScalaMap(settings)
        )
        connection = (
            sql.jdbc.JdbcDialects.get(self.database.url)
            .createConnectionFactory(options)
            .apply(-1)
        )
        try:
            yield connection
        finally:
            connection.close()

    def _exists(self, name: str) -> bool:
        return name.lower() in self._table_names(name)

    def _table_names(self, pattern: str) -> list[str]:
        with self._connection() as connection:
            metadata, names = connection.getMetaData(), []
            normalized_pattern = (
                pattern.upper() if metadata.storesUpperCaseIdentifiers() else pattern
            )
            result_set = metadata.getTables(
                connection.getCatalog(),
                connection.getSchema(),
                normalized_pattern,
                None,
            )
            while result_set.next():
                names.append(result_set.getString("TABLE_NAME").lower())
            return names


def _estimate_connection_count(row_count: int) -> int:
    return int(row_count) // _ROWS_PER_CONNECTION + 1


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a temporary in-memory Derby database. Tasks can only access it in local mode."""
    if not is_local_mode(spark):
        raise RuntimeError(
            f"executors cannot reach an embedded database; set {URL_SETTING} to a shared one"
        )
    java = spark._jvm.java
    if java.lang.System.getProperty("derby.stream.error.file") is None:
        java.lang.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
    url = f"jdbc:derby:memory:windfare_{uuid.uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        # Derby serializes inserts into a table, so additional writers would only contend for latches.
        yield Database(url, writers=1)
    finally:
        try:
            java.sql.DriverManager.getConnection(f"{url};drop=true")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() != _DERBY_DROPPED_SQLSTATE:
                raise


@contextmanager
def lasting_tables(
    spark: SparkSession, database: Database | None, prefixed: bool
) -> Iterator[DatabaseStore]:
    """Yield a store for ``database``, falling back to the session's JDBC URL and then to an embedded database.

    If ``prefixed`` is true, tables in a shared database get a random prefix to avoid collisions with live tables.
    """
    url = spark.conf.get(URL_SETTING, None)
    if database or url:
        yield DatabaseStore(
            spark,
            database or Database(url),
            f"trial{uuid.uuid4().hex[:12]}_" if prefixed else "",
        )
        return
    with embedded_database(spark) as embedded:
        yield DatabaseStore(spark, embedded)


@contextmanager
def trial_database(
    spark: SparkSession, database: Database | None = None
) -> Iterator[DatabaseStore]:
    """Yield a store like ``lasting_tables`` with ``prefixed=True``, and drop its tables on exit."""
    with lasting_tables(spark, database, prefixed=True) as store:
        try:
            yield store
        finally:
            if store.prefix:
                store._transact(
                    *(
                        f"DROP TABLE {name}"
                        for name in store._table_names(f"{store.prefix}%")
                    )
                )
