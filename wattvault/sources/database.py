"""Relational databases over JDBC: connection profiles, parallel reads and atomic writes."""

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from functools import cached_property
from threading import Lock
from typing import Literal, Self, get_args

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from wattvault.model.schemas import CODE, Columns, to_ddl
from wattvault.operators.crowding import rows_per_task
from wattvault.operators.shaping import conform
from wattvault.runtime import is_local_mode, unique_name
from wattvault.sources.intermediate import intermediate

TableMode = Literal["append", "if_absent", "replace"]

PROFILE_PREFIX = "spark.wattvault.jdbc"

# numPartitions caps the number of connections per read or write.
_DEFAULT_OPTIONS = {"batchsize": "1000", "fetchsize": "1000", "numPartitions": "8"}
_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)*", re.ASCII)
# Staged codes may exceed their fixed width and must still be stored unchanged.
_CODE_TYPE = "VARCHAR(4000)"
_FLOAT_AS_TEXT = "VARCHAR(32)"
_RENAME_SQL_BY_DIALECT = {
    "derby": "RENAME TABLE {} TO {}",
    "sqlserver": "EXEC sp_rename '{}', '{}'",
}
# Derby compiles its table lookup on first use; connections doing so concurrently block each other.
_TABLE_LOOKUP_LOCK = Lock()


@dataclass(frozen=True)
class Database:
    """A database accessed through Spark's JDBC ``options`` (``url``, ``user``, ...)."""

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def from_profile(cls, spark: SparkSession, name: str) -> Self:
        """Create an instance from the ``spark.wattvault.jdbc.<name>.<option>`` settings."""
        prefix = f"{PROFILE_PREFIX}.{name}."
        options = {
            key.removeprefix(prefix): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(prefix)
        }
        if "url" not in options:
            raise LookupError(f"no connection profile {name!r}: set {prefix}url")
        return cls(spark, options)

    def read(
        self, table: str, *split_by: str, columns: Columns | None = None
    ) -> DataFrame:
        """Read a table. Filters and projections are pushed down to the database.

        Args:
            table: The table name.
            split_by: Integer columns used to range-partition a large table by row count, one
                range per connection. If they are indexed, the table is scanned only once.
            columns: The schema to read the table with. Defaults to the table's own schema.
        """
        options = self._options(table)
        text_columns = self._kept_as_text(columns or {})
        if columns:
            options["customSchema"] = to_ddl(
                {**columns, **dict.fromkeys(text_columns, "string")}
            )
        predicates = self._ranges(table, split_by, int(options["numPartitions"]))
        df = self.spark.read.jdbc(
            options["url"], table, predicates=predicates, properties=options
        )
        return conform(df, columns) if columns else df

    def write(
        self, df: DataFrame, table: str, mode: TableMode, index: Sequence[str] = ()
    ) -> None:
        """Write ``df`` to ``table`` atomically.

        A missing table is created with explicit column types and, if given, an ``index``.

        Each Spark task commits independently, so a failed job leaves a partial write and a retried
        task may insert duplicates. The rows are therefore written to a staging table, validated by
        row count, and then moved to ``table`` in a single transaction.
        """
        if mode not in get_args(TableMode):
            raise ValueError(f"unknown table mode {mode!r}")
        if "." in table:
            raise ValueError("tables are written to the connection's default schema")
        exists = self.has_table(table)
        if exists and mode == "if_absent":
            return
        text_columns = self._kept_as_text(dict(df.dtypes))
        df = df.withColumns({name: df[name].cast("string") for name in text_columns})
        staging_table = unique_name("incoming")
        new_table = unique_name("declared")
        column_list = self._listed(df.columns)
        try:
            self._send(df, staging_table)
            if exists and mode == "append":
                self._transact(
                    f"INSERT INTO {table} ({column_list}) SELECT {column_list} FROM {staging_table}"
                )
                return
            self._create(new_table, df, text_columns)
            statements = [
                f"INSERT INTO {new_table} ({column_list}) SELECT {column_list} FROM {staging_table}"
            ]
            if index:
                statements.append(
                    f"CREATE INDEX by_{new_table} ON {new_table} ({self._listed(index)})"
                )
            if exists:
                statements.append(f"DROP TABLE {table}")
            rename_sql = _RENAME_SQL_BY_DIALECT.get(
                self._product, "ALTER TABLE {} RENAME TO {}"
            )
            self._transact(*statements, rename_sql.format(new_table, table))
        finally:
            self.drop_table(staging_table)
            self.drop_table(new_table)

    def has_table(self, table: str) -> bool:
        """Return whether the table exists in the connection's default schema."""
        with _TABLE_LOOKUP_LOCK, self._connection() as connection:
            metadata = connection.getMetaData()
            pattern = _validate_table_name(table).replace(
                "_", f"{metadata.getSearchStringEscape()}_"
            )
            if metadata.storesUpperCaseIdentifiers():
                pattern = pattern.upper()
            elif metadata.storesLowerCaseIdentifiers():
                pattern = pattern.lower()
            catalog_and_schema = connection.getCatalog(), connection.getSchema()
            return metadata.getTables(*catalog_and_schema, pattern, None).next()

    def drop_table(self, table: str) -> None:
        """Drop the table if it exists."""
        if self.has_table(table):
            self._transact(f"DROP TABLE {table}")

    def _options(self, table: str) -> dict[str, str]:
        return {
            **_DEFAULT_OPTIONS,
            **self.options,
            "dbtable": _validate_table_name(table),
        }

    def _kept_as_text(self, columns: Columns) -> list[str]:
        """Return the float columns to store as lossless text on Derby, which lacks NaN/Infinity."""
        float_columns = [
            name
            for name, sql_type in columns.items()
            if sql_type in ("float", "double")
        ]
        return float_columns if self._product == "derby" else []

    def _create(
        self, table: str, template_df: DataFrame, text_columns: Sequence[str]
    ) -> None:
        column_types = {CODE: _CODE_TYPE} | dict.fromkeys(text_columns, _FLOAT_AS_TEXT)
        writer = (
            template_df.limit(0).write.format("jdbc").options(**self._options(table))
        )
        if column_types := {
            name: column_types[name]
            for name in template_df.columns
            if name in column_types
        }:
            writer = writer.option("createTableColumnTypes", to_ddl(column_types))
        writer.save()

    def _send(self, df: DataFrame, table: str) -> None:
        with intermediate(df, "outgoing") as df:
            df.write.format("jdbc").options(**self._options(table)).save()
            actual_count = self._row_count(table)
            expected_count = df.count()
        if actual_count != expected_count:
            raise RuntimeError(
                f"table not written: {actual_count} rows arrived for {expected_count} sent"
            )

    def _ranges(
        self, table: str, split_by: Sequence[str], max_partitions: int
    ) -> list[str] | None:
        """Build range predicates at quantiles of ``split_by``, or None if one task is enough."""
        row_count = self._row_count(table) if split_by else 0
        num_partitions = min(
            max_partitions, math.ceil(row_count / rows_per_task(self.spark))
        )
        if num_partitions < 2:
            return None
        ordered_query = f"SELECT {self._listed(split_by)} FROM {table} ORDER BY {self._listed(split_by)}"
        quantiles = {
            self._numbers(
                f"{ordered_query} OFFSET {row_count * i // num_partitions} ROWS FETCH FIRST 1 ROW ONLY"
            )
            for i in range(1, num_partitions)
        }
        bounds = sorted(
            quantiles - {None},
            key=lambda bound: [-math.inf if v is None else v for v in bound],
        )
        quoted_columns = list(map(self._dialect.quoteIdentifier, split_by))
        lower_predicates = [
            "1 = 1",
            *(_rows_at_or_after_predicate(quoted_columns, bound) for bound in bounds),
        ]
        upper_predicates = [
            *(_rows_before_predicate(quoted_columns, bound) for bound in bounds),
            "1 = 1",
        ]
        return [
            f"{lower} AND {upper}"
            for lower, upper in zip(lower_predicates, upper_predicates)
        ]

    def _row_count(self, table: str) -> int:
        return self._numbers(f"SELECT COUNT(*) FROM {table}")[0]

    def _numbers(self, query: str) -> tuple[int | None, ...] | None:
        """Return the first row of a query over integer columns, or None if there are no rows."""
        with self._connection() as connection:
            result = connection.createStatement().executeQuery(query)
            if not result.next():
                return None
            column_indexes = range(1, result.getMetaData().getColumnCount() + 1)
            return tuple(
                text and int(text) for text in map(result.getString, column_indexes)
            )

    def _listed(self, columns: Sequence[str]) -> str:
        return ", ".join(map(self._dialect.quoteIdentifier, columns))

    def _transact(self, *statements: str) -> None:
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    @property
    def _product(self) -> str:
        return self.options["url"].split(":")[1]

    @cached_property
    def _dialect(self):
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.options["url"]
        )

    def _connection(self) -> closing:
        """Connect through Spark's connection factory so JDBC drivers from ``--jars`` are found."""
        jvm = self.spark._jvm
        settings = jvm.PythonUtils.toScalaMap(self._options("unused"))
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            settings
        )
        return closing(self._dialect.createConnectionFactory(options).apply(-1))


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an empty in-memory Derby database and drop it on exit. No server is required.

    The database is visible only to the driver process, so it works only in local mode.
    """
    if not is_local_mode(spark):
        raise RuntimeError(
            f"executors cannot see an embedded database; set {PROFILE_PREFIX}.*"
        )
    jvm = spark._jvm
    jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{unique_name('wattvault')}"
    jvm.java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(spark, {"url": url})
    finally:
        # Derby signals a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            jvm.java.sql.DriverManager.getConnection(f"{url};drop=true")


@contextmanager
def profile_or_embedded(spark: SparkSession, name: str) -> Iterator[Database]:
    """Yield the named profile's database if configured, otherwise an embedded database."""
    if spark.conf.get(f"{PROFILE_PREFIX}.{name}.url", None):
        yield Database.from_profile(spark, name)
    else:
        with embedded_database(spark) as database:
            yield database


def _rows_before_predicate(columns: Sequence[str], bound: Sequence[int | None]) -> str:
    """Build a SQL predicate for rows that sort before ``bound``, with nulls first.

    The predicate starts with a simple range condition on the leading column.
    """
    if not columns:
        return "1 = 0"
    column = columns[0]
    value = bound[0]
    tiebreaker = _rows_before_predicate(columns[1:], bound[1:])
    if value is None:
        return f"({column} IS NULL AND {tiebreaker})"
    return f"({column} IS NULL OR {column} <= {value} AND ({column} < {value} OR {tiebreaker}))"


def _rows_at_or_after_predicate(
    columns: Sequence[str], bound: Sequence[int | None]
) -> str:
    """Build a SQL predicate for all rows not matched by ``_rows_before_predicate``."""
    if not columns:
        return "1 = 1"
    column = columns[0]
    value = bound[0]
    tiebreaker = _rows_at_or_after_predicate(columns[1:], bound[1:])
    if value is None:
        return f"({column} IS NOT NULL OR {tiebreaker})"
    return f"({column} >= {value} AND ({column} > {value} OR {tiebreaker}))"


def _validate_table_name(table: str) -> str:
    if not _IDENTIFIER_PATTERN.fullmatch(table):
        raise ValueError(f"not a plain table name: {table!r}")
    return table
