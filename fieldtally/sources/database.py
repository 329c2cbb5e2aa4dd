"""JDBC helpers for reading SQL tables and replacing slices of them."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.sources.scratch import materialize


class TimeZoneError(RuntimeError):
    """Raised when a JVM is not in UTC, as JDBC would shift wall-clock times by its offset."""


@dataclass(frozen=True)
class Database:
    """A JDBC URL, its connection properties (such as ``user``) and a concurrent connection limit.

    ``text_width`` is the VARCHAR length of string columns in tables this class creates. ``tables``
    maps source table names to database table names, such as ``{"agents": "sales.roster"}``, or to
    aliased subqueries.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 4
    text_width: int = 2000
    tables: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def in_process(cls, spark: SparkSession) -> "Database":
        """Return an empty in-memory Derby database for trial runs. Works only in local mode."""
        system = spark._jvm.java.lang.System
        system.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(f"jdbc:derby:memory:{uuid4().hex};create=true", text_width=32_000)

    def read(
        self, spark: SparkSession, table: str, partition_column: str | None = None
    ) -> DataFrame:
        """Read a full table, in parallel if an integer ``partition_column`` is given."""
        properties = {
            **self.properties,
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
        }
        df = spark.read.jdbc(self.url, table, properties=properties)
        _require_utc(df)
        if partition_column is None:
            return df
        columns_by_lower_name = {name.lower(): name for name in df.columns}
        with self._connect(spark) as session:
            column = session.quote(columns_by_lower_name[partition_column.lower()])
        partition_expr = (
            f"COALESCE({{fn ABS({{fn MOD({column}, {self.connections})}})}}, 0)"
        )
        predicates = [f"{partition_expr} = {n}" for n in range(self.connections)]
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )

    def ensure_table(self, df: DataFrame, table: str) -> None:
        """Create an empty table with the schema of ``df`` if it does not exist."""
        _require_utc(df)
        self._write(df.limit(0), table)

    def replace_table(self, df: DataFrame, table: str) -> None:
        """Replace all rows of a table in one transaction, creating the table if needed."""
        with self._staged(df, table) as (session, staging_table):
            session.commit_each(
                _build_replace_slice_sql(session, df, table, staging_table, ()), [()]
            )

    def replace_slices(
        self,
        df: DataFrame,
        table: str,
        slice_columns: Sequence[str],
        delete_df: DataFrame | None = None,
    ) -> None:
        """Replace each slice present in ``df``, creating the table if needed.

        A slice is the set of rows sharing a key in ``slice_columns``, which must all be non-null.
        Executors load a staging table in parallel. The database then replaces each slice in one
        transaction, so reports never see a partial slice and no data rows pass through the driver.
        Other slices are left unchanged, unless their keys appear in ``delete_df``.
        """
        keys_df = df.select(*slice_columns)
        if delete_df is not None:
            keys_df = keys_df.union(delete_df.select(*slice_columns))
        distinct_keys_df = materialize(keys_df.distinct())
        with self._staged(df, table) as (session, staging_table):
            session.ensure_index(table, slice_columns)
            session.ensure_index(staging_table, slice_columns)
            statements = _build_replace_slice_sql(
                session, df, table, staging_table, slice_columns
            )
            session.commit_each(
                statements, map(_build_slice_params, distinct_keys_df.toLocalIterator())
            )

    @contextmanager
    def _staged(self, df: DataFrame, table: str) -> Iterator[tuple["_Session", str]]:
        """Yield a session and a staging table loaded with ``df``. Drop that table on exit."""
        self.ensure_table(df, table)
        staging_table = f"{table}_{uuid4().hex[:12]}"
        staging_df = _prepare_staging_rows(df)
        self._write(staging_df.limit(0), staging_table)
        with self._connect(df.sparkSession) as session:
            try:
                self._write(staging_df, staging_table)
                yield session, staging_table
            finally:
                session.discard(staging_table)

    def _write(self, df: DataFrame, table: str) -> None:
        # By default Spark maps strings to CLOB in some databases, and CLOBs cannot be compared.
        column_types = ", ".join(
            f"{name} VARCHAR({self.text_width})" for name in _get_string_columns(df)
        )
        options = {"createTableColumnTypes": column_types} if column_types else {}
        writer = df.write.options(
            numPartitions=self.connections, batchsize=10_000, **options
        )
        writer.jdbc(self.url, table, "append", dict(self.properties))

    @contextmanager
    def _connect(self, spark: SparkSession) -> Iterator["_Session"]:
        java = spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield _Session(connection)
            finally:
                connection.rollback()


class _Session:
    """A JDBC connection wrapper for statements that Spark's JDBC writer cannot execute."""

    def __init__(self, connection):
        self._connection = connection
        self._catalog = connection.getMetaData()
        self._mark = self._catalog.getIdentifierQuoteString()

    def quote(self, *columns: str) -> str:
        return ", ".join(f"{self._mark}{column}{self._mark}" for column in columns)

    def ensure_index(self, table: str, columns: Sequence[str]) -> None:
        """Index ``columns`` if the table has no index at all, to avoid a full scan per slice."""
        identifier = (
            table.upper() if self._catalog.storesUpperCaseIdentifiers() else table
        )
        schema, _, name = identifier.rpartition(".")
        with closing(
            self._catalog.getIndexInfo(None, schema or None, name, False, True)
        ) as indexes:
            while indexes.next():
                if indexes.getString("INDEX_NAME"):
                    return
        self._run(
            f"CREATE INDEX slices_{uuid4().hex[:12]} ON {table} ({self.quote(*columns)})"
        )

    def commit_each(
        self, statements: Sequence[str], param_sets: Iterable[Sequence]
    ) -> None:
        """Execute ``statements`` in one transaction per set of bind parameters."""
        prepared_statements = [
            self._connection.prepareStatement(sql) for sql in statements
        ]
        for params in param_sets:
            for statement in prepared_statements:
                for position, value in enumerate(params, start=1):
                    statement.setObject(position, value)
                statement.executeUpdate()
            self._connection.commit()

    def discard(self, staging_table: str) -> None:
        """Drop the staging table, rolling back first so the drop cannot commit unfinished work."""
        self._connection.rollback()
        self._run(f"DROP TABLE {staging_table}")

    def _run(self, sql: str) -> None:
        with closing(self._connection.createStatement()) as statement:
            statement.executeUpdate(sql)
        self._connection.commit()


def _require_utc(df: DataFrame) -> None:
    """Raise if ``df`` has TIMESTAMP_NTZ columns and the executors converting them are not in UTC."""
    if "timestamp_ntz" not in dict(df.dtypes).values():
        return
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    java_time = spark._jvm.java.time
    zones_df = spark.range(parallelism).selectExpr(
        "reflect('java.time.ZoneId', 'systemDefault')"
    )
    for (zone,) in set(zones_df.collect()):
        if not java_time.ZoneId.of(zone).normalized().equals(java_time.ZoneOffset.UTC):
            raise TimeZoneError(
                f"a JVM runs in {zone}; add -Duser.timezone=UTC to spark.driver.extraJavaOptions "
                "and spark.executor.extraJavaOptions"
            )


def _get_string_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "string"]


def _prepare_staging_rows(df: DataFrame) -> DataFrame:
    """Add a row ID and encode null strings before loading the staging table.

    A task retried after its commit inserts its rows twice. A stable row ID distinguishes those
    from duplicates in the source data. Null strings are encoded with a flag column, because Spark
    binds them as null CLOBs in some databases, which a VARCHAR column rejects.
    """
    numbered_df = materialize(df.withColumn("row_no", F.monotonically_increasing_id()))
    string_columns = _get_string_columns(df)
    not_null_flags = {
        f"{name}_known": F.expr(f"int({name} IS NOT NULL)") for name in string_columns
    }
    return numbered_df.withColumns(not_null_flags).fillna("", string_columns)


def _build_slice_params(labels: Sequence) -> list:
    return [*labels, *(f"{label}." for label in labels if isinstance(label, str))]


def _build_replace_slice_sql(
    session: _Session,
    df: DataFrame,
    table: str,
    staging_table: str,
    slice_columns: Sequence[str],
) -> tuple[str, str]:
    """Build the DELETE and INSERT for one slice. Both bind the result of ``_build_slice_params``.

    Many databases ignore trailing spaces in ``=``, so string keys get an extra exact-match check.
    """
    quote = session.quote
    string_columns = _get_string_columns(df)
    equality_predicates = [f"{quote(name)} = ?" for name in slice_columns]
    exact_match_predicates = [
        f"{{fn LOCATE(?, {{fn CONCAT({quote(name)}, '.')}})}} = 1"
        for name in slice_columns
        if name in string_columns
    ]
    slice_predicate = (
        " AND ".join(equality_predicates + exact_match_predicates) or "1 = 1"
    )
    select_list = ", ".join(
        (
            f"CASE WHEN {quote(name + '_known')} = 1 THEN {quote(name)} END"
            if name in string_columns
            else quote(name)
        )
        for name in df.columns
    )
    return (
        f"DELETE FROM {table} WHERE {slice_predicate}",
        f"INSERT INTO {table} ({quote(*df.columns)}) SELECT {select_list} "
        f"FROM (SELECT DISTINCT * FROM {staging_table} WHERE {slice_predicate}) staged",
    )
