"""JDBC access to the posts table in a relational database."""

import logging
import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from itertools import batched, pairwise
from urllib.parse import urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    encode,
    left,
    lit,
    octet_length,
    timestamp_micros,
    unix_micros,
    when,
)

from threadmill.functions.times import utc_clock_text
from threadmill.operators.joins import prefilter
from threadmill.schemas import POST_COLUMNS, POSTS_SCHEMA, STRING, TIMESTAMP
from threadmill.sources import scratch
from threadmill.sources.dialects import (
    DIALECTS,
    Dialect,
    TimeEncoding,
    quote_identifier,
)
from threadmill.sources.scratch import Frozen

log = logging.getLogger(__name__)

TRIAL_URL_SETTING = "spark.threadmill.trial.url"
DEFAULT_CONNECTIONS = 8

# Batches of ids up to this measured size are looked up with IN queries. For larger batches, a
# single scan of the primary key is cheaper.
ASKED_ID_BYTES = 2**18
_IDS_PER_QUERY = 500

_WRITE_ATTEMPTS = 3
_CLOCK_PARTS = ("YEAR", "MONTH", "DAY", "HOUR", "MINUTE", "SECOND")
_MICROSECOND_DIGITS = 6

_TRIAL_DERBY_SETTINGS = {
    # A large insert may lock the whole table; the other connections then wait instead of failing.
    "derby.locks.waitTimeout": "-1",
    "derby.storage.logBufferSize": str(2**20),
    "derby.storage.pageCacheSize": "4000",
}


class IncompatibleTableError(Exception):
    """A post column is missing from the table or has a type that would alter its values."""


class UnsupportedValueError(Exception):
    """A valid post has a value that this database cannot store."""


@dataclass(frozen=True)
class ColumnDefinition:
    """Column metadata reported by the database."""

    name: str
    type_name: str
    precision: int
    scale: int


TableDefinition = Mapping[str, ColumnDefinition]


@dataclass(frozen=True)
class JdbcPostsTable:
    """A posts table in PostgreSQL or Derby, either pre-existing or created with ``create``.

    ``properties`` holds the user, password and any Spark JDBC options. The properties and URL are
    never logged. Reads and writes use at most ``connections`` connections.

    A creation timestamp without a time zone is interpreted as UTC. JDBC would convert it using the
    system time zone, so it is written as a string and read as separate numeric fields instead.
    """

    spark: SparkSession
    url: str = field(repr=False)
    name: str = "posts"
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = DEFAULT_CONNECTIONS

    @property
    def dialect(self) -> Dialect:
        for subprotocol, dialect in DIALECTS.items():
            if self.url.startswith(f"jdbc:{subprotocol}:"):
                return dialect
        raise ValueError(f"The JDBC URL must be for one of: {', '.join(DIALECTS)}")

    def create(self, **type_overrides: str) -> None:
        """Create the table if it does not exist. Keyword arguments override SQL column types."""
        with self._statement() as statement:
            try:
                statement.executeUpdate(
                    self.dialect.create_statement(self._table, **type_overrides)
                )
            except Py4JJavaError as error:
                if (
                    error.java_exception.getSQLState()
                    != self.dialect.table_exists_state
                ):
                    raise

    def require(self) -> None:
        self.definition()

    def definition(self) -> TableDefinition:
        """Validate and return each post column's definition, matching names case-insensitively."""
        with self._statement() as statement:
            metadata = statement.executeQuery(
                f"SELECT * FROM {self._table} WHERE 1 = 0"
            ).getMetaData()
            columns = [
                ColumnDefinition(
                    metadata.getColumnName(ordinal),
                    metadata.getColumnTypeName(ordinal).lower(),
                    metadata.getPrecision(ordinal),
                    metadata.getScale(ordinal),
                )
                for ordinal in range(1, metadata.getColumnCount() + 1)
            ]
        by_name = {column.name.lower(): column for column in columns}
        errors = [
            error
            for name in POST_COLUMNS
            if (error := self._fault(name, by_name.get(name)))
        ]
        if errors:
            raise IncompatibleTableError(
                f"{self.name} cannot take posts: {'; '.join(errors)}"
            )
        return {name: by_name[name] for name in POST_COLUMNS}

    def read(self) -> DataFrame:
        """Read the table in parallel, with one primary key range per connection."""
        definition = self.definition()
        projection = {
            name: quote_identifier(column.name) for name, column in definition.items()
        }
        created_utc = col("created_utc")
        encoding = self._time_form(definition)
        if encoding is TimeEncoding.EPOCH_MICROS:
            created_utc = timestamp_micros(created_utc)
        if encoding is TimeEncoding.UTC_CLOCK:
            time_column = projection.pop("created_utc")
            for part in _CLOCK_PARTS:
                projection[part] = self.dialect.clock_part.format(
                    part=part, column=time_column
                )
            created_utc = F.expr(
                "make_timestamp(YEAR, MONTH, DAY, HOUR, MINUTE, SECOND::decimal(8, 6), 'UTC')"
            )
        stored_df = self._scan(projection, self._key_ranges(projection["id"]))
        return stored_df.withColumn("created_utc", created_utc).select(*POST_COLUMNS)

    def stored_ids(self, lookup_ids: DataFrame, lookup_bytes: int) -> DataFrame:
        definition = self.definition()
        id_projection = {"id": quote_identifier(definition["id"].name)}
        if lookup_bytes > ASKED_ID_BYTES:
            predicates = self._key_ranges(id_projection["id"])
        else:
            storable_ids = lookup_ids.filter(~self._exceeds("id", definition["id"]))
            ids = sorted(
                {self.dialect.literal(row.id) for row in storable_ids.collect()}
            )
            predicates = [
                f'"id" IN ({", ".join(batch)})'
                for batch in batched(ids, _IDS_PER_QUERY)
            ]
        existing_ids = self._scan(id_projection, predicates or ["1 = 0"]).coalesce(
            self.connections
        )
        return prefilter(existing_ids, lookup_ids, lookup_bytes)

    def append(self, posts: DataFrame) -> int:
        """Insert the posts. Nothing is written if any value does not fit its column.

        A task that is lost just after committing is retried and conflicts with its own rows.
        A failed write is therefore retried with only the posts that are still missing.
        """
        definition = self.definition()
        text_columns = [
            column.name for column in POSTS_SCHEMA if column.dataType == STRING
        ]
        bad_column = coalesce(
            *(when(self._exceeds(n, definition[n]), n) for n in text_columns)
        )
        violation = F.min(concat(bad_column, lit(" of post "), left("id", lit(100))))
        # Materialize first: the input usually reads this table and must finish before the write.
        with Frozen(posts.select(*POST_COLUMNS), refused=violation) as snapshot:
            if snapshot.metrics["refused"]:
                raise UnsupportedValueError(
                    f"{self.name} cannot hold the {snapshot.metrics['refused']}"
                )
            pending_df = snapshot.rows
            for attempt in range(1, _WRITE_ATTEMPTS + 1):
                try:
                    self._insert(pending_df, definition)
                    break
                except (Py4JJavaError, PySparkException):
                    if attempt == _WRITE_ATTEMPTS:
                        raise
                    log.warning(
                        "Insert into %s failed; trying the missing posts again",
                        self.name,
                    )
                    pending_df = snapshot.rows.join(
                        self.read().select("id"), "id", "left_anti"
                    )
            return snapshot.count

    def _fault(self, name: str, column: ColumnDefinition | None) -> str | None:
        if column is None:
            return f"{name} is missing"
        if POSTS_SCHEMA[name].dataType == TIMESTAMP:
            encoding = self.dialect.time_forms.get(column.type_name)
            is_compatible = encoding is TimeEncoding.EPOCH_MICROS or (
                encoding and column.scale >= _MICROSECOND_DIGITS
            )
        else:
            is_compatible = (
                column.type_name
                in self.dialect.fit_types[POSTS_SCHEMA[name].dataType.simpleString()]
            )
        return (
            None if is_compatible else f"{name} has the unfit type {column.type_name}"
        )

    def _time_form(self, definition: TableDefinition) -> TimeEncoding:
        return self.dialect.time_forms[definition["created_utc"].type_name]

    def _exceeds(self, name: str, column: ColumnDefinition) -> Column:
        """Check whether a string is too long for its column or contains an unsupported NUL."""
        length = F.length(name)
        if self.dialect.counts_utf16_units:
            length = octet_length(encode(name, "UTF-16BE")) / 2
        too_long = (octet_length(name) > column.precision) & (length > column.precision)
        return (
            too_long if self.dialect.stores_nul else too_long | col(name).contains("\0")
        )

    def _insert(self, posts: DataFrame, definition: TableDefinition) -> None:
        encoders = {
            TimeEncoding.EPOCH_MICROS: unix_micros,
            TimeEncoding.UTC_CLOCK: utc_clock_text,
        }
        created_utc = encoders.get(self._time_form(definition), col)("created_utc")
        encoded_df = posts.withColumn("created_utc", created_utc)
        column_types = {
            column.type_name for name, column in definition.items() if name != "id"
        }
        if column_types.isdisjoint(self.dialect.staged_types):
            self._write(encoded_df)
        else:
            self._insert_staged(encoded_df, definition)

    def _write(self, df: DataFrame) -> None:
        # Sorted, disjoint key ranges let each connection write to its own part of the index.
        partitioned_df = df.repartitionByRange(
            self.connections, "id"
        ).sortWithinPartitions("id")
        options = self._options(batchsize="5000", **self.dialect.write_options)
        partitioned_df.write.jdbc(self.url, self._table, "append", options)

    def _insert_staged(self, df: DataFrame, definition: TableDefinition) -> None:
        """Write values to a staging table as text, then cast them in a single INSERT ... SELECT."""

        def build_cast_sql(name: str, column: ColumnDefinition) -> str:
            if column.type_name not in self.dialect.staged_types:
                return quote_identifier(name)
            sql = f"CAST({quote_identifier(name)} AS VARCHAR({column.precision}))"
            return (
                f"TIMESTAMP({sql})" if POSTS_SCHEMA[name].dataType == TIMESTAMP else sql
            )

        columns = ", ".join(
            quote_identifier(column.name) for column in definition.values()
        )
        values = ", ".join(
            build_cast_sql(name, column) for name, column in definition.items()
        )
        staging = replace(self, name=f"{self.name}_staged_{uuid.uuid4().hex[:12]}")
        staging.create(created_utc=self.dialect.column_types["string"])
        with self._statement() as statement:
            try:
                staging._write(df)
                statement.executeUpdate(
                    f"INSERT INTO {self._table} ({columns}) SELECT {values} FROM {staging._table}"
                )
            finally:
                statement.executeUpdate(f"DROP TABLE {staging._table}")

    def _scan(self, projection: Mapping[str, str], predicates: list[str]) -> DataFrame:
        """Select aliased SQL expressions from the table, with one partition per predicate."""
        columns = ", ".join(
            f"{expr} AS {quote_identifier(name)}" for name, expr in projection.items()
        )
        # Disable predicate pushdown because the database may compare strings less strictly.
        options = self._options(fetchsize="10000", pushDownPredicate="false")
        query = f"(SELECT {columns} FROM {self._table}) stored"
        return self.spark.read.jdbc(
            self.url, query, predicates=predicates, properties=options
        )

    def _key_ranges(self, id_column: str) -> list[str]:
        """Build range predicates that split the table roughly evenly and cover every id once."""
        split_points = self._values(
            self.dialect.cuts_query.format(
                table=self._table, id=id_column, parts=self.connections
            )
        )
        bounds = [
            "1 = 0",
            *(f'"id" < {self.dialect.literal(key)}' for key in split_points),
            "1 = 1",
        ]
        return [f"NOT ({start}) AND {end}" for start, end in pairwise(bounds)]

    def _values(self, query: str) -> list[str]:
        with self._statement() as statement:
            result = statement.executeQuery(query)
            values = []
            while result.next():
                values.append(result.getString(1))
            return values

    @contextmanager
    def _statement(self) -> Iterator:
        """Yield a raw JDBC statement for operations Spark lacks, like declaring a primary key."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        loader = java.lang.Thread.currentThread().getContextClassLoader()
        jdbc_driver = loader.loadClass(self.dialect.jdbc_class).newInstance()
        connection = jdbc_driver.connect(self.url, properties)
        try:
            yield connection.createStatement()
        finally:
            connection.close()

    @property
    def _table(self) -> str:
        return ".".join(quote_identifier(part) for part in self.name.split("."))

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"driver": self.dialect.jdbc_class, **defaults, **self.properties}


def get_credentials() -> dict[str, str]:
    """Read the database user and password from environment variables, if set."""
    env_vars = {"user": "THREADMILL_DB_USER", "password": "THREADMILL_DB_PASSWORD"}
    return {
        key: os.environ[name] for key, name in env_vars.items() if name in os.environ
    }


def create_trial_table(spark: SparkSession) -> JdbcPostsTable:
    """Return an isolated table for a trial run, in the database configured for the session.

    If no URL is configured, a local session falls back to a new embedded Derby database.
    """
    url = spark.conf.get(TRIAL_URL_SETTING, None)
    if url:
        return JdbcPostsTable(
            spark, url, f"posts_trial_{uuid.uuid4().hex[:12]}", get_credentials()
        )
    folder = urlsplit(scratch.new_folder(spark))
    if not scratch.runs_in_one_process(spark) or folder.scheme not in ("", "file"):
        raise RuntimeError(
            f"Set {TRIAL_URL_SETTING} to a database that all executors can reach"
        )
    settings = {
        **_TRIAL_DERBY_SETTINGS,
        "derby.stream.error.file": f"{folder.path}/derby.log",
    }
    for key, value in settings.items():
        spark._jvm.java.lang.System.getProperties().putIfAbsent(key, value)
    return JdbcPostsTable(spark, f"jdbc:derby:{folder.path}/database;create=true")
