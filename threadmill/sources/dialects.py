"""PostgreSQL and Derby dialects: supported types and settings for lossless reads and writes."""

from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum, auto

from threadmill.schemas import POSTS_SCHEMA


class TimeEncoding(Enum):
    """The storage format of a timestamp column."""

    INSTANT = auto()
    EPOCH_MICROS = auto()
    # A timestamp without a time zone, interpreted as UTC.
    UTC_CLOCK = auto()


@dataclass(frozen=True)
class Dialect:
    """Database-specific type mappings, SQL templates and capabilities.

    ``column_types`` is used for new tables. ``fit_types`` and ``time_forms`` list the compatible
    types for existing tables, as the database reports them. ``cuts_query`` returns the boundary
    ids that split ``{table}`` into ``{parts}`` ranges, in the database's sort order.
    ``staged_types`` need a staging table because Spark's batch inserts cannot write them correctly.
    """

    jdbc_class: str
    column_types: Mapping[str, str]
    id_type: str
    primary_key: str
    fit_types: Mapping[str, tuple[str, ...]]
    time_forms: Mapping[str, TimeEncoding]
    clock_part: str
    table_exists_state: str
    cuts_query: str
    stores_nul: bool
    counts_utf16_units: bool
    has_escape_strings: bool
    staged_types: tuple[str, ...]
    write_options: Mapping[str, str]

    def create_statement(self, table: str, **type_overrides: str) -> str:
        columns = []
        for column in POSTS_SCHEMA:
            constraints = column.metadata
            default_type = self.column_types[column.dataType.simpleString()]
            sql_type = type_overrides.get(column.name, default_type)
            parts = [
                quote_identifier(column.name),
                self.id_type if constraints.get("key") else sql_type,
            ]
            if constraints.get("required"):
                parts.append("NOT NULL")
            if "default" in constraints:
                parts.append(f"DEFAULT {constraints['default']}")
            columns.append(" ".join(parts))
        return f"CREATE TABLE {table} ({', '.join(columns)}, {self.primary_key})"

    def literal(self, text: str) -> str:
        """Quote a SQL string, using E'...' if supported so server settings cannot affect it."""
        text = text.replace("'", "''")
        return (
            "E'" + text.replace("\\", "\\\\") + "'"
            if self.has_escape_strings
            else f"'{text}'"
        )


DIALECTS = {
    "postgresql": Dialect(
        jdbc_class="org.postgresql.Driver",
        column_types={
            "string": "TEXT",
            "int": "INT",
            "timestamp": "TIMESTAMP WITH TIME ZONE",
        },
        id_type="TEXT",
        primary_key='PRIMARY KEY ("id")',
        fit_types={"string": ("text", "varchar"), "int": ("int4",)},
        time_forms={
            "timestamptz": TimeEncoding.INSTANT,
            "timestamp": TimeEncoding.UTC_CLOCK,
        },
        clock_part="CAST(EXTRACT({part} FROM {column}) AS DOUBLE PRECISION)",
        table_exists_state="42P07",
        cuts_query="""
            SELECT MIN({id}) FROM (
                SELECT {id}, NTILE({parts}) OVER (ORDER BY {id}) AS part
                FROM {table} TABLESAMPLE SYSTEM (1)
            ) probe WHERE part > 1 GROUP BY part ORDER BY 1
        """,
        stores_nul=False,
        counts_utf16_units=False,
        has_escape_strings=True,
        staged_types=(),
        # Lets the server accept timestamps sent as strings.
        write_options={"stringtype": "unspecified"},
    ),
    # Derby ignores trailing spaces in comparisons, so the primary key includes the id's length.
    # It has no timezone-aware type, so new tables store timestamps as epoch microseconds.
    "derby": Dialect(
        jdbc_class="org.apache.derby.jdbc.EmbeddedDriver",
        column_types={"string": "CLOB", "int": "INT", "timestamp": "BIGINT"},
        # The longest string that Derby can compare.
        id_type="VARCHAR(32672)",
        primary_key='id_length GENERATED ALWAYS AS (LENGTH("id")), PRIMARY KEY ("id", id_length)',
        fit_types={"string": ("clob", "varchar"), "int": ("integer",)},
        time_forms={
            "bigint": TimeEncoding.EPOCH_MICROS,
            "timestamp": TimeEncoding.UTC_CLOCK,
        },
        clock_part="{part}({column})",
        table_exists_state="X0Y32",
        cuts_query="""
            SELECT {id} FROM (
                SELECT {id}, ROW_NUMBER() OVER () AS n FROM (SELECT {id} FROM {table} ORDER BY 1) s
            ) numbered WHERE MOD(n, (SELECT COUNT(*) / {parts} + 1 FROM {table})) = 0 ORDER BY 1
        """,
        stores_nul=True,
        counts_utf16_units=True,
        has_escape_strings=False,
        # These reject CLOB-typed nulls, and batch inserts convert timestamps via the JVM time zone.
        staged_types=("varchar", "timestamp"),
        write_options={},
    ),
}


def quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'
