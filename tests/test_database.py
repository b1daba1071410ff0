"""Tests for the JDBC posts table, using an embedded Derby database."""

from datetime import UTC, datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from tests.builders import (
    make_df,
    append_parquet_file,
    make_message,
    post,
    collect_tuples,
    values,
)
from threadmill.jobs.load import LoadReport
from threadmill.schemas import ENVELOPE_SCHEMA, POSTS_SCHEMA
from threadmill.sources import database, scratch
from threadmill.sources.database import (
    JdbcPostsTable,
    IncompatibleTableError,
    UnsupportedValueError,
    create_trial_table,
)
from threadmill.sources.dialects import DIALECTS
from threadmill.sources.stores import open_table
from threadmill.streaming.load import load_topic


@pytest.fixture
def table(spark) -> JdbcPostsTable:
    table = create_trial_table(spark)
    table.create()
    return table


def test_edge_case_values_round_trip_and_create_is_idempotent(spark, table):
    # Both instants are 01:30 in the test time zone, on the night daylight saving time ends.
    ambiguous_timestamps = [
        datetime(2025, 11, 2, hour, 0, 0, 1, UTC) for hour in (4, 5)
    ]
    rows = [
        post("a", text="", created_utc=ambiguous_timestamps[0]),
        post("a ", text="😀\0\n" * 30_000, created_utc=ambiguous_timestamps[1]),
        post("A", upvotes=-(2**31), author="trailing  ", source_url="é" * 40_000),
        *(
            post(post_id)
            for post_id in ("", " ", "a\t", "o'clock", "back\\slash", "😀", "～")
        ),
    ]
    posts_df = make_df(spark, POSTS_SCHEMA, rows)
    assert table.append(posts_df) == len(rows)
    table.create()
    assert collect_tuples(table.read()) == collect_tuples(posts_df)


def test_reads_are_partitioned_across_connections(spark, table):
    table.append(make_df(spark, POSTS_SCHEMA, [post(f"p{i}") for i in range(100)]))
    partition_sizes_df = (
        table.read().selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert sum(values(partition_sizes_df, "count")) == 100
    assert max(values(partition_sizes_df, "count")) <= 100 // table.connections + 1


def load(stores, table, *payloads: dict) -> LoadReport:
    append_parquet_file(
        Path(stores.topic.path),
        ENVELOPE_SCHEMA,
        [make_message(*entry) for entry in enumerate(payloads)],
    )
    return load_topic(stores.topic, table, stores.quarantine, stores.progress)


def create_external_table(spark, **type_overrides: str | None) -> JdbcPostsTable:
    """Simulate an externally managed table: uppercase column names, timestamps without time zone."""
    sql_types = {"string": "VARCHAR(20)", "int": "INT", "timestamp": "TIMESTAMP"}
    columns = {
        field.name: sql_types[field.dataType.simpleString()] for field in POSTS_SCHEMA
    } | type_overrides
    columns_ddl = ", ".join(
        f"{name} {sql_type}" for name, sql_type in sorted(columns.items()) if sql_type
    )
    table = create_trial_table(spark)
    with table._statement() as statement:
        statement.executeUpdate(
            f'CREATE TABLE "posts" ({columns_ddl}, PRIMARY KEY (id))'
        )
    return table


@pytest.mark.parametrize(
    "asked_id_bytes", [0, 10**6], ids=["scanning the key", "asking for ids"]
)
def test_load_respects_table_constraints(
    spark, table, stores, monkeypatch, asked_id_bytes
):
    monkeypatch.setattr(database, "ASKED_ID_BYTES", asked_id_bytes)
    table.append(make_df(spark, POSTS_SCHEMA, [post("o'clock")]))
    payloads = [
        post("o'clock"),
        post("new"),
        post("new"),
        {"id": "bare"},
        post("o'clock "),
    ]
    report = load(stores, table, *payloads)
    assert report == LoadReport(inserted=2, repeated=1, already_stored=1, rejected=1)
    assert values(table.read(), "id") == ["new", "o'clock", "o'clock "]
    assert values(stores.quarantine.read(), "reject_reason") == ["missing_text"]


def test_small_batch_fetches_only_matching_ids(spark, table, monkeypatch):
    table.append(make_df(spark, POSTS_SCHEMA, [post(f"p{i}") for i in range(100)]))
    monkeypatch.setattr(database, "prefilter", lambda df, *_: df)
    batch_ids_df = make_df(spark, "id string", [("p7",), ("unknown",)])
    assert values(table.stored_ids(batch_ids_df, 100), "id") == ["p7"]


def test_timestamps_without_time_zone_are_stored_as_utc(spark, stores):
    # As local times in the test time zone, the first is in a DST gap and the second in an overlap.
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 0, 1, UTC),
        datetime(2025, 11, 2, 1, 30, 59, 999_999, UTC),
    ]
    timestamps += [datetime(1582, 10, 10, tzinfo=UTC), None]
    posts = [
        post(f"p{i}", created_utc=timestamp) for i, timestamp in enumerate(timestamps)
    ]
    table = create_external_table(spark)
    assert load(stores, table, *posts).inserted == len(posts)
    assert collect_tuples(table.read()) == collect_tuples(
        make_df(spark, POSTS_SCHEMA, posts)
    )
    stored_hours = table._values('SELECT HOUR(created_utc) FROM "posts" ORDER BY id')
    assert stored_hours == ["2", "1", "0", None]


@pytest.mark.parametrize(
    "fault", [{"url": None}, {"upvotes": "SMALLINT"}, {"created_utc": "DATE"}]
)
def test_incompatible_schema_is_rejected_before_any_write(spark, stores, fault):
    table = create_external_table(spark, **fault)
    with pytest.raises(IncompatibleTableError, match=next(iter(fault))):
        load(stores, table, post("a"), {"id": "bare"})
    assert (
        not table._values('SELECT id FROM "posts"') and not stores.quarantine.exists()
    )


def test_oversized_value_fails_load_until_column_is_widened(spark, stores):
    table = create_external_table(spark)
    with pytest.raises(UnsupportedValueError, match="author of post b"):
        load(stores, table, post("a"), post("b", author="😀" * 10 + " "))
    assert table.read().isEmpty()
    with table._statement() as statement:
        statement.executeUpdate(
            'ALTER TABLE "posts" ALTER author SET DATA TYPE VARCHAR(21)'
        )
    assert load(stores, table).inserted == 2


def test_postgresql_dialect_rejects_nul_and_uses_escape_strings(spark):
    table = open_table(spark, "jdbc:postgresql://db.example/forum#posts#40")
    assert table.connections == 40
    is_unsupported = table._exceeds(
        "text", database.ColumnDefinition("text", "text", 2**31 - 1, 0)
    )
    texts_df = make_df(spark, "text string", [("a\0b",), ("x" * 50_000,)])
    assert values(texts_df.filter(is_unsupported), "text") == ["a\0b"]
    assert table.dialect.literal("\\'") == r"E'\\'''"


def test_insert_retry_skips_already_committed_rows(spark, table):
    posts = [post(f"p{i:02d}") for i in range(20)]
    table.append(make_df(spark, POSTS_SCHEMA, posts[:3]))
    table.append(make_df(spark, POSTS_SCHEMA, posts))
    assert values(table.read(), "id") == [row["id"] for row in posts]


def test_missing_table_fails_load(spark, stores):
    stores.topic.create()
    with pytest.raises(Py4JJavaError, match="does not exist"):
        load_topic(
            stores.topic, create_trial_table(spark), stores.quarantine, stores.progress
        )


def test_create_statement_includes_constraints():
    statement = DIALECTS["postgresql"].create_statement("posts")
    for constraint in (
        '"text" TEXT NOT NULL',
        '"downvotes" INT DEFAULT 0',
        'PRIMARY KEY ("id")',
    ):
        assert constraint in statement


def test_credentials_are_read_from_environment_and_hidden_in_repr(spark, monkeypatch):
    # This is a dummy password used only for testing.
    monkeypatch.setenv("THREADMILL_DB_PASSWORD", "made-up-word")
    table = open_table(
        spark, "jdbc:postgresql://db.example/forum?password=made-up-word#raw.posts"
    )
    assert (table.name, table.properties["password"]) == ("raw.posts", "made-up-word")
    assert "made-up-word" not in repr(table)


def test_embedded_database_is_rejected_on_cluster(spark, monkeypatch):
    scratch.shared_folder(spark)
    monkeypatch.setattr(scratch, "runs_in_one_process", lambda _: False)
    with pytest.raises(RuntimeError, match="database that all executors can reach"):
        create_trial_table(spark)
