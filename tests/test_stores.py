"""Tests for file-backed stores, scratch storage and topics."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error
from pyspark.sql.streaming import DataStreamReader

from tests.builders import (
    at,
    make_df,
    append_parquet_file,
    post,
    collect_dicts,
    collect_tuples,
    values,
)
from tests.conditions import StoreUnavailableError
from threadmill.operators.messages import encode_posts
from threadmill.reports.topic import offset_gaps
from threadmill.schemas import (
    ENVELOPE_SCHEMA,
    FEEDS_SCHEMA,
    LONG,
    POSTS_SCHEMA,
    schema_of,
)
from threadmill.sources import files, scratch
from threadmill.sources.files import read_records
from threadmill.sources.folders import BatchLog, CompactingLog, save_table
from threadmill.sources.settings import session_settings
from threadmill.sources.stores import open_topic
from threadmill.sources.tables import ParquetPostsTable
from threadmill.streaming.load import load_topic

KAFKA_RECORD_SCHEMA = """key binary, value binary, topic string, partition int, offset long,
    timestamp timestamp, timestampType int"""


def test_new_table_is_empty_and_has_posts_schema(stores):
    assert stores.table.read().isEmpty()
    assert stores.table.stored_schema() == POSTS_SCHEMA


def test_create_table_fails_if_path_contains_other_data(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ParquetPostsTable(
            spark, append_parquet_file(tmp_path / "plain", POSTS_SCHEMA, [post("a")])
        ).create()


def test_failed_replace_preserves_previous_version(spark, stores):
    table = stores.table
    table.append(make_df(spark, POSTS_SCHEMA, [post("kept")]))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            table.read().withColumn("text", raise_error("disk full").cast("string"))
        )
    assert values(table.read(), "id") == ["kept"]
    previous_location = table.location()
    table.replace(make_df(spark, POSTS_SCHEMA, [post("next")]))
    assert values(table.read(), "id") == ["next"]
    assert table.superseded() == [previous_location]


def test_create_table_preserves_data_when_success_file_is_missing(spark, stores):
    stores.table.append(make_df(spark, POSTS_SCHEMA, [post("kept")]))
    Path(stores.table.location(), "_SUCCESS").unlink()
    stores.table.create()
    assert values(stores.table.read(), "id") == ["kept"]


def test_save_table_overwrites_existing_rows(spark, tmp_path):
    path = str(tmp_path / "a folder with spaces")
    save_table(spark.range(3), path)
    assert values(save_table(spark.range(2), path).read(), "id") == [0, 1]


def test_batch_log_ignores_replayed_batch(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), spark.range(0).schema)
    log.record(0, lambda: spark.range(1))
    log.record(0, lambda: spark.range(5, 9))
    log.record(1, lambda: spark.range(1, 2))
    assert values(log.read(), "id") == [0, 1]
    assert values(log.read([1]), "id") == [1]


def test_compacting_log_reads_without_listing_all_batches(spark, tmp_path, monkeypatch):
    def open_log() -> CompactingLog:
        return CompactingLog(
            spark, str(tmp_path), schema_of(id=LONG), lambda df: df.coalesce(1)
        )

    for batch_id in range(50):
        open_log().record(batch_id, partial(spark.range, batch_id, batch_id + 1, 1, 1))
    patterns, original_find = [], files.find
    monkeypatch.setattr(
        files, "find", lambda *args: patterns.append(args[1]) or original_find(*args)
    )
    history_df = open_log().read(before=50)
    assert len(patterns) == len(history_df.inputFiles()) == 5
    assert not any("[0-9]" in pattern for pattern in patterns)
    assert (
        values(history_df, "id") == values(open_log().read(), "id") == list(range(50))
    )


def test_failed_log_compaction_preserves_all_batches(spark, tmp_path):
    def failing_merge(_):
        raise StoreUnavailableError

    log = CompactingLog(spark, str(tmp_path), schema_of(id=LONG), failing_merge)
    with pytest.raises(StoreUnavailableError):
        for batch_id in range(4):
            log.record(batch_id, partial(spark.range, batch_id, batch_id + 1))
    assert values(log.read(), "id") == [0, 1, 2, 3]


def test_scratch_cleanup_deletes_intermediates_and_keeps_result(spark):
    @scratch.keeping_only_result
    def double_ids(df):
        return scratch.Frozen(scratch.Frozen(df).rows.selectExpr("2 * id AS id")).rows

    scratch_dir = Path(urlsplit(scratch.shared_folder(spark)).path)
    initial_paths = set(scratch_dir.iterdir())
    with scratch.releasing():
        assert values(double_ids(spark.range(2)), "id") == [0, 2]
        assert len(set(scratch_dir.iterdir()) - initial_paths) == 1
    assert set(scratch_dir.iterdir()) == initial_paths


def test_snapshot_is_written_to_scratch_dir_and_deleted_on_exit(spark):
    with scratch.Frozen(spark.range(4), top=F.max("id")) as snapshot:
        assert (snapshot.count, snapshot.metrics) == (4, {"top": 3})
        snapshot_dir = Path(urlsplit(snapshot.rows.inputFiles()[0]).path).parent
        assert snapshot_dir.parent == Path(urlsplit(scratch.shared_folder(spark)).path)
    assert not snapshot_dir.exists()
    assert snapshot_dir.parent.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch.shared_folder(configured_spark) == "hdfs:///shared"


def test_reads_csv_feeds_and_enforces_schema(spark, tmp_path):
    feeds_path = tmp_path / "feeds.csv"
    feeds_path.write_text("subreddit,fetch_limit\na,1000\nb,\n")
    assert collect_tuples(read_records(spark, FEEDS_SCHEMA, str(feeds_path))) == [
        ("a", 1000),
        ("b", None),
    ]
    feeds_path.write_text("subreddit,fetch_limit\na,many\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_records(spark, FEEDS_SCHEMA, str(feeds_path)).collect()


def test_publish_assigns_contiguous_offsets_per_partition(spark, stores, either_size):
    messages = encode_posts(
        make_df(spark, POSTS_SCHEMA, [post(f"p{i}") for i in range(30)])
    )
    for num_partitions in (3, 5, 1):
        stores.topic.publish(messages.repartition(num_partitions))
    assert (
        len(set(collect_tuples(stores.topic.read(), "msg_partition", "msg_offset")))
        == 90
    )
    assert offset_gaps(stores.topic.read()).isEmpty()


class TestKafka:
    """Check the options passed to Spark's Kafka connector and the records read, without a broker."""

    @pytest.fixture
    def options(self, monkeypatch) -> dict:
        captured_options = {}

        def capture_options(builder, **options):
            captured_options.update(options)
            return builder

        monkeypatch.setattr(DataFrameReader, "options", capture_options)
        monkeypatch.setattr(DataFrameWriter, "options", capture_options)
        return captured_options

    def test_reads_from_earliest_offset(self, spark, monkeypatch, options):
        kafka_df = make_df(
            spark, KAFKA_RECORD_SCHEMA, [(None, b"{}", "posts", 3, 17, at(), 0)]
        )
        monkeypatch.setattr(DataFrameReader, "load", lambda _: kafka_df)
        with session_settings(
            spark, {"spark.threadmill.topic.kafka.client.id": "loader"}
        ):
            (message,) = collect_dicts(
                open_topic(spark, "kafka://a:1,b:2/posts").read()
            )
        assert message == dict(
            zip(ENVELOPE_SCHEMA.names, (17, 3, "posts", None, b"{}", at(), 0))
        )
        assert options.items() >= {
            ("kafka.bootstrap.servers", "a:1,b:2"),
            ("kafka.client.id", "loader"),
            ("subscribe", "posts"),
            ("startingOffsets", "earliest"),
        }

    def test_load_topic_streams_kafka_records(
        self, spark, monkeypatch, stores, tmp_path
    ):
        record = (None, b'{"id": "a", "text": "t"}', "posts", 3, 17, at(), 0)
        make_df(spark, KAFKA_RECORD_SCHEMA, [record]).write.parquet(
            str(tmp_path / "records")
        )
        kafka_stream = spark.readStream.schema(KAFKA_RECORD_SCHEMA).parquet(
            str(tmp_path / "records")
        )
        captured_options = {}

        def capture_options(reader, source: str = "", **options):
            captured_options.update(options or {"format": source})
            return reader

        monkeypatch.setattr(DataStreamReader, "format", capture_options)
        monkeypatch.setattr(DataStreamReader, "options", capture_options)
        monkeypatch.setattr(DataStreamReader, "load", lambda _: kafka_stream)
        topic = open_topic(spark, "kafka://a:1/posts")
        assert (
            load_topic(topic, stores.table, stores.quarantine, stores.progress).inserted
            == 1
        )
        expected = {
            "format": "kafka",
            "subscribe": "posts",
            "startingOffsets": "earliest",
        }
        assert captured_options.items() >= expected.items()

    def test_publish_sets_acks_all(self, spark, monkeypatch, options):
        monkeypatch.setattr(DataFrameWriter, "save", lambda _: None)
        messages = encode_posts(make_df(spark, POSTS_SCHEMA, [post("a")]))
        open_topic(spark, "kafka://a:1/posts").publish(messages)
        assert options == {
            "kafka.bootstrap.servers": "a:1",
            "topic": "posts",
            "kafka.acks": "all",
        }

    def test_url_requires_topic_name(self, spark):
        with pytest.raises(ValueError, match="kafka://host:port/name"):
            open_topic(spark, "kafka://a:1")
