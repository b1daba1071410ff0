"""Tests for the posts table in the Spark session catalog, bucketed by ID."""

import uuid

import pytest
from pyspark.errors import AnalysisException

from tests.builders import make_df, post
from threadmill.schemas import POSTS_SCHEMA
from threadmill.sources.stores import open_table
from threadmill.streaming.load import load_topic


@pytest.fixture
def table(spark):
    return open_table(spark, f"catalog:posts_{uuid.uuid4().hex}#8")


def test_anti_join_on_bucketed_id_shuffles_only_the_batch(
    spark, table, as_if_large, capsys
):
    batch_df = make_df(spark, POSTS_SCHEMA, [post(f"p{i}") for i in range(100)])
    table.create()
    assert table.append(batch_df) == 100
    assert len(table.read().inputFiles()) == 8
    batch_df.join(table.read().select("id"), "id", "left_anti").explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1
    assert "Bucketed: true" in plan


def test_load_fails_when_table_is_missing(table, stores):
    stores.topic.create()
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        load_topic(stores.topic, table, stores.quarantine, stores.progress)
