"""Query plan tests for column pruning and shuffles, which determine cost at scale."""

import re

import pytest

from threadmill.operators.joins import prefilter
from threadmill.operators.listings import build_current_listing
from threadmill.operators.messages import get_valid_messages
from threadmill.plans.extracting import normalize_submissions
from threadmill.reports.catalog import REPORTS, get_report_inputs
from threadmill.sources.datasets import ForumData

# These run iterative joins over materialized data and are covered by the graph operator tests.
ITERATIVE_QUERIES = ("community_link_rank", "link_sharing_groups", "crosspost_roots")


@pytest.fixture
def data(spark, awkward_dir) -> ForumData:
    return ForumData(spark, awkward_dir)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name", [name for name in REPORTS if name not in ITERATIVE_QUERIES]
)
def test_reports_have_no_cross_join_global_window_or_row_wise_udf(data, plan_of, name):
    report = REPORTS[name]
    plan = plan_of(
        report(*(getattr(data, table)() for table in get_report_inputs(report)))
    )
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)


def test_listing_prunes_text_columns_and_limits_before_shuffle(data, plan_of):
    plan = plan_of(build_current_listing(data.sightings(), data.feeds()), "formatted")
    assert not re.search("selftext|title", plan)
    assert "row_number(), 1000, Partial" in plan


def test_post_bodies_are_not_shuffled(spark, awkward_dir, plan_of):
    plan = plan_of(normalize_submissions(spark, awkward_dir), "formatted")
    (shuffle_input,) = re.findall(r"\) Exchange\nInput .*", plan)
    assert "selftext" not in shuffle_input


def test_filters_do_not_reparse_messages(data, plan_of):
    messages_df = get_valid_messages(data.messages(), ["author", "upvotes"])
    filtered_df = messages_df.filter("author != 'None' AND upvotes > 0 AND id != ''")
    assert (
        plan_of(filtered_df).count("from_json")
        == plan_of(messages_df).count("from_json")
        == 2
    )


def test_prefilter_with_small_batch_does_not_shuffle_table(data, plan_of):
    plan = plan_of(
        prefilter(data.posts().select("id"), data.staged_posts().select("id"), 1_000)
    )
    assert "Exchange hashpartitioning" not in plan
    assert re.findall("ReadSchema: (.*)", plan) == ["struct<id:string>"] * 2


def test_prefilter_does_not_broadcast_large_batch(data, plan_of):
    plan = plan_of(
        prefilter(data.posts().select("id"), data.staged_posts().select("id"), 10**12)
    )
    assert "Broadcast" not in plan
