"""Test that results stay exact when Spark recomputes stages after losing shuffle output."""

import pytest

from tests.comparing import assert_same_result, run_sql
from tests.conditions import losing_shuffle_outputs
from threadmill.plans.catalog import get_equivalent_sql, get_named_queries


def count_retried_stages(spark, group_id: str) -> int:
    tracker = spark.sparkContext.statusTracker()
    jobs = filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id)))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    return sum(stage.currentAttemptId > 0 for stage in stages)


@pytest.fixture
def job_group(spark):
    spark.sparkContext.setJobGroup("losses", "Jobs that lose their shuffle outputs")
    yield "losses"
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_writes_salted_joins_and_split_groups_tolerate_shuffle_loss(
    spark, awkward_dir, as_if_large, job_group
):
    with losing_shuffle_outputs(spark):
        for query_name in (
            "run_end_to_end",
            "post_score_history",
            "community_author_overlap",
        ):
            expected = run_sql(awkward_dir, get_equivalent_sql(query_name))
            assert_same_result(
                get_named_queries()[query_name](spark, awkward_dir), expected
            )
    assert count_retried_stages(spark, job_group) > 0
