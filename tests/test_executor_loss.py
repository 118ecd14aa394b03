"""Test that multi-step jobs return the same results when all executor data is lost between steps."""

from itertools import pairwise

import pytest

from lectern.exams import jobs as exams
from lectern.logs import jobs as logs
from lectern.operators.graphs import page_rank
from lectern.plans.settings import settings
from lectern.subtitles import jobs as subtitles
from lectern.visits import jobs as visits
from tests.support import CLUSTER_LIKE_CONF, assert_matches_sql, create_df
from tests.test_graphs import assert_page_rank
from tests.test_sql_agreement import SQL_BY_JOB

JOBS = (
    subtitles.subtitle_vocabulary_sorted,
    subtitles.course_families,
    logs.log_fatal_context,
    exams.exam_top_students,
    visits.user_visit_ranking,
)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_jobs_recover_from_executor_loss(spark, odd, losses, job):
    with settings(spark, CLUSTER_LIKE_CONF):
        assert_matches_sql(job(spark, odd), SQL_BY_JOB[job], odd)
    assert len(losses) > 1


def test_page_rank_recomputes_adjacency_lists(spark, losses):
    edges = [*pairwise(range(30)), *[(0, leaf) for leaf in range(30, 60)]]
    assert_page_rank(page_rank(create_df(spark, "a long, b long", edges)), edges)
    assert len(losses) > 3
