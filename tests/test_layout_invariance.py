"""Results do not depend on how the input is partitioned, and the job count does not grow with
the number of columns profiled."""

from __future__ import annotations

import os

from statline.operators import correlation, profile
from statline.plans import hitters
from tests.conftest import assert_same_rows


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_reports_same_under_repartition(spark):
    base = hitters.seasons(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    cols = list(hitters.STAT_COLUMNS)
    shuffled = base.repartition(11, "team_code")
    for make in (
        lambda d: profile.table_overview(d),
        lambda d: profile.quantile_table(d, cols),
        lambda d: correlation.correlation_matrix(d, cols).select("col_a", "col_b", "r"),
        lambda d: profile.box_stats(d, cols),
    ):
        assert_same_rows(_rows(make(base)), _rows(make(shuffled)))


def test_quantile_jobs_do_not_grow_with_columns(spark):
    base = hitters.seasons(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    tracker = spark.sparkContext.statusTracker()

    def jobs_for(cols):
        group = f"q{len(cols)}"
        spark.sparkContext.setJobGroup(group, group)
        profile.quantile_table(base, cols).collect()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(tracker.getJobIdsForGroup(group))

    assert jobs_for(list(hitters.STAT_COLUMNS)) == jobs_for(list(hitters.STAT_COLUMNS[:2]))
