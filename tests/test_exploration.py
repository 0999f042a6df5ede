"""The exploration report holds every section, consistent with the single-purpose jobs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from statline.operators import profile
from statline.plans import hitters


def test_exploration_report_sections(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    report = hitters.explore_salary_report(spark, path)
    sections = {r["section"]: r["n"] for r in report.groupBy("section").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert sections["role"] == 28
    assert sections["salary_histogram"] == 100 and sections["log_salary_histogram"] == 50
    assert sections["numeric_summary"] == 17 * 17 and sections["box_stats"] == 17 * 6
    assert sections["histogram"] == 17 * 20
    means = report.where("section = 'target_mean_by_number'").select("column").distinct()
    assert {r["column"] for r in means.collect()} == set(hitters.STAT_COLUMNS)
    hist_total = report.where("section = 'salary_histogram'").agg(F.sum("value")).first()[0]
    present = hitters.describe_numeric(spark, path).where("column = 'salary'").first()["count"]
    assert hist_total == present


def test_histograms_and_means_of_many_columns(spark):
    nan = float("nan")
    rows = [(0, 1.0, None), (1, nan, None), (1, 3.0, None), (20, 5.0, None), (None, None, None)]
    df = spark.createDataFrame(rows, "a int, b double, c double")
    found = {(r["column"], r["bin"]): r for r in profile.column_histograms(df, ["a", "b", "c"]).collect()}
    assert len(found) == 40 and not any(c == "c" for c, _ in found)
    assert {k: r["count"] for k, r in found.items() if r["count"]} == {
        ("a", 1): 1, ("a", 2): 2, ("a", 20): 1, ("b", 1): 1, ("b", 11): 1, ("b", 20): 1
    }
    assert (found["a", 2]["low"], found["a", 2]["high"]) == (1.0, 2.0)
    means = {(r["column"], r["value"]): r["m"] for r in profile.target_mean_by_number(df, "b", ["a", "b"], "m").collect()}
    assert means == {("a", 0.0): 1.0, ("a", 1.0): 3.0, ("a", 20.0): 5.0, ("b", 1.0): 1.0, ("b", 3.0): 3.0, ("b", 5.0): 5.0}
