"""Profiling, missing-value and outlier operators on small hand-made tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from statline.operators import missing, outliers, profile

TINY = [
    (1, "a", 10.0), (2, "a", 20.0), (3, "a", None), (4, "a", 40.0), (5, "b", 50.0),
    (6, "b", 60.0), (7, "b", None), (8, "c", 80.0), (9, None, 90.0), (10, "a", 1000.0),
]


@pytest.fixture(scope="module")
def tiny(spark):
    return spark.createDataFrame(TINY, "x long, grp string, y double")


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_classify_columns(tiny):
    roles = {r["column"]: (r["role"], r["distinct"]) for r in profile.classify_columns(tiny).collect()}
    assert roles == {"x": ("numeric", 10), "grp": ("categorical", 3), "y": ("numeric_categorical", 8)}


def test_table_overview_counts_nan_as_missing(spark):
    df = spark.createDataFrame([(1.0, "A"), (float("nan"), "A "), (None, None), (1.0, "A")], "v double, s string")
    got = {r["column"]: (r["non_null"], r["missing"], r["distinct"], r["type"]) for r in profile.table_overview(df).collect()}
    assert got == {"v": (2, 2, 1, "double"), "s": (3, 1, 2, "string")}


def test_category_summary_percent_of_all_rows(tiny):
    got = rows(profile.category_summary(tiny, ["grp"]), "level", "n", "percent")
    assert got == [("a", 5, 50.0), ("b", 3, 30.0), ("c", 1, 10.0)]


def test_target_mean_by_keeps_null_means_and_drops_null_keys(tiny, spark):
    got = rows(profile.target_mean_by(tiny, "y", ["grp"], "m"), "value", "m")
    assert got == [("a", 267.5), ("b", 55.0), ("c", 80.0)]
    df = spark.createDataFrame([("k", None), ("k", None), ("j", 1.0)], "g string, t double")
    assert rows(profile.target_mean_by(df, "t", ["g"], "m"), "value", "m") == [("j", 1.0), ("k", None)]


def test_histogram_edges_and_constant_column(tiny, spark):
    got = rows(profile.histogram(tiny, "x", 3), "bin", "low", "high", "count")
    assert got == [(1, 1.0, 4.0, 3), (2, 4.0, 7.0, 3), (3, 7.0, 10.0, 4)]
    const = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    assert rows(profile.histogram(const, "v", 2), "bin", "low", "high", "count") == [
        (1, 2.5, 3.0, 0), (2, 3.0, 3.5, 2)
    ]


def test_box_stats(tiny):
    r = profile.box_stats(tiny, ["y"]).first()
    assert (r["q1"], r["median"], r["q3"]) == (35.0, 55.0, 82.5)
    assert (r["lower_whisker"], r["upper_whisker"], r["n_beyond"]) == (10.0, 90.0, 1)


def test_missing_table_and_vs_target(tiny):
    got = rows(missing.missing_table(tiny), "column", "n_miss", "ratio", "rank")
    assert got == [("grp", 1, 10.0, 2), ("y", 2, 20.0, 1)]
    vs = rows(missing.missing_vs_target(tiny, "x", ["y"]), "column", "flag", "mean_target", "n_target")
    assert vs == [("y", 0, 5.625, 8), ("y", 1, 5.0, 2)]


def test_half_even_rounding(spark):
    df = spark.createDataFrame([(None,)] + [(1,)] * 7, "v long")
    assert missing.missing_table(df).first()["ratio"] == 12.5
    df = spark.createDataFrame([(None,)] + [(1,)] * 799, "v long")
    assert missing.missing_table(df).first()["ratio"] == 0.12


def test_impute_mean_and_after_winsorize(tiny):
    filled = missing.impute_mean(tiny, ["y"])
    assert {r["y"] for r in filled.where("x in (3, 7)").collect()} == {168.75}
    clipped = missing.impute_mean(outliers.winsorize(tiny, ["y"]), ["y"])
    assert {r["y"] for r in clipped.where("x in (3, 7)").collect()} == {62.96875}


def test_fences(tiny):
    low, up = outliers.fit_fences(tiny, ["y"], 0.5, 0.95)["y"]
    assert low == pytest.approx(-884.75) and up == pytest.approx(1621.25)
    assert outliers.fit_fences(tiny, ["y"], 0.25, 0.75, 0.0)["y"] == (0.0, 153.75)
    assert outliers.has_outliers(tiny, ["y"]).first()["has_outliers"] is False


def test_zero_valued_outlier_counts(spark):
    df = spark.createDataFrame([(0.0,)] + [(100.0 + i,) for i in range(20)], "v double")
    rep = outliers.outlier_report(df, ["v"], 0.25, 0.75).first()
    assert rep["n_low"] == 1 and rep["has_outliers"] is True


def test_remove_outliers_keeps_missing(tiny, spark):
    kept = outliers.remove_outliers(tiny, "y", 0.25, 0.75)
    assert kept.count() == 9
    assert kept.where(F.col("y").isNull()).count() == 2
    nan = spark.createDataFrame([(1, float("nan")), (2, 1.0), (3, 2.0)], "k long, y double")
    assert rows(outliers.remove_outliers(nan, "y"), "k", "y") == [(1, None), (2, 1.0), (3, 2.0)]


def test_cap_keeps_nulls(tiny):
    capped = outliers.winsorize(tiny, ["y"])
    vals = {r["x"]: r["y"] for r in capped.collect()}
    assert vals[10] == 153.75 and vals[3] is None and vals[1] == 10.0


def test_outlier_rows_and_preview(spark):
    data = [(k, 1.0 + (k % 7)) for k in range(1, 200)] + [(1000 + k, 500.0 + k) for k in range(12)]
    data += [(1003, 503.0)]  # a copy of a record
    df = spark.createDataFrame(data, "k long, v double")
    out = outliers.outlier_rows(df, "v", "k", 0.25, 0.75, 0.0)
    assert out.count() == 12 and {r["side"] for r in out.collect()} == {"high"}
    prev = outliers.outlier_preview(df, "v", "k", 0.25, 0.75)
    assert sorted(r["k"] for r in prev.collect()) == [1000, 1001, 1002, 1003, 1004]


def test_wide_missing_flags_and_long_flags(tiny):
    wide = missing.add_missing_flags(tiny)
    assert [c for c in wide.columns if c.endswith("_NA_FLAG")] == ["grp_NA_FLAG", "y_NA_FLAG"]
    assert {r["x"] for r in wide.where("y_NA_FLAG = 1").collect()} == {3, 7}
    long = missing.missing_flags(tiny, "x")
    assert long.count() == 20 and long.where("flag = 1").count() == 3


def test_mean_by_target(tiny):
    got = rows(profile.mean_by_target(tiny.withColumn("t", F.col("x") % 2), "t", ["y"]), "t", "mean")
    assert got == [(0, (20.0 + 40.0 + 60.0 + 80.0 + 1000.0) / 5), (1, (10.0 + 50.0 + 90.0) / 3)]
