"""Correlation, ordering, splitting and folds, including results under repartitioning."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from statline.operators import correlation, ordering


def test_pairwise_complete_r(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, None), (4.0, 4.0)], "a double, t double")
    r = correlation.target_correlation(df, ["a"], "t").first()
    assert r["r"] == pytest.approx(1.0) and r["level"] == "high"


def test_constant_column_is_null_and_low(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "t double, c double")
    r = correlation.target_correlation(df, ["c"], "t").first()
    assert r["r"] is None and r["level"] == "low"
    m = {(x["col_a"], x["col_b"]): x["r"] for x in correlation.correlation_matrix(df, ["t", "c"]).collect()}
    assert m[("c", "c")] is None and m[("t", "t")] == 1.0 and m[("t", "c")] is None


def test_matrix_matches_numpy_and_is_symmetric(spark):
    rng = np.random.default_rng(3)
    a = rng.normal(size=200)
    b = 0.5 * a + rng.normal(size=200)
    c = -a + 0.01 * rng.normal(size=200)
    rows = [(float(x), float(y) if i % 17 else None, float(z)) for i, (x, y, z) in enumerate(zip(a, b, c))]
    df = spark.createDataFrame(rows, "a double, b double, c double").repartition(3)
    m = {(x["col_a"], x["col_b"]): x["r"] for x in correlation.correlation_matrix(df).collect()}
    keep = [i for i in range(200) if i % 17]
    assert m[("a", "b")] == pytest.approx(np.corrcoef(a[keep], b[keep])[0, 1], rel=1e-9)
    assert m[("a", "c")] == pytest.approx(np.corrcoef(a, c)[0, 1], rel=1e-9)
    assert all(m[(x, y)] == m[(y, x)] for x, y in m)
    red = {r["column"]: r["first_partner"] for r in correlation.redundant_columns(df).collect()}
    assert red == {"c": "a"}


def test_sort_and_index_matches_brute_force(spark):
    rows = [(k, None if k % 9 == 0 else float(k % 5)) for k in range(1, 301)]
    df = spark.createDataFrame(rows, "k long, s double").repartition(7)
    got = {r["k"]: r["idx"] for r in ordering.sort_and_index(df, "s", "k", partitions=4).collect()}
    order = sorted(rows, key=lambda r: (r[1] is None, r[1] if r[1] is not None else 0, r[0]))
    assert got == {k: i for i, (k, _) in enumerate(order)}


def test_split_is_exact_and_repeatable(spark):
    df = spark.createDataFrame([(k,) for k in range(1, 1001)], "k long")
    a = {r["k"]: r["split"] for r in ordering.train_test_split(df, "k").collect()}
    b = {r["k"]: r["split"] for r in ordering.train_test_split(df.repartition(13), "k").collect()}
    assert a == b
    assert sum(v == "test" for v in a.values()) == 200
    odd = spark.createDataFrame([(k,) for k in range(1, 323)], "k long")
    assert ordering.train_test_split(odd, "k").where("split = 'test'").count() == math.ceil(0.2 * 322)


def test_stratified_folds_cut_classes_into_runs(spark):
    rows = [(k, 1 if k % 10 == 0 else 0) for k in range(1, 208)]
    df = spark.createDataFrame(rows, "k long, y int").repartition(4)
    folds = {r["k"]: r["fold"] for r in ordering.stratified_folds(df, "k", "y", 10).collect()}
    for label in (0, 1):
        keys = sorted(k for k, y in rows if y == label)
        starts = ordering.run_bounds(len(keys), 10) + [len(keys)]
        expected = {keys[i]: f for f in range(10) for i in range(starts[f], starts[f + 1])}
        assert {k: folds[k] for k in keys} == expected


def test_head_tail_with_copies(spark):
    rows = [(1, "x")] * 50 + [(k, "y") for k in range(2, 30)]
    df = spark.createDataFrame(rows, "k long, v string")
    got = ordering.head_tail(df, "k", 5, ["v"])
    heads = sorted(r["k"] for r in got.where("end = 'head'").collect())
    tails = sorted(r["k"] for r in got.where("end = 'tail'").collect())
    assert heads == [1, 2, 3, 4, 5] and tails == [25, 26, 27, 28, 29]


def test_plans_use_no_python_udf(spark):
    df = spark.createDataFrame([(float(i), float(i % 3)) for i in range(50)], "a double, b double")
    for out in (correlation.correlation_matrix(df), ordering.train_test_split(df.withColumn("k", F.col("a").cast("long")), "k")):
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_split_breaks_hash_ties_by_key(spark, monkeypatch):
    # A deliberately coarse hash so that many keys share the boundary value.
    monkeypatch.setattr(ordering, "split_hash", lambda key, seed: (F.col(key) % 3))
    df = spark.createDataFrame([(k,) for k in range(1, 101)], "k long").repartition(4)
    test = sorted(r["k"] for r in ordering.train_test_split(df, "k").where("split = 'test'").collect())
    assert test == sorted(k for k in range(1, 101) if k % 3 == 0)[:20]


def test_hot_value_and_hot_copies(spark):
    # A third of the rows share one salary, and one record is copied many times.
    rows = [(k, 100.0) for k in range(1, 301)] + [(k, float(k)) for k in range(301, 901)]
    rows += [(5, 100.0)] * 200
    df = spark.createDataFrame(rows, "k long, s double").repartition(6)
    from statline.functions.columns import one_per_key

    recs = one_per_key(df, "k")
    assert recs.count() == 900
    idx = {r["k"]: r["idx"] for r in ordering.sort_and_index(recs, "s", "k", partitions=4).collect()}
    order = sorted(set(rows), key=lambda r: (r[1], r[0]))
    assert idx == {k: i for i, (k, _) in enumerate(order)}
    assert ordering.smallest_keys(df, "k", 3) == [1, 2, 3]


def test_correlation_equals_pandas_with_gaps(spark):
    """Random numbers made up for the test, with gaps, a constant, far-off means and a column that is constant where shared."""
    import numpy as np
    import pandas as pd

    rng = np.random.default_rng(8)
    x = rng.normal(size=(500, 4))
    table = pd.DataFrame({"a": x[:, 0], "b": 1e7 + x[:, 0] + x[:, 1], "c": x[:, 2] * 1e-6, "d": 0.1, "e": x[:, 3]})
    table.loc[rng.random(500) < 0.3, "a"] = np.nan
    table.loc[rng.random(500) < 0.3, "c"] = np.nan
    table["f"] = np.where(table["a"].isna(), x[:, 3], 2.0)
    table["g"] = np.where(np.arange(500) < 1, 1.0, np.nan)
    found = {(r["col_a"], r["col_b"]): r["r"] for r in correlation.correlation_matrix(spark.createDataFrame(table).repartition(5)).collect()}
    expected = table.corr()
    for a in table:
        for b in table:
            wanted = expected.loc[a, b]
            if "d" in (a, b) or "g" in (a, b) or {a, b} == {"a", "f"}:
                assert found[a, b] is None
            else:
                assert abs(found[a, b] - wanted) < 1e-7, (a, b)
    assert correlation.correlation_matrix(spark.createDataFrame(table).limit(0)).where("r is not null").count() == 0


def test_split_of_more_keys_than_are_ordered(spark, monkeypatch):
    """The test part has the smallest hashes, also where these are counted in ranges."""
    monkeypatch.setattr(ordering, "ORDERED_HASHES", 100)
    keys = spark.range(3_001).select(F.col("id").cast("string").alias("k"))
    rows = ordering.train_test_split(keys, "k").withColumn("h", ordering.split_hash("k", 17)).orderBy("h").collect()
    assert [r["split"] for r in rows] == ["test"] * 601 + ["train"] * 2_400
