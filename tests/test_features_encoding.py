"""Derived features, encoders and the scaler on small hand-made tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from statline.operators import encoding, features

TINY = [
    (1, "a", 10.0), (2, "a", 20.0), (3, "a", None), (4, "a", 40.0), (5, "b", 50.0),
    (6, "b", 60.0), (7, "b", None), (8, "c", 80.0), (9, None, 90.0), (10, "a", 1000.0),
]


@pytest.fixture(scope="module")
def tiny(spark):
    return spark.createDataFrame(TINY, "x long, grp string, y double")


def codes(df, key="x", code="code"):
    return [r[code] for r in df.orderBy(key).collect()]


def test_quantile_bins_right_closed(tiny, spark):
    assert codes(features.quantile_bins(tiny, "x")) == [0, 0, 1, 1, 2, 2, 3, 3, 4, 4]
    six = spark.createDataFrame([(i,) for i in range(1, 7)], "x long")
    binned = features.quantile_bins(six, "x")
    assert codes(binned) == [0, 0, 1, 2, 3, 4]
    assert [r["label"] for r in binned.orderBy("x").collect()][:3] == ["poor", "poor", "fair"]


def test_quantile_bins_duplicate_edges_fail(spark):
    df = spark.createDataFrame([(v,) for v in (0, 0, 0, 0, 1, 2)], "x long")
    with pytest.raises(ValueError):
        features.quantile_bins(df, "x")


def test_quantile_bins_null_stays_null(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(10)] + [(10, None)], "k long, x double")
    r = features.quantile_bins(df, "x").where("k = 10").first()
    assert r["code"] is None and r["label"] is None


def test_ratio_and_exact_product(spark):
    df = spark.createDataFrame([(1, 2_000_000, 2_000, 3), (2, 5, 0, None), (3, -2, 3, 4)], "k long, a int, b int, c int")
    r = {x["k"]: x["r"] for x in features.ratio_feature(df, "a", "b", "r").collect()}
    assert r == {1: 1000.0, 2: None, 3: -2 / 3}
    p = {x["k"]: x["p"] for x in features.product_feature(df, ["a", "b"], "p").collect()}
    assert p == {1: 4_000_000_000, 2: 0, 3: -6}
    p3 = {x["k"]: x["p"] for x in features.product_feature(df, ["a", "b", "c"], "p").collect()}
    assert p3[2] is None and p3[3] == -24


def test_select_numeric_columns(tiny):
    assert features.select_columns(tiny, numeric=True).columns == ["x", "y"]
    assert features.select_columns(tiny, exclude=["y"]).columns == ["x", "grp"]


def test_one_hot_drops_first_level_and_zeroes_nulls(tiny):
    wide = encoding.one_hot_encode(tiny, ["grp"])
    assert [c for c in wide.columns if c.startswith("grp")] == ["grp_b", "grp_c"]
    null_row = wide.where("x = 9").first()
    assert (null_row["grp_b"], null_row["grp_c"]) == (0, 0)
    long = encoding.one_hot_long(tiny, "x", ["grp"])
    assert long.count() == 20
    assert {(r["level"], r["indicator"]) for r in long.where("x = 5").collect()} == {("b", 1), ("c", 0)}
    with_na = encoding.one_hot_encode(tiny, ["grp"], dummy_na=True)
    assert with_na.where("x = 9").first()["grp_nan"] == 1


def test_label_encode_sorted_codes(spark):
    df = spark.createDataFrame([(1, "N"), (2, "A"), (3, " A"), (4, None), (5, "a"), (6, "A")], "k long, v string")
    got = {r["k"]: r["NEW_v_num"] for r in encoding.label_encode(df, ["v"]).collect()}
    assert got == {1: 2, 2: 1, 3: 0, 4: None, 5: 3, 6: 1}


def test_rare_encode_thresholds(tiny):
    same = encoding.rare_encode(tiny, ["grp"], 0.1)
    assert sorted(str(r["grp"]) for r in same.collect()) == sorted(str(t[1]) for t in TINY)
    grouped = {r["x"]: r["grp"] for r in encoding.rare_encode(tiny, ["grp"], 0.2).collect()}
    assert grouped[8] == "Rare" and grouped[9] is None and grouped[5] == "b"


def test_rare_analysis(tiny):
    got = {r["level"]: (r["n_levels"], r["n"], r["ratio"], r["mean_target"]) for r in
           encoding.rare_analysis(tiny, "y", ["grp"]).collect()}
    assert got == {"a": (3, 5, 0.5, 267.5), "b": (3, 3, 0.3, 55.0), "c": (3, 1, 0.1, 80.0)}


def test_standard_scale(tiny, spark):
    scaled = encoding.standard_scale(tiny.withColumn("k", F.col("x")), ["x", "y"])
    first = scaled.where("k = 1").first()
    assert first["x"] == pytest.approx(-1.566699, abs=1e-6)
    assert scaled.where("y is null").count() == 2
    const = spark.createDataFrame([(5.0,), (5.0,), (None,)], "c double")
    assert sorted(str(r["c"]) for r in encoding.standard_scale(const, ["c"]).collect()) == ["0.0", "0.0", "None"]
    stats = scaled.agg(F.avg("x"), F.stddev_pop("x")).first()
    assert stats[0] == pytest.approx(0.0, abs=1e-12) and stats[1] == pytest.approx(1.0)


def test_ordinal_encode_raises_on_unknown(spark):
    df = spark.createDataFrame([("low",), ("high",), (None,)], "t string")
    enc = encoding.ordinal_encode(df, "t", ["low", "mid", "high"])
    assert sorted(str(r["t"]) for r in enc.collect()) == ["0", "2", "None"]
    bad = spark.createDataFrame([("huge",)], "t string")
    with pytest.raises(Exception):
        encoding.ordinal_encode(bad, "t", ["low"]).collect()


def test_level_table_ranks_levels_in_sorted_order(spark):
    rows = [(k, f"v{k % 37:03d}", None if k % 5 == 0 else f"w{k % 11}") for k in range(400)]
    df = spark.createDataFrame(rows, "k long, a string, b string").repartition(3)
    found = {(r["column"], r["level"]): (r["code"], r["n_levels"]) for r in encoding.level_table(df, ["a", "b"]).collect()}
    levels = {"a": sorted({r[1] for r in rows}), "b": sorted({r[2] for r in rows} - {None})}
    assert found == {(c, v): (i, len(vs)) for c, vs in levels.items() for i, v in enumerate(vs)}


def test_one_hot_vectors_take_any_number_of_levels(spark):
    rows = [(i, f"v{i % 1_500:04d}" if i % 100 else None, "only", "ab"[i % 2]) for i in range(4_000)]
    df = spark.createDataFrame(rows, "id int, many string, one string, two string")
    coded = encoding.one_hot_vectors(df, ["many", "one", "two"], "v")
    assert coded.columns == ["id", "many", "one", "two", "v"]
    levels = sorted({many for _, many, _, _ in rows if many})[1:]
    for r in coded.collect():
        expected = [levels.index(r["many"])] if r["many"] in levels else []
        expected += [len(levels)] if r["two"] == "b" else []
        assert r["v"].size == len(levels) + 1 and r["v"].indices.tolist() == expected and set(r["v"].values) <= {1.0}
    whole = encoding.one_hot_vectors(df.limit(3), ["two"], "v", drop_first=False)
    assert sorted(tuple(r["v"].toArray()) for r in whole.collect()) == [(0.0, 1.0), (1.0, 0.0), (1.0, 0.0)]
    assert encoding.one_hot_vectors(df, ["one"], "v").first()["v"].size == 0
