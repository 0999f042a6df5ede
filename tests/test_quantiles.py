"""Exact order statistics against NumPy, including the narrowing path for large brackets."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from statline.functions.quantiles import approx_quantiles, exact_quantiles, select_ranks

PROBS = [0.0, 0.05, 0.25, 0.5, 0.72, 0.75, 0.83, 0.95, 0.99, 1.0]


def _values():
    rng = np.random.default_rng(7)
    vals = [float(v) for v in rng.normal(100, 30, 3000).round(2)]
    vals += [55.5] * 1600  # a hot value holding about a third of the rows
    vals += [None] * 50
    vals += [float("nan")] * 20
    return vals


@pytest.fixture(scope="module")
def frame(spark):
    vals = _values()
    rows = [(i, v, None if v is None or v != v else int(v)) for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "id long, x double, k long").repartition(5)


@pytest.mark.parametrize("max_bracket", [10_000_000, 200, 7])
def test_exact_quantiles_match_numpy(frame, max_bracket):
    x = F.nanvl("x", F.lit(None).cast("double"))
    got = exact_quantiles(frame, {"x": x, "k": F.col("k").cast("double")}, PROBS,
                          max_bracket_rows=max_bracket, accuracy=100)
    clean = np.array([v for v in _values() if v is not None and v == v])
    for j, p in enumerate(PROBS):
        assert got["x"][j] == pytest.approx(np.quantile(clean, p), rel=1e-12, abs=1e-9)
        assert got["k"][j] == pytest.approx(np.quantile(clean.astype(int), p), rel=1e-12)


def test_select_ranks_on_long_values_is_exact(spark):
    big = [(2**62 + 3 * i) for i in range(500)] + [None]
    df = spark.createDataFrame([(v,) for v in big], "h long")
    got = select_ranks(df, {"h": F.col("h")}, {"h": [0, 17, 250, 499, 500]}, max_bracket_rows=10,
                       accuracy=50)["h"]
    assert got == {0: 2**62, 17: 2**62 + 51, 250: 2**62 + 750, 499: 2**62 + 1497}


def test_empty_and_single_value(spark):
    df = spark.createDataFrame([(None,), (3.0,)], "x double")
    assert exact_quantiles(df, {"x": F.col("x")}, [0.0, 0.5, 1.0])["x"] == [3.0, 3.0, 3.0]
    empty = spark.createDataFrame([(None,)], "x double")
    assert exact_quantiles(empty, {"x": F.col("x")}, [0.5])["x"] == [None]


def test_approx_quantiles_stay_within_rank_error(frame):
    clean = np.sort(np.array([v for v in _values() if v is not None and v == v]))
    x = F.nanvl("x", F.lit(None).cast("double"))
    got = approx_quantiles(frame, {"x": x}, PROBS, accuracy=10_000)["x"]
    n = len(clean)
    for p, v in zip(PROBS, got):
        below = np.searchsorted(clean, v, side="left")
        upto = np.searchsorted(clean, v, side="right")
        assert v in clean
        assert below - 0.001 * n <= p * n <= upto + 0.001 * n
    assert got[0] == clean[0] and got[-1] == clean[-1]


def test_few_passes_for_any_data(spark, monkeypatch):
    """Made-up columns: widely spread, mostly one value, and all distinct."""
    from statline.functions import quantiles

    rounds = []
    refine = quantiles._refine
    monkeypatch.setattr(quantiles, "_refine", lambda *a: rounds.append(1) or refine(*a))
    df = spark.range(200_000).selectExpr(
        "id", "case when id % 10 = 0 then id else 5 end as mostly", "exp(id / 500.0) * (1 - 2 * (id % 2)) as wide"
    )
    sources = {c: df[c].cast("double") for c in df.columns}
    found = quantiles.exact_quantiles(df, sources, (0.1, 0.5, 0.95), max_bracket_rows=1_000)
    assert len(rounds) <= 2
    for name, values in df.select(*[e.alias(c) for c, e in sources.items()]).toPandas().items():
        assert found[name] == pytest.approx(list(values.quantile([0.1, 0.5, 0.95])), rel=1e-12)


def test_large_tables_are_counted_not_sketched(spark, monkeypatch):
    """Made-up numbers with both infinities, both zeros, NaN and the ends of the integers, against a plain sort."""
    monkeypatch.setattr(F, "percentile_approx", lambda *a: pytest.fail("one sketch for each quantile is too slow"))
    rng = np.random.default_rng(3)
    x = [*rng.normal(0, 5, 900), *[0.25] * 200, 0.0, -0.0, np.inf, -np.inf, np.nan, 1e300, -5e-324]
    k = [*rng.integers(-(2**40), 2**40, len(x) - 2), 2**63 - 1, -(2**63)]
    df = spark.createDataFrame([(float(a), int(b)) for a, b in zip(x, k)], "x double, k long").repartition(3)
    every = range(len(x))
    got = select_ranks(df, {"x": F.col("x"), "k": F.col("k")}, {"x": every, "k": every}, max_bracket_rows=20)
    assert [got["k"][r] for r in every] == sorted(map(int, k))
    assert np.array_equal([got["x"][r] for r in every], np.sort(x), equal_nan=True)


def test_split_of_a_distinct_table_runs_few_jobs(spark):
    from statline.operators.ordering import train_test_split

    spark.sparkContext.setJobGroup("split-jobs", "split")
    try:
        table = spark.range(5_000).selectExpr("id % 4000 as id").distinct()
        assert train_test_split(table, "id").where("split = 'test'").count() == 800
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("split-jobs")) <= 16
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
