"""Differential checks against pandas on random small tables with nulls and ties."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from statline.operators import missing, outliers, profile

values = st.lists(
    st.one_of(st.none(), st.integers(min_value=-50, max_value=50).map(float)),
    min_size=1,
    max_size=40,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(xs=values)
def test_describe_and_fences_match_pandas(spark, xs):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(xs)], "k long, x double")
    s = pd.Series([np.nan if v is None else v for v in xs], dtype="float64")
    got = profile.describe_numeric(df, ["x"]).first()
    assert got["count"] == s.count()
    if s.count() == 0:
        assert got["mean"] is None and got["q50"] is None
        return
    assert got["mean"] == pytest.approx(s.mean())
    assert got["q25"] == pytest.approx(s.quantile(0.25)) and got["q75"] == pytest.approx(s.quantile(0.75))
    if s.count() > 1:
        assert got["std"] == pytest.approx(s.std(ddof=1), abs=1e-9)
    else:
        assert got["std"] is None
    low, up = outliers.fit_fences(df, ["x"], 0.25, 0.75)["x"]
    q1, q3 = s.quantile(0.25), s.quantile(0.75)
    assert low == pytest.approx(q1 - 1.5 * (q3 - q1)) and up == pytest.approx(q3 + 1.5 * (q3 - q1))
    n_out = outliers.outlier_count(df, ["x"], 0.25, 0.75, None).first()["n_outliers"]
    assert n_out == int(((s < low) | (s > up)).sum())
    filled = missing.impute_mean(df, ["x"]).orderBy("k").collect()
    expected = s.fillna(s.mean())
    assert all(math.isclose(r["x"], e) for r, e in zip(filled, expected))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(xs=st.lists(st.integers(min_value=0, max_value=1000), min_size=10, max_size=60, unique=True))
def test_quantile_bins_match_pandas_qcut(spark, xs):
    from statline.operators import features

    df = spark.createDataFrame([(i, v) for i, v in enumerate(xs)], "k long, x long")
    got = [r["code"] for r in features.quantile_bins(df, "x").orderBy("k").collect()]
    expected = list(pd.qcut(pd.Series(xs), 5, labels=False))
    assert got == expected
