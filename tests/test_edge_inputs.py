"""Tables with nothing missing, a column with everything missing, repeated values, and no shared folder."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from statline.functions import quantiles
from statline.operators.features import quantile_bins
from statline.operators.missing import missing_flags, missing_vs_target
from statline.session import shared_dir


def test_flags_of_a_complete_table(spark):
    df = spark.createDataFrame([(1, 2.0), (2, 3.0)], "id bigint, y double")
    flags = missing_flags(df, "id")
    assert flags.columns == ["id", "column", "flag"] and flags.count() == 0
    assert missing_vs_target(df, "y").columns == ["column", "flag", "mean_target", "n_target"]
    assert missing_vs_target(df, "y").count() == 0


def test_bins_of_an_empty_column(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "id bigint, x double")
    assert [(r["code"], r["label"]) for r in quantile_bins(df, "x").collect()] == [(None, None)] * 2


def test_repeated_values_settle_quickly(spark, monkeypatch):
    rounds = []
    refine = quantiles._refine
    monkeypatch.setattr(quantiles, "_refine", lambda *a: rounds.append(1) or refine(*a))
    df = spark.range(20_000).select((F.col("id") % 20).alias("x"))
    got = quantiles.select_ranks(df, {"x": F.col("x")}, {"x": [5000, 10_000, 15_500]}, max_bracket_rows=100)
    assert got["x"] == {5000: 5, 10_000: 10, 15_500: 15}
    assert len(rounds) <= 3


def test_shared_folder_must_be_named():
    unset = SimpleNamespace(get=lambda *_: None)
    session = SimpleNamespace(conf=unset, sparkContext=SimpleNamespace(getConf=lambda: unset))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(session)
