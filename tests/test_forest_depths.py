"""A forest cut off at smaller depths against forests fitted with these limits."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def table(spark):
    """Random numbers made up for the test."""
    rng = np.random.default_rng(4)
    x = rng.normal(size=(600, 3))
    y = x[:, 0] * 2 + np.sin(3 * x[:, 1]) + rng.normal(0, 0.3, 600)
    rows = [(*map(float, a), float(b), float(b > 1), i % 3) for i, (a, b) in enumerate(zip(x, y))]
    frame = spark.createDataFrame(rows, "a double, b double, c double, y double, high double, fold int").coalesce(1)
    return VectorAssembler(inputCols=["a", "b", "c"], outputCol="vec").transform(frame).cache()


def test_folds_of_many_classes(spark):
    """1,500 classes: each is cut as plain Python cuts it."""
    from statline.operators.ordering import run_bounds, stratified_folds

    rows = [(i, i * 7919 % 1_500 if i % 50 else None) for i in range(6_000)]
    found = {r["id"]: r["fold"] for r in stratified_folds(spark.createDataFrame(rows, "id int, kind int"), "id", "kind", 3).collect()}
    members: dict = {}
    for i, kind in rows:
        members.setdefault(kind, []).append(i)
    assert all(found[i] is None for i in members.pop(None))
    for ids in members.values():
        starts = run_bounds(len(ids), 3)
        assert [found[i] for i in sorted(ids)] == [sum(s <= at for s in starts) - 1 for at in range(len(ids))]
    whole = stratified_folds(spark.range(10), "id", None, 4)
    assert [r["fold"] for r in whole.orderBy("id").collect()] == [0, 0, 0, 1, 1, 1, 2, 2, 3, 3]
    assert stratified_folds(spark.range(0), "id", None, 4).where(F.col("fold").isNull()).count() == 0
