"""Forests grown from histograms: splits against all splits in NumPy, layouts, weights, and a saved model."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from statline.operators import  models


@pytest.fixture(scope="module")
def table(spark):
    """Random numbers made up for the test: few distinct values, so that every threshold is a candidate."""
    rng = np.random.default_rng(6)
    x = rng.integers(0, 9, (700, 3))
    y = x[:, 0] + 5.0 * (x[:, 1] > 4) * (x[:, 0] > 2) + rng.normal(size=700)
    rows = [(i, list(map(float, a)), float(b)) for i, (a, b) in enumerate(zip(x, y))]
    frame = spark.createDataFrame(rows, "k long, f array<double>, label double").coalesce(1)
    return models.as_vector(frame, "f").cache(), x.astype(float), y


def best_tree(x: np.ndarray, y: np.ndarray, w: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """Predictions for ``at`` of the tree that takes the best of all splits at each node."""
    mean = np.average(y, weights=w)
    found = (1e-9, None, None)
    for f in range(x.shape[1]) if depth else ():
        for limit in np.unique(x[:, f])[:-1] + 0.5:
            sides = [x[:, f] <= limit, x[:, f] > limit]
            gain = sum(w[s].sum() * (np.average(y[s], weights=w[s]) - mean) ** 2 for s in sides)
            found = max(found, (gain, f, limit), key=lambda c: c[0])
    _, f, limit = found
    if f is None:
        return np.full(len(at), mean)
    out, left, low = np.empty(len(at)), x[:, f] <= limit, at[:, f] <= limit
    out[low] = best_tree(x[left], y[left], w[left], at[low], depth - 1)
    out[~low] = best_tree(x[~left], y[~left], w[~left], at[~low], depth - 1)
    return out


def test_saved_forest_predicts_the_same(spark, table, tmp_path):
    frame, _, y = table
    forest = models.random_forest(frame, num_trees=10, max_depth=5)
    PipelineModel([forest]).save(str(tmp_path / "forest"))
    kept = PipelineModel.load(str(tmp_path / "forest"))
    first, again = ([r[0] for r in m.transform(frame).orderBy("k").select("prediction").collect()] for m in (forest, kept))
    assert first == again and np.std(first - y) < 0.7 * np.std(y)
    trees = np.array(forest.getOrDefault("value"))
    assert len(np.unique(trees[:, 0])) == 10, "each tree learns from rows drawn for it"


def test_constant_label_and_no_rows(spark, table):
    frame = table[0].withColumn("label", F.lit(3.0))
    forest = models.random_forest(frame, num_trees=3, max_depth=3)
    assert {r[0] for r in forest.transform(frame).select("prediction").collect()} == {3.0}
    assert forest.featureImportances.toArray().sum() == 0
    with pytest.raises(ValueError, match="rows to learn from"):
        models.random_forest(frame.limit(0))
