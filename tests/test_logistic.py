"""Logistic regressions without each fold, fitted together, against Spark's own fits one by one."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from statline.operators import logistic, models


def table(spark, high):
    """Random numbers made up for the test; ``high`` makes the label from the features and noise."""
    rng = np.random.default_rng(8)
    x = rng.normal(size=(900, 3))
    y = high(x, rng.logistic(size=900))
    rows = [(list(map(float, a)), float(b), i % 3) for i, (a, b) in enumerate(zip(x, y))]
    return models.as_vector(spark.createDataFrame(rows, "f array<double>, y double, fold int"), "f").cache()


@pytest.mark.parametrize("balanced", [False, True])
def test_equal_to_separate_fits(spark, balanced):
    df = table(spark, lambda x, noise: 2 * x[:, 0] - x[:, 1] + noise > 3)
    for k, found in enumerate(logistic.fit_without_each(df, "vec", "y", "fold", 3, balanced)):
        train = df.where(F.col("fold") != k)
        train = train.withColumn("w", models.class_weights(train, "y") if balanced else F.lit(1.0))
        wanted = LogisticRegression(featuresCol="vec", labelCol="y", weightCol="w", tol=1e-12).fit(train)
        assert found.terms == pytest.approx([wanted.intercept, *wanted.coefficients], abs=1e-4)


def test_folds_are_not_fitted_one_by_one(spark, monkeypatch):
    df = table(spark, lambda x, noise: 2 * x[:, 0] + noise > 1)
    settings = {"featuresCol": "vec", "labelCol": "y", "weightCol": "w"}
    one_by_one = models.cross_validate(LogisticRegression(tol=1e-12, **settings), df, "y", folds=3, weight_col="w")
    monkeypatch.setattr(LogisticRegression, "fit", None)
    together = models.cross_validate(LogisticRegression(**settings), df, "y", folds=3, weight_col="w")
    assert vars(together) == pytest.approx(vars(one_by_one), abs=1e-4)


def test_classes_apart_and_one_class(spark):
    apart = table(spark, lambda x, noise: x[:, 0] > 0)
    scores = models.cross_validate(LogisticRegression(featuresCol="vec", labelCol="y"), apart, "y", folds=3)
    assert scores.roc_auc > 0.999 and scores.accuracy > 0.98
    for label in (0.0, 1.0):
        model = logistic.fit_without_each(apart.withColumn("y", F.lit(label)), "vec", "y", "fold", 3)[0]
        assert {r[0] for r in model.transform(apart).select("probability").collect()} == {label}
    with pytest.raises(ValueError, match="rows of other groups"):
        logistic.fit_without_each(apart.where("fold = 1"), "vec", "y", "fold", 3)
