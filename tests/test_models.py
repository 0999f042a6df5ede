"""Metrics with closed forms, least squares against NumPy, and forest invariants."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from statline.operators import models, ordering


def test_regression_metrics_closed_form(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 3.0), (4.0, 6.0)], "y double, p double")
    r = models.regression_metrics(df, "y", "p").first()
    assert (r["n"], r["mse"], r["rmse"], r["mae"]) == (4, 1.0, 1.0, 0.5)
    assert r["r2"] == pytest.approx(0.2)
    const = spark.createDataFrame([(2.0, 2.0), (2.0, 2.0)], "y double, p double")
    assert models.regression_metrics(const, "y", "p").first()["r2"] == 1.0
    off = spark.createDataFrame([(2.0, 2.0), (2.0, 3.0)], "y double, p double")
    assert models.regression_metrics(off, "y", "p").first()["r2"] == 0.0


def test_prediction_fit(spark):
    df = spark.createDataFrame([(1.0, 3.0), (2.0, 5.0), (3.0, 7.0)], "a double, p double")
    r = models.prediction_fit(df, "a", "p").first()
    assert r["slope"] == pytest.approx(2.0) and r["intercept"] == pytest.approx(1.0)
    const = spark.createDataFrame([(1.0, 3.0), (1.0, 5.0)], "a double, p double")
    r = models.prediction_fit(const, "a", "p").first()
    assert r["slope"] is None and r["intercept"] is None


def test_classifier_scores_example(spark):
    df = spark.createDataFrame(
        [(0.0, 0.1), (0.0, 0.6), (1.0, 0.4), (1.0, 0.8)], "y double, s double"
    ).select(
        "y",
        array_to_vector(F.array(1 - F.col("s"), F.col("s"))).alias("probability"),
        (F.col("s") > 0.5).cast("double").alias("prediction"),
    )
    s = models.classifier_scores(df, "y")
    assert s.roc_auc == pytest.approx(0.75)
    assert (s.accuracy, s.precision, s.recall, s.f1) == (0.5, 0.5, 0.5, 0.5)


def test_linear_regression_matches_lstsq(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(300, 3))
    y = x @ np.array([2.0, -1.0, 0.5]) + 4.0 + rng.normal(scale=0.1, size=300)
    rows = [(i, [float(v) for v in x[i]], float(y[i])) for i in range(300)]
    df = models.as_vector(spark.createDataFrame(rows, "k long, f array<double>, label double"), "f")
    model = models.linear_regression(df)
    coef = dict(models.coefficients(model, ["a", "b", "c"]))
    expected, *_ = np.linalg.lstsq(np.column_stack([x, np.ones(300)]), y, rcond=None)
    got = [coef["a"], coef["b"], coef["c"], coef["intercept"]]
    assert got == pytest.approx(list(expected), rel=1e-6, abs=1e-6)


def test_forest_beats_mean_and_importances_sum_to_one(spark):
    rng = np.random.default_rng(5)
    x = rng.uniform(size=(600, 3))
    y = 10 * (x[:, 1] > 0.5) + rng.normal(scale=0.5, size=600)
    rows = [(i, [float(v) for v in x[i]], float(y[i])) for i in range(600)]
    df = models.as_vector(spark.createDataFrame(rows, "k long, f array<double>, label double"), "f")
    split = ordering.train_test_split(df, "k")
    train = models.stable_layout(split.where("split = 'train'"), "k")
    test = split.where("split = 'test'")
    forest = models.random_forest(train, num_trees=20, max_depth=4)
    rmse = models.regression_metrics(forest.transform(test), "label", "prediction").first()["rmse"]
    base = test.agg(F.stddev_pop("label")).first()[0]
    assert rmse < 0.5 * base
    imp = models.feature_importance(forest, ["a", "signal", "c"])
    assert imp[0][0] == "signal" and sum(v for _, v, _ in imp) == pytest.approx(1.0)
    again = models.random_forest(models.stable_layout(split.where("split = 'train'"), "k"), num_trees=20, max_depth=4)
    assert models.regression_metrics(again.transform(test), "label", "prediction").first()["rmse"] == rmse


def test_cross_validate_with_naive_bayes(spark):
    rows = [(k, [float(k % 7), float(k % 3)], float(k % 7 > 3)) for k in range(1, 201)]
    df = models.as_vector(spark.createDataFrame(rows, "k long, f array<double>, y double"), "f")
    folded = ordering.stratified_folds(df, "k", "y", 5)
    s = models.cross_validate(NaiveBayes(featuresCol="vec", labelCol="y"), folded, "y", "fold", 5)
    for v in (s.accuracy, s.f1, s.roc_auc, s.precision, s.recall):
        assert 0.0 <= v <= 1.0
    assert s.roc_auc > 0.7


def test_layout_keeps_to_the_partition_limit(spark):
    rows = spark.range(50_000).withColumnRenamed("id", "k")
    assert models.stable_layout(rows, "k", 50_000, max_parts=2).select(F.spark_partition_id()).distinct().count() == 2


@pytest.mark.parametrize("rank_loss", ["duplicate", "constant", "sum"])
def test_linear_regression_takes_the_minimum_norm(spark, rank_loss):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 3))
    extra = {"duplicate": x[:, 0], "constant": np.full(200, 5.0), "sum": x[:, 0] + 100 * x[:, 1]}[rank_loss]
    x = np.column_stack([x, extra])
    y = x @ np.array([1.0, 2.0, -1.0, 0.5]) + 3.0 + rng.normal(scale=0.1, size=200)
    df = spark.createDataFrame(list(zip(x.tolist(), y.tolist())), "f array<double>, label double")
    model = models.linear_regression(models.as_vector(df, "f"))
    slopes, *_ = np.linalg.lstsq(x - x.mean(0), y - y.mean(), rcond=None)
    assert model.slopes == pytest.approx(list(slopes), rel=1e-6, abs=1e-6)
    assert model.intercept == pytest.approx(y.mean() - slopes @ x.mean(0), rel=1e-6)
    residual = model.transform(models.as_vector(df, "f")).agg(F.avg(F.col("label") - F.col("prediction"))).first()[0]
    assert residual == pytest.approx(0.0, abs=1e-9)


def test_class_weights_and_curve_by_roc_auc(spark):
    rows = [(k, [float(k % 2), 1.0 - k % 2], float(k % 2), k % 2) for k in range(40)]
    df = models.as_vector(spark.createDataFrame(rows, "k long, f array<double>, y double, fold int"), "f")
    three = df.where("k % 2 = 0 OR k < 20")  # 20 rows of class 0, 10 of class 1
    weights = {r["y"]: r["w"] for r in three.withColumn("w", models.class_weights(three, "y")).collect()}
    assert weights == {0.0: 0.75, 1.0: 1.5}
    # The features tell the classes apart, so every pair is in order.
    folded = ordering.stratified_folds(df.drop("fold"), "k", "y", 2)
    bayes = NaiveBayes(featuresCol="vec", labelCol="y")
    assert models.validation_curve(bayes, folded, "y", bayes.smoothing, [0.5, 1.0], "fold", 2, score=models.roc_auc) == [
        (0.5, 1.0, 1.0), (1.0, 1.0, 1.0)
    ]
