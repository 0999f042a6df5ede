"""Model fitting and scoring on ``pyspark.ml``: least squares, forests, metrics, validation.

Training data is laid out before fitting (hash-partitioned on the key into a count of
partitions derived from the data size, sorted inside each partition) so that a fixed seed and
input give the same forest on any cluster with as many cores. Metrics are single aggregates; ROC AUC uses
Spark's exact evaluator (``numBins=0``, ties counted half) instead of the down-sampled default.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statline.functions.columns import col
from statline.operators import forests, logistic

ROWS_PER_TRAINING_PARTITION = 250_000
MIN_ROWS_PER_TRAINING_PARTITION = 2_000


def as_vector(df: DataFrame, array_col: str, out: str = "vec", fill: float = 0.0) -> DataFrame:
    """An ML vector from an array<double> column; null elements become ``fill``.

    With standardised predictors the fill 0.0 is the column mean.
    """
    filled = F.transform(col(array_col), lambda v: F.coalesce(v, F.lit(fill)))
    return df.withColumn(out, array_to_vector(filled))


def stable_layout(
    df: DataFrame, key: str, rows: int | None = None, max_parts: int | None = None
) -> DataFrame:
    """Hash-partition on the key, sorted by key inside each partition.

    About 250k rows per partition, but no fewer partitions than cores (or ``max_parts``, for fits
    that share the cores) while each keeps at least 2k rows. Partition contents and order then depend only on the data and the core
    count, which makes seeded fits (bootstrap samples, tree splits) repeatable.
    """
    n = rows if rows is not None else df.count()
    cores = df.sparkSession.sparkContext.defaultParallelism
    parts = max(
        1,
        math.ceil(n / ROWS_PER_TRAINING_PARTITION),
        min(max_parts or cores, cores, math.ceil(n / MIN_ROWS_PER_TRAINING_PARTITION)),
    )
    return df.repartition(parts, col(key)).sortWithinPartitions(col(key))


def _memory_mb(text: str) -> int:
    units = {"k": 1 / 1024, "m": 1, "g": 1024, "t": 1024 * 1024}
    text = text.strip().lower().rstrip("b")
    if text and text[-1] in units:
        return int(float(text[:-1]) * units[text[-1]])
    return int(int(text) / (1024 * 1024))


def tree_memory_mb(spark) -> int:
    """Memory for a forest's per-task split statistics (``maxMemoryInMB``), from the heap size.

    Every running task holds one such buffer, whichever fit it belongs to, so the budget is half
    the execution share of an executor heap divided by its task slots (in local mode all slots
    share the driver heap).
    """
    sc = spark.sparkContext
    conf = sc.getConf()
    if (sc.master or "").startswith("local"):
        heap = _memory_mb(conf.get("spark.driver.memory", "1g"))
        slots = sc.defaultParallelism
    else:
        heap = _memory_mb(conf.get("spark.executor.memory", "1g"))
        slots = int(conf.get("spark.executor.cores", "1"))
    budget = int(heap * 0.6 / max(slots, 1) / 2)
    return max(16, min(1024, budget))


@dataclass(frozen=True)
class LinearModel:
    """Slopes and intercept of a least-squares fit on a vector column."""

    slopes: list[float]
    intercept: float
    features: str

    def transform(self, df: DataFrame) -> DataFrame:
        """``df`` with ``prediction``."""
        weights = F.array(*[F.lit(w) for w in self.slopes])
        terms = F.zip_with(vector_to_array(col(self.features)), weights, lambda x, w: x * w)
        return df.withColumn("prediction", F.aggregate(terms, F.lit(self.intercept), lambda total, t: total + t))


def linear_regression(train: DataFrame, features: str = "vec", label: str = "label") -> LinearModel:
    """Ordinary least squares with an intercept and no penalty.

    The covariances of predictors and label are built on the cluster; the driver solves for one slope
    per predictor. Where predictors are collinear, the slopes with the smallest norm are taken, so a
    constant predictor has slope 0. With fewer than two rows all slopes are 0.
    """
    rows = VectorAssembler(inputCols=[features, label], outputCol="__row").transform(
        train.withColumn(label, col(label).cast("double"))
    )
    matrix = RowMatrix(MLUtils.convertVectorColumnsFromML(rows.select("__row"), "__row"))
    summary = matrix.computeColumnSummaryStatistics()
    means = summary.mean()
    if summary.count() < 2:
        return LinearModel([0.0] * (len(means) - 1), float(means[-1]), features)
    slopes = minimum_norm_slopes(matrix.computeCovariance().toArray(), means)
    return LinearModel([float(w) for w in slopes], float(means[-1] - slopes @ means[:-1]), features)


def minimum_norm_slopes(covariance: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Least-squares slopes of the last variable on the others, with the smallest norm.

    The rank is judged on correlations, so it does not depend on the units of the predictors.
    """
    deviations = np.sqrt(np.diag(covariance)[:-1])
    varies = deviations > 1e-10 * np.abs(means[:-1])
    slopes = np.zeros(len(deviations))
    scale = deviations[varies]
    if not len(scale):
        return slopes
    values, vectors = np.linalg.eigh(covariance[:-1, :-1][np.ix_(varies, varies)] / np.outer(scale, scale))
    free = values < 1e-10
    along = vectors[:, ~free]
    found = along @ (along.T @ (covariance[:-1, -1][varies] / scale) / values[~free]) / scale
    if free.any():
        # What lies along directions in which the predictors do not vary only adds to the norm.
        directions, _ = np.linalg.qr(vectors[:, free] / scale[:, None])
        found -= directions @ (directions.T @ found)
    slopes[varies] = found
    return slopes


def coefficients(model: LinearModel, names: Sequence[str]) -> list[tuple[str, float]]:
    """(term, coefficient) per predictor, in feature order, then the intercept."""
    return [*zip(names, model.slopes, strict=True), ("intercept", model.intercept)]


def random_forest(
    train: DataFrame,
    features: str = "vec",
    label: str = "label",
    num_trees: int = 100,
    max_depth: int = 10,
    max_bins: int = 32,
    seed: int = 42,
    memory_mb: int | None = None,
) -> Model:
    """Regression forest: bootstrapped trees that consider every feature at each split.

    Continuous features are cut into ``max_bins`` split candidates, so trees differ from exhaustive-split
    implementations. Forests beyond the limits of ``ForestRegressor`` are fitted by Spark's own, which is slower.
    """
    if max_depth <= forests.MAX_DEPTH and max_bins <= forests.MAX_BINS:
        return forests.ForestRegressor(
            featuresCol=features, labelCol=label, numTrees=num_trees, maxDepth=max_depth, maxBins=max_bins, seed=seed
        ).fit(train)
    rf = RandomForestRegressor(
        featuresCol=features,
        labelCol=label,
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        featureSubsetStrategy="all",
        subsamplingRate=1.0,
        bootstrap=True,
        seed=seed,
        cacheNodeIds=True,
        maxMemoryInMB=memory_mb or tree_memory_mb(train.sparkSession),
    )
    return rf.fit(train)


def regression_metrics(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """One row: n, mse, rmse, mae and r2 = 1 - SSE / SST (SST about the mean of these rows).

    With a constant actual value, r2 is 1 for a perfect fit and 0 otherwise.
    """
    y, p = col(actual).cast("double"), col(predicted).cast("double")
    e = p - y
    stats = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(e * e).alias("mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.sum(e * e).alias("sse"),
        (F.var_pop(y) * F.count(y)).alias("sst"),
    )
    r2 = (
        F.when(F.col("sst") > 0, F.lit(1.0) - F.col("sse") / F.col("sst"))
        .when(F.col("sse") == 0, F.lit(1.0))
        .when(F.col("n") > 0, F.lit(0.0))
    )
    return stats.select("n", "mse", F.sqrt("mse").alias("rmse"), "mae", r2.alias("r2"))


def prediction_fit(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Least-squares line predicted = intercept + slope * actual; null if actual is constant."""
    y, p = col(actual).cast("double"), col(predicted).cast("double")
    stats = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.try_divide(F.covar_pop(p, y), F.var_pop(y)).alias("slope"),
        F.avg(y).alias("my"),
        F.avg(p).alias("mp"),
        F.var_pop(y).alias("vy"),
    )
    slope = F.when(F.col("vy") > 0, F.col("slope"))
    return stats.select(
        "n", slope.alias("slope"), (F.col("mp") - slope * F.col("my")).alias("intercept")
    )


def feature_importance(model: Model, names: Sequence[str], num: int = 20) -> list[tuple[str, float, int]]:
    """(feature, importance, rank): impurity importances, largest first, ties by feature order."""
    imp = list(model.featureImportances.toArray())
    order = sorted(range(len(names)), key=lambda i: (-imp[i], i))[:num]
    return [(names[i], float(imp[i]), r + 1) for r, i in enumerate(order)]


@dataclass
class ClassifierScores:
    accuracy: float
    f1: float
    roc_auc: float
    precision: float
    recall: float


def _confusion(pred: DataFrame, label: str, prediction: str) -> dict[str, int]:
    y, p = col(label).cast("int"), col(prediction).cast("int")
    row = pred.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    ).first()
    return {k: int(row[k]) for k in ("tp", "fp", "fn", "tn")}


def roc_auc(pred: DataFrame, label: str, probability: str = "probability") -> float:
    """Share of (positive, negative) pairs in which the positive scores higher, ties counted half."""
    return BinaryClassificationEvaluator(
        rawPredictionCol=probability, labelCol=label, metricName="areaUnderROC", numBins=0
    ).evaluate(pred.withColumn(label, col(label).cast("double")))


def r2_score(pred: DataFrame, label: str) -> float:
    """R squared of ``prediction`` about the mean of these rows."""
    return regression_metrics(pred, label, "prediction").first()["r2"]


def class_weights(df: DataFrame, label: str) -> Column:
    """A weight per row that gives each class of ``df`` the same total: n / (classes * n_class)."""
    counts = {r[0]: r[1] for r in df.groupBy(col(label)).agg(F.count(F.lit(1))).collect()}
    total = sum(counts.values())
    weight = F.lit(1.0)
    for value, n in counts.items():
        weight = F.when(col(label) == F.lit(value), F.lit(total / (len(counts) * n))).otherwise(weight)
    return weight


def classifier_scores(pred: DataFrame, label: str, prediction: str = "prediction",
                      probability: str = "probability") -> ClassifierScores:
    """Accuracy, F1, precision and recall for class 1 at the model's decision, and exact ROC AUC.

    An undefined precision, recall or F1 (no predicted or actual positives) counts as 0.
    """
    c = _confusion(pred, label, prediction)
    n = sum(c.values())
    precision = c["tp"] / (c["tp"] + c["fp"]) if c["tp"] + c["fp"] else 0.0
    recall = c["tp"] / (c["tp"] + c["fn"]) if c["tp"] + c["fn"] else 0.0
    f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
    auc = roc_auc(pred, label, probability)
    return ClassifierScores((c["tp"] + c["tn"]) / n if n else 0.0, f1, auc, precision, recall)


def run_parallel(jobs, parallelism: int, spark=None):
    """Run independent Spark fits from a few driver threads; results in job order.

    Small fits leave most cores idle between their many short jobs, so several fits share the
    cluster at once. Each thread keeps the caller's local properties (job group, pool).
    """
    if parallelism <= 1 or len(jobs) <= 1:
        return [job() for job in jobs]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        wrap = inheritable_thread_target(spark) if spark is not None else inheritable_thread_target
        futures = [pool.submit(wrap(job)) for job in jobs]
        return [f.result() for f in futures]


def _is_plain_logistic(estimator: Estimator, weight_col: str | None) -> bool:
    """Whether this is a logistic regression with no other settings than its columns and iterations."""
    if not isinstance(estimator, LogisticRegression):
        return False
    changed = {p.name for p in estimator.params if estimator.isSet(p)}
    weight = estimator.getWeightCol() if "weightCol" in changed else None
    return changed <= {"featuresCol", "labelCol", "weightCol", "maxIter"} and weight == weight_col


def cross_validate(
    estimator: Estimator,
    df: DataFrame,
    label: str,
    fold_col: str = "fold",
    folds: int = 10,
    parallelism: int = 4,
    weight_col: str | None = None,
) -> ClassifierScores:
    """Unweighted mean over folds of the held-out classifier scores.

    ``df`` carries a fold number per row (see ``stratified_folds``); each fold is scored by a
    model fitted on the others. Folds are fitted ``parallelism`` at a time, those of a logistic regression
    without a penalty all at once. ``weight_col`` names the estimator's weight column, filled with the class
    weights of each fit's own training rows.
    """
    fitted = None
    if _is_plain_logistic(estimator, weight_col):
        fitted = logistic.fit_without_each(
            df, estimator.getFeaturesCol(), label, fold_col, folds, balanced=bool(weight_col), max_steps=estimator.getMaxIter()
        )

    def fold_job(k: int):
        def run() -> ClassifierScores:
            if fitted:
                return classifier_scores(fitted[k].transform(df.where(F.col(fold_col) == k)), label)
            train = df.where(F.col(fold_col) != k)
            if weight_col:
                train = train.withColumn(weight_col, class_weights(train, label))
            model = estimator.copy().fit(train)
            return classifier_scores(model.transform(df.where(F.col(fold_col) == k)), label)

        return run

    per_fold = run_parallel([fold_job(k) for k in range(folds)], parallelism, df.sparkSession)
    names = ("accuracy", "f1", "roc_auc", "precision", "recall")
    return ClassifierScores(*(sum(getattr(s, a) for s in per_fold) / len(per_fold) for a in names))


def validation_curve(
    estimator: Estimator,
    df: DataFrame,
    label: str,
    param,
    values: Sequence,
    fold_col: str = "fold",
    folds: int = 10,
    parallelism: int = 4,
    score: Callable[[DataFrame, str], float] = r2_score,
) -> list[tuple[object, float, float]]:
    """Mean training and held-out score for each parameter value, over the folds.

    ``score`` takes the scored rows and the label's name: ``r2_score``, or ``roc_auc`` for a
    classifier. Every (fold, value) fit is independent; fits run ``parallelism`` at a time.
    """

    def fit_job(k: int, v):
        def run() -> tuple[float, float]:
            train = df.where(F.col(fold_col) != k)
            model = estimator.copy({param: v}).fit(train)
            return score(model.transform(train), label), score(model.transform(df.where(F.col(fold_col) == k)), label)

        return run

    combos = [(k, v) for v in values for k in range(folds)]
    results = run_parallel([fit_job(k, v) for k, v in combos], parallelism, df.sparkSession)
    out = []
    for v in values:
        scores = [r for (k, vv), r in zip(combos, results) if vv == v]
        out.append((v, sum(s[0] for s in scores) / folds, sum(s[1] for s in scores) / folds))
    return out


__all__ = [
    "as_vector",
    "stable_layout",
    "linear_regression",
    "coefficients",
    "random_forest",
    "regression_metrics",
    "prediction_fit",
    "feature_importance",
    "ClassifierScores",
    "classifier_scores",
    "class_weights",
    "roc_auc",
    "r2_score",
    "cross_validate",
    "validation_curve",
]
