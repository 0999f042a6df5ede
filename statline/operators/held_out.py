"""Least squares for every group of rows, fitted without that group, in one pass over the table.

What a fit needs of its rows is one small matrix of sums of products. Each task adds up one per group; the matrix of
all other groups is then the total less the group's own, so ten fits cost one scan.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statline.functions.columns import col
from statline.operators.models import minimum_norm_slopes

#: A variance this small, as a share of the mean square, is rounding.
ROUNDING = 1e-13


def moments_by_group(df: DataFrame, features: str, label: str, group: str, groups: int) -> np.ndarray:
    """Sums of products of (1, features, label) per group: an array of ``groups`` square matrices.

    ``features`` is an array<double> without nulls, ``label`` has no nulls, and ``group`` lies in 0 to ``groups`` - 1.
    """

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if not len(batch):
                continue
            rows = np.column_stack([np.ones(len(batch)), np.stack(batch["x"].to_numpy()), batch["y"].to_numpy()])
            if total is None:
                total = np.zeros((groups, rows.shape[1], rows.shape[1]))
            for g in np.unique(batch["g"]):
                own = rows[batch["g"].to_numpy() == g]
                total[g] += own.T @ own
        if total is not None:
            yield pd.DataFrame({"place": np.arange(total.size), "value": total.ravel()})

    table = df.select(col(features).alias("x"), col(label).cast("double").alias("y"), col(group).cast("int").alias("g"))
    parts = table.mapInPandas(add_up, "place int, value double")
    sums = parts.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").toPandas()["value"].to_numpy()
    width = int(np.sqrt(len(sums) / groups))
    return sums.reshape(groups, width, width)


def fit_without_each(moments: np.ndarray) -> list[list[float] | None]:
    """Intercept and slopes for each group from the rows of all others; None if there are none.

    Of equally good slopes, those with the smallest norm are taken. From a single row, the slopes are 0.
    """
    total = moments.sum(axis=0)
    return [_fit(total - own) for own in moments]


def _fit(moments: np.ndarray) -> list[float] | None:
    n = round(moments[0, 0]) if len(moments) else 0
    if not n:
        return None
    means, squares = moments[0, 1:] / n, np.diag(moments)[1:] / n
    covariance = moments[1:, 1:] / n - np.outer(means, means)
    constant = np.diag(covariance) <= ROUNDING * squares
    covariance[constant, :] = covariance[:, constant] = 0.0
    slopes = minimum_norm_slopes(covariance, means)
    return [float(means[-1] - slopes @ means[:-1]), *map(float, slopes)]


def predict_without_own(
    df: DataFrame, features: str, label: str, group: str, groups: int, out: str = "prediction"
) -> DataFrame:
    """``df`` with a prediction of ``label`` for each row, by the fit that has not seen the row's group."""
    fits = fit_without_each(moments_by_group(df, features, label, group, groups))
    if not fits:
        return df.withColumn(out, F.lit(None).cast("double"))
    terms = F.array(*[F.array(*map(F.lit, f)) if f else F.lit(None).cast("array<double>") for f in fits])
    own = F.get(terms, col(group).cast("int"))
    products = F.zip_with(F.concat(F.array(F.lit(1.0)), col(features)), own, lambda x, w: x * w)
    return df.withColumn(out, F.aggregate(products, F.lit(0.0), lambda total, t: total + t))
