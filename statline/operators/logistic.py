"""Logistic regression for every group of rows, fitted without that group, in a few passes over the table.

All fits take their Newton steps together: a pass adds up, for each fit, the loss, its slope and its curvature over the
rows of all other groups. Ten fits so take about as many passes as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statline.functions.columns import col

#: A fit ends when its next step would lower the mean loss by less than this.
LEAST_GAIN = 1e-10


@dataclass(frozen=True)
class LogisticModel:
    """Intercept and slopes of a logistic regression on a vector column."""

    terms: list[float]
    features: str

    def transform(self, df: DataFrame) -> DataFrame:
        """``df`` with the ``probability`` of class 1 and the ``prediction``, 1 if that is above a half."""
        intercept, *slopes = map(F.lit, self.terms)
        products = F.zip_with(vector_to_array(col(self.features)), F.array(*slopes), lambda x, w: x * w)
        margin = F.aggregate(products, intercept, lambda total, t: total + t)
        return df.withColumn("probability", 1 / (1 + F.exp(-margin))).withColumn(
            "prediction", (F.col("probability") > 0.5).cast("double")
        )


def fit_without_each(
    df: DataFrame, features: str, label: str, group: str, groups: int, balanced: bool = False, max_steps: int = 100
) -> list[LogisticModel]:
    """For each group a model of ``label``, 0 or 1, from the rows of all others, without a penalty.

    ``features`` is a vector column, ``group`` lies in 0 to ``groups`` - 1; rows without a group are left out. With
    ``balanced``, both classes of a fit's rows have the same total weight. From one class alone, slopes are 0.
    """
    rows = df.where(col(group).isNotNull()).select(
        vector_to_array(col(features)).alias("x"), col(label).cast("int").alias("y"), col(group).cast("int").alias("g")
    )
    counts = np.zeros((groups, 2))
    for g, y, n in rows.groupBy("g", "y").count().collect():
        counts[g, y] = n
    others = counts.sum(axis=0) - counts
    if not others.any(axis=1).all():
        raise ValueError("a fit needs rows of other groups to learn from")
    fits = np.zeros((groups, len(rows.first()["x"]) + 1))
    alone = (others == 0).any(axis=1)
    fits[alone, 0] = np.where(others[alone, 1] > 0, np.inf, -np.inf)
    size = others.sum(axis=1)
    weights = size[:, None] / (2 * np.maximum(others, 1)) if balanced else np.ones((groups, 2))

    moving = np.flatnonzero(~alone)
    steps, losses = np.zeros_like(fits), np.full(groups, np.inf)
    for _ in range(max_steps):
        if not len(moving):
            break
        still = []
        for k, sums in zip(moving, _sums(rows, fits[moving] + steps[moving], weights[moving], moving)):
            loss, slope, curvature = sums[0], sums[1 : 1 + fits.shape[1]], sums[1 + fits.shape[1] :]
            if loss > losses[k] * (1 + 1e-12):
                steps[k] /= 2
                still.append(k)
                continue
            fits[k] += steps[k]
            losses[k] = loss
            steps[k] = -np.linalg.lstsq(curvature.reshape(len(slope), -1), slope, rcond=1e-12)[0]
            if -slope @ steps[k] / 2 > LEAST_GAIN * size[k]:
                still.append(k)
        moving = np.array(still, "int64")
    return [LogisticModel([float(t) for t in fit], features) for fit in fits]


def _sums(rows: DataFrame, fits: np.ndarray, weights: np.ndarray, left_out: np.ndarray) -> np.ndarray:
    """For each fit the loss, its first and its second derivatives, over the rows outside its own group."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(fits), 1 + fits.shape[1] + fits.shape[1] ** 2))
        for batch in batches:
            if not batch.num_rows:
                continue
            values = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            x = np.column_stack([np.ones(len(values)), values])
            y, g = (batch.column(c).to_numpy() for c in ("y", "g"))
            margin = x @ fits.T
            weight = weights.T[y] * (g[:, None] != left_out)
            chance = np.exp(-np.logaddexp(0, -margin))
            total[:, 0] += (weight * np.logaddexp(0, np.where(y[:, None] == 1, -margin, margin))).sum(axis=0)
            total[:, 1 : 1 + x.shape[1]] += (weight * (chance - y[:, None])).T @ x
            for own, bend in zip(total, (weight * chance * (1 - chance)).T):
                own[1 + x.shape[1] :] += ((x * bend[:, None]).T @ x).ravel()
        yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "value": total.ravel()})

    parts = rows.mapInArrow(add_up, "place long, value double")
    sums = parts.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").toPandas()["value"]
    return sums.to_numpy().reshape(len(fits), -1)
