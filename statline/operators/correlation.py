"""Pearson correlation over pairwise-complete rows: with a target, as a matrix, redundancy.

Every pair is taken over the rows where both columns are present, so pairs differ in their rows, means and
deviations. All of that lies in one matrix of co-moments. Each row becomes one vector: its standardised values
(0 where missing), a flag for each that is present, and the squares. The sum of these vectors' products with
themselves holds, for every pair at once, the number of shared rows and the sums of values, squares and products over
them. Each task adds up one such matrix, and the matrices are summed in a tree: no row is expanded or shuffled.

r is null with fewer than two shared rows or where a column is constant over them.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statline.functions.columns import numeric_columns, present_double

#: A variance this small, as a share of the mean square about the column's own mean, is rounding.
ROUNDING = 1e-13


def correlations(df: DataFrame, xs: dict[str, Column]) -> np.ndarray:
    """r of every pair of named expressions, in their order; NaN where it is not defined.

    A column with itself has 1, or NaN when constant or nearly empty. Two passes: means and deviations, then co-moments.
    """
    k = len(xs)
    if not k:
        return np.zeros((0, 0))
    table = df.select(*[e.alias(f"x{i}") for i, e in enumerate(xs.values())])
    fitted = table.agg(*[f(f"x{i}") for i in range(k) for f in (F.avg, F.stddev_pop)], F.count(F.lit(1))).first()
    if not fitted[2 * k]:
        return np.full((k, k), np.nan)
    values = [
        F.coalesce((F.col(f"x{i}") - fitted[2 * i]) / fitted[2 * i + 1], F.lit(0.0)) if fitted[2 * i + 1] else F.lit(0.0)
        for i in range(k)
    ]
    flags = [F.col(f"x{i}").isNotNull().cast("double") for i in range(k)]
    vectors = table.select(array_to_vector(F.array(*values, *flags, *[v * v for v in values])).alias("v"))
    moments = RowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "v"), numCols=3 * k).computeGramianMatrix().toArray()
    shared = moments[k : 2 * k, k : 2 * k]
    sums, squares = moments[:k, k : 2 * k], moments[2 * k :, k : 2 * k]
    with np.errstate(divide="ignore", invalid="ignore"):
        variances = squares - sums**2 / shared
        variances[(shared < 2) | (variances <= ROUNDING * squares)] = np.nan
        r = (moments[:k, :k] - sums * sums.T / shared) / np.sqrt(variances * variances.T)
    np.fill_diagonal(r, np.where(np.isnan(np.diag(variances)), np.nan, 1.0))
    return np.clip(r, -1.0, 1.0)


def _r(value: float) -> float | None:
    return None if np.isnan(value) else float(value)


def target_correlation(
    df: DataFrame, cols: Sequence[str], target: str, limit: float = 0.60
) -> DataFrame:
    """(column, r, level): r with the target; 'high' if |r| > limit, else 'low' (null r too)."""
    cols = [c for c in cols if c != target]
    r = correlations(df, {c: present_double(df, c) for c in [*cols, target]})[-1] if cols else []
    rows = [(c, _r(v), "high" if abs(v) > limit else "low") for c, v in zip(cols, r)]
    return df.sparkSession.createDataFrame(rows, "column string, r double, level string")


def correlation_matrix(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """(col_a, col_b, r, pos_a, pos_b) for every ordered pair, the diagonal included."""
    cols = list(cols) if cols is not None else numeric_columns(df)
    r = correlations(df, {c: present_double(df, c) for c in cols})
    rows = [(a, b, _r(r[i, j]), i, j) for i, a in enumerate(cols) for j, b in enumerate(cols)]
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, r double, pos_a int, pos_b int")


def redundant_columns(
    df: DataFrame, cols: Sequence[str] | None = None, threshold: float = 0.90
) -> DataFrame:
    """Columns with |r| > threshold against any earlier column, with the earliest such partner.

    Depends on column order; nothing is dropped, and a listed column still counts as a partner.
    """
    m = correlation_matrix(df, cols)
    hits = m.where((F.col("pos_a") < F.col("pos_b")) & (F.abs(F.col("r")) > threshold))
    return hits.groupBy(F.col("col_b").alias("column")).agg(
        F.min_by("col_a", "pos_a").alias("first_partner")
    )
