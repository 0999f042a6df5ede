"""Outlier fences, reports, filters and clipping.

Fences are ``low = Q(q1) - 1.5 R`` and ``up = Q(q3) + 1.5 R`` with ``R = Q(q3) - Q(q1)`` from
exact interpolated quantiles; ``floor`` raises the lower fence. An outlier lies strictly outside
the fences, and a missing value (null or NaN) never is one. Fences for all columns come from
one quantile job; applying them is one aggregate or one projection with the fences as literals
(which also lets a filter on a single column reach the Parquet scan).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statline.functions.columns import col, present_double
from statline.functions.quantiles import exact_quantiles
from statline.operators.ordering import smallest_keys

Fences = dict[str, tuple[float | None, float | None]]


def fit_fences(
    df: DataFrame,
    cols: Sequence[str],
    q1: float = 0.5,
    q3: float = 0.95,
    floor: float | None = None,
) -> Fences:
    """``{column: (low, up)}``; (None, None) for a column with no present value."""
    quants = exact_quantiles(df, {c: present_double(df, c) for c in cols}, (q1, q3))
    out: Fences = {}
    for c in cols:
        a, b = quants[c]
        if a is None:
            out[c] = (None, None)
            continue
        r = b - a
        low, up = a - 1.5 * r, b + 1.5 * r
        if floor is not None:
            low = max(low, floor)
        out[c] = (low, up)
    return out


def _fences_frame(df: DataFrame, fences: Fences) -> DataFrame:
    rows = [(c, lo, up) for c, (lo, up) in fences.items()]
    return df.sparkSession.createDataFrame(rows, "column string, low double, up double")


def outlier_thresholds(
    df: DataFrame, cols: Sequence[str], q1: float = 0.5, q3: float = 0.95
) -> DataFrame:
    """(column, low, up) per column."""
    return _fences_frame(df, fit_fences(df, cols, q1, q3))


def iqr_bounds(df: DataFrame, cols: Sequence[str], floor: float = 0.0) -> DataFrame:
    """Quartile fences (.25 / .75) with the lower fence raised to at least ``floor``."""
    return _fences_frame(df, fit_fences(df, cols, 0.25, 0.75, floor))


def prefilter(df: DataFrame, name: str, fence: tuple[float | None, float | None]) -> DataFrame:
    """A filter on the stored column that Parquet can use to skip row groups.

    It keeps every outlier (and NaN, which compares above every number); the exact test on the
    NaN-cleaned value follows it.
    """
    lo, up = fence
    conds = []
    if lo is not None:
        conds.append(col(name) < F.lit(lo))
    if up is not None:
        conds.append(col(name) > F.lit(up))
    if not conds:
        return df.limit(0)
    cond = conds[0]
    for c in conds[1:]:
        cond = cond | c
    return df.where(cond)


def below(x: Column, low: float | None) -> Column:
    return F.lit(False) if low is None else (x < F.lit(low))


def above(x: Column, up: float | None) -> Column:
    return F.lit(False) if up is None else (x > F.lit(up))


def is_outlier(x: Column, fence: tuple[float | None, float | None]) -> Column:
    """True for a present value strictly outside the fences; false for a missing one."""
    return F.coalesce(below(x, fence[0]) | above(x, fence[1]), F.lit(False))


def outlier_report(
    df: DataFrame,
    cols: Sequence[str],
    q1: float = 0.5,
    q3: float = 0.95,
    floor: float | None = None,
) -> DataFrame:
    """Per column: fences, rows below and above them, and whether any outlier exists."""
    fences = fit_fences(df, cols, q1, q3, floor)
    aggs = []
    for i, c in enumerate(cols):
        x = present_double(df, c)
        aggs += [
            F.count_if(below(x, fences[c][0])).alias(f"lo{i}"),
            F.count_if(above(x, fences[c][1])).alias(f"hi{i}"),
        ]
    stats = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column"),
            F.lit(fences[c][0]).cast("double").alias("low"),
            F.lit(fences[c][1]).cast("double").alias("up"),
            F.col(f"lo{i}").alias("n_low"),
            F.col(f"hi{i}").alias("n_high"),
            ((F.col(f"lo{i}") + F.col(f"hi{i}")) > 0).alias("has_outliers"),
        )
        for i, c in enumerate(cols)
    ]
    return stats.select(F.inline(F.array(*structs)))


def has_outliers(
    df: DataFrame, cols: Sequence[str], q1: float = 0.5, q3: float = 0.95
) -> DataFrame:
    """(column, has_outliers): whether any row holds an outlier, whatever its value."""
    return outlier_report(df, cols, q1, q3).select("column", "has_outliers")


def outlier_count(
    df: DataFrame,
    cols: Sequence[str],
    q1: float = 0.25,
    q3: float = 0.75,
    floor: float | None = 0.0,
) -> DataFrame:
    """(column, n_outliers): rows holding an outlier in each column."""
    return outlier_report(df, cols, q1, q3, floor).select(
        "column", (F.col("n_low") + F.col("n_high")).alias("n_outliers")
    )


def outlier_rows(
    df: DataFrame,
    name: str,
    key: str,
    q1: float = 0.25,
    q3: float = 0.75,
    floor: float | None = 0.0,
) -> DataFrame:
    """Records whose value is an outlier: key, value and side ('low' or 'high').

    Rows equal in the key are exact copies and appear once.
    """
    fence = fit_fences(df, [name], q1, q3, floor)[name]
    x = present_double(df, name)
    return (
        prefilter(df, name, fence).where(is_outlier(x, fence))
        .select(col(key), x.alias(name), F.when(below(x, fence[0]), "low").otherwise("high").alias("side"))
        .distinct()
    )


def outlier_preview(
    df: DataFrame,
    name: str,
    key: str,
    q1: float = 0.5,
    q3: float = 0.95,
    floor: float | None = None,
    head: int = 5,
    limit: int = 10,
) -> DataFrame:
    """A preview of the outlying records: the first ``head`` by key if there are more than
    ``limit`` distinct outlying keys, else all of them."""
    fence = fit_fences(df, [name], q1, q3, floor)[name]
    x = present_double(df, name)
    outlying = prefilter(df, name, fence).where(is_outlier(x, fence)).select(col(key), x.alias(name))
    m = outlying.agg(F.count_distinct(col(key))).first()[0]
    if m > limit:
        keys = smallest_keys(outlying, key, head)
        outlying = outlying.where(col(key).isin(keys))
    return outlying.distinct()


def remove_outliers(
    df: DataFrame,
    name: str,
    q1: float = 0.5,
    q3: float = 0.95,
    floor: float | None = None,
) -> DataFrame:
    """Drop rows whose value is an outlier; rows with a missing value are kept (as null)."""
    fence = fit_fences(df, [name], q1, q3, floor)[name]
    x = present_double(df, name)
    return df.where(~is_outlier(x, fence)).withColumn(name, x)


def apply_caps(df: DataFrame, fences: Fences) -> DataFrame:
    """Replace values below / above the fences with the fence; columns become double.

    A ``when`` chain, so a missing value stays null (``least``/``greatest`` would not).
    """
    exprs = {}
    for c, (lo, up) in fences.items():
        x = present_double(df, c)
        e = F.when(below(x, lo), F.lit(lo).cast("double")).when(above(x, up), F.lit(up).cast("double"))
        exprs[c] = e.otherwise(x)
    return df.withColumns(exprs)


def cap_outliers(
    df: DataFrame,
    cols: Sequence[str],
    q1: float = 0.5,
    q3: float = 0.95,
    floor: float | None = None,
    fit_on: DataFrame | None = None,
) -> DataFrame:
    """Clip each column to its fences (fitted on ``fit_on`` if given, else on ``df``)."""
    return apply_caps(df, fit_fences(fit_on if fit_on is not None else df, cols, q1, q3, floor))


def winsorize(
    df: DataFrame, cols: Sequence[str], floor: float | None = 0.0, fit_on: DataFrame | None = None
) -> DataFrame:
    """Clip to the quartile fences (.25 / .75) with the lower fence floored at ``floor``."""
    return cap_outliers(df, cols, 0.25, 0.75, floor, fit_on)
