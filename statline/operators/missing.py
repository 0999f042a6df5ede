"""Missing values: report, flags, comparison with the target, and mean filling.

NaN in a floating column is missing, like null. A learned fill has a fit step (one aggregate
returning the means) and an apply step (one projection with the means as literals).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statline.functions.columns import col, is_missing, present_double, unpivot_columns


def missing_counts(df: DataFrame, cols: Sequence[str] | None = None) -> dict[str, int]:
    """Number of missing values per column, in one aggregate."""
    cols = list(cols) if cols is not None else df.columns
    row = df.agg(*[F.count_if(is_missing(df, c)).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    return {c: int(row[f"m{i}"]) for i, c in enumerate(cols)}


def columns_with_missing(df: DataFrame, cols: Sequence[str] | None = None) -> list[str]:
    """Columns, in table order, that have at least one missing value."""
    counts = missing_counts(df, cols)
    return [c for c in counts if counts[c] > 0]


def missing_table(df: DataFrame) -> DataFrame:
    """Columns with missing values: count, percent of rows (half-even, 2 places) and rank.

    Rank orders by count descending, ties by position in the table. The ranking window runs
    over the one-row-per-column report, never over input rows.
    """
    names = df.columns
    stats = df.agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.count_if(is_missing(df, c)).alias(f"m{i}") for i, c in enumerate(names)],
    )
    structs = [
        F.struct(
            F.lit(i).alias("position"), F.lit(c).alias("column"), F.col(f"m{i}").alias("n_miss"),
            F.col("__n").alias("n"),
        )
        for i, c in enumerate(names)
    ]
    report = stats.select(F.inline(F.array(*structs))).where(F.col("n_miss") > 0)
    w = Window.orderBy(F.col("n_miss").desc(), F.col("position"))
    return report.select(
        "column",
        "n_miss",
        F.bround(F.lit(100.0) * F.col("n_miss") / F.col("n"), 2).alias("ratio"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def add_missing_flags(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Wide form: a 0/1 ``<col>_NA_FLAG`` per column that has missing values."""
    cols = columns_with_missing(df, cols)
    return df.withColumns({f"{c}_NA_FLAG": is_missing(df, c).cast("int") for c in cols})


def _long_flags(df: DataFrame, ids: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """``ids``, ``column`` and ``flag`` per row and column of ``cols``; no rows without columns."""
    if not cols:
        named = [F.lit(None).cast("string").alias("column"), F.lit(None).cast("int").alias("flag")]
        return df.select(*[col(i) for i in ids], *named).limit(0)
    return unpivot_columns(df, ids, {c: is_missing(df, c).cast("int") for c in cols}, "column", "flag")


def missing_flags(df: DataFrame, key: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Long form: one row per key and column with missing values; flag 1 where missing."""
    return _long_flags(df, [key], columns_with_missing(df, cols))


def missing_vs_target(df: DataFrame, target: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column with missing values (target excluded) and flag: mean target and target count.

    ``n_target`` counts present targets, not rows.
    """
    cols = [c for c in (cols or df.columns) if c != target]
    flagged = columns_with_missing(df, cols)
    long = _long_flags(df.withColumn("__y", present_double(df, target)), ["__y"], flagged)
    return long.groupBy("column", "flag").agg(
        F.avg("__y").alias("mean_target"), F.count("__y").alias("n_target")
    )


def fit_means(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Mean of the present values of each column (None for an all-missing column)."""
    row = df.agg(*[F.avg(present_double(df, c)).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    return {c: row[f"m{i}"] for i, c in enumerate(cols)}


def apply_means(df: DataFrame, means: dict[str, float | None]) -> DataFrame:
    """Replace missing values with the given means; columns become double."""
    return df.withColumns(
        {
            c: F.coalesce(present_double(df, c), F.lit(m).cast("double"))
            for c, m in means.items()
        }
    )


def impute_mean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fit the means and fill in one call. An all-missing column stays missing."""
    return apply_means(df, fit_means(df, cols))


__all__ = [
    "missing_counts",
    "columns_with_missing",
    "missing_table",
    "add_missing_flags",
    "missing_flags",
    "missing_vs_target",
    "fit_means",
    "apply_means",
    "impute_mean",
]
