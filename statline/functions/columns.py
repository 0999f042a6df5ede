"""Column helpers shared by all operators: quoting, NaN as missing, type roles, unpivot."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def q(name: str) -> str:
    """Backtick-quote a column name so dots, spaces and non-ASCII letters are safe."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """Column by its literal name (no nested-field parsing)."""
    return F.col(q(name))


def dtype_of(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


def is_fractional(dt: T.DataType) -> bool:
    return isinstance(dt, (T.FloatType, T.DoubleType))


def is_text(dt: T.DataType) -> bool:
    return isinstance(dt, (T.StringType, T.VarcharType, T.CharType))


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in skip]


def text_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields if is_text(f.dataType) and f.name not in skip]


def present(df: DataFrame, name: str) -> Column:
    """The column with NaN turned into null, so NaN counts as missing everywhere."""
    c = col(name)
    if is_fractional(dtype_of(df, name)):
        return F.nanvl(c, F.lit(None).cast(dtype_of(df, name)))
    return c


def present_double(df: DataFrame, name: str) -> Column:
    """``present`` cast to double, the working type of every numeric statistic."""
    return present(df, name).cast("double")


def is_missing(df: DataFrame, name: str) -> Column:
    return present(df, name).isNull()


def unpivot_columns(
    df: DataFrame,
    ids: Sequence[str],
    values: dict[str, Column],
    name_col: str = "column",
    value_col: str = "value",
) -> DataFrame:
    """Long form: one row per input row and entry of ``values`` (an ``Expand``, no shuffle).

    ``values`` maps the output label to an expression; all expressions must share one type.
    """
    projected = df.select(
        *[col(i) for i in ids], *[expr.alias(f"__v{i}") for i, expr in enumerate(values.values())]
    )
    return projected.unpivot(
        [q(i) for i in ids],
        [F.col(f"__v{i}").alias(label) for i, label in enumerate(values)],
        name_col,
        value_col,
    )


def one_per_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """One row per key, for tables where rows equal in the key are exact copies.

    Because copies are whole-row equal, this is a hash aggregate on all projected columns (no
    sort-based ``first`` over text), with a map-side partial step: a key copied many times is
    collapsed inside each task before anything is shuffled. Project the needed columns first.
    """
    keys = [key] if isinstance(key, str) else list(key)
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"key columns not in the frame: {missing}")
    return df.distinct()


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan with fewer partitions than the cluster has cores before heavy row work.

    A table stored as a few large row groups scans in a few tasks; an expansion of every row
    (one row per column pair, say) would then run on a few cores. A round-robin repartition
    (sorted first, so a retried task gets the same rows) fixes that; inputs that already have
    enough partitions are left alone and pay nothing. Only for scans: to count the partitions of a table that comes out
    of a shuffle, Spark would run that shuffle.
    """
    want = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df
