"""Projections and derived features: numeric selection, ratio, product, quantile bins."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statline.functions.columns import col, dtype_of, is_numeric, present_double
from statline.functions.quantiles import exact_quantiles

TIER_LABELS = ("poor", "fair", "average", "good", "excellent")


def select_columns(
    df: DataFrame,
    numeric: bool = False,
    contains: str | None = None,
    exclude: Iterable[str] = (),
) -> DataFrame:
    """Projection by numeric type, by a substring of the name, or by exclusion (whole names)."""
    skip = set(exclude)
    keep = []
    for f in df.schema.fields:
        if f.name in skip:
            continue
        if numeric and not is_numeric(f.dataType):
            continue
        if contains is not None and contains not in f.name:
            continue
        keep.append(f.name)
    return df.select(*[col(c) for c in keep])


def ratio(num: Column, den: Column) -> Column:
    """Floating ratio; null when either side is null or the divisor is 0 (never inf or NaN)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def ratio_feature(df: DataFrame, num: str, den: str, out: str) -> DataFrame:
    return df.withColumn(out, ratio(present_double(df, num), present_double(df, den)))


def exact_product(factors: Sequence[Column]) -> Column:
    """Exact bigint product; null if any factor is null; an overflow raises instead of wrapping."""
    prod = factors[0].cast("bigint")
    for f in factors[1:]:
        prod = F.try_multiply(prod, f.cast("bigint"))
    any_null = F.lit(False)
    for f in factors:
        any_null = any_null | f.isNull()
    return (
        F.when(any_null, F.lit(None).cast("bigint"))
        .when(prod.isNull(), F.raise_error(F.lit("bigint overflow in product")).cast("bigint"))
        .otherwise(prod)
    )


def product_feature(df: DataFrame, cols: Sequence[str], out: str, exact: bool = True) -> DataFrame:
    """Product of columns: exact bigint for integer inputs, else double; null if any is null."""
    integral = all(isinstance(dtype_of(df, c), T.IntegralType) for c in cols)
    if exact and integral:
        return df.withColumn(out, exact_product([col(c) for c in cols]))
    prod = present_double(df, cols[0])
    for c in cols[1:]:
        prod = prod * present_double(df, c)
    return df.withColumn(out, prod)


def quantile_edges(df: DataFrame, name: str, q: int = 5) -> list[float]:
    """Edges at 0, 1/q, ..., 1 (exact, interpolated); equal edges raise ``ValueError``.

    A column without a present value has no edges.
    """
    probs = [i / q for i in range(q + 1)]
    edges = exact_quantiles(df, {name: present_double(df, name)}, probs)[name]
    if edges[0] is None:
        return []
    if len(set(edges)) < len(edges):
        raise ValueError(f"bin edges of {name!r} are not unique: {edges}")
    return edges


def bin_code(x: Column, edges: Sequence[float]) -> Column:
    """Right-closed bin number: how many inner edges lie strictly below the value."""
    code = F.lit(0)
    for e in edges[1:-1]:
        code = code + (x > F.lit(e)).cast("int")
    return F.when(x.isNotNull(), code.cast("int"))


def quantile_bins(
    df: DataFrame,
    name: str,
    q: int = 5,
    labels: Sequence[str] | None = TIER_LABELS,
    code_col: str = "code",
    label_col: str = "label",
    fit_on: DataFrame | None = None,
) -> DataFrame:
    """Quantile bins, right-closed with the minimum in the first; ties share a bin.

    Adds a 0-based ``code_col`` and, with ``labels``, ``label_col``. Edges come from ``fit_on``
    (default ``df``).
    """
    edges = quantile_edges(fit_on if fit_on is not None else df, name, q)
    code = bin_code(present_double(df, name), edges)
    out = df.withColumn(code_col, code)
    if labels is not None:
        if len(labels) != q:
            raise ValueError("need one label per bin")
        label = F.element_at(F.array(*[F.lit(v) for v in labels]), F.col(code_col) + 1)
        out = out.withColumn(label_col, F.when(F.col(code_col).isNotNull(), label))
    return out


def features_and_label(
    df: DataFrame, target: str, key: str, exclude: Iterable[str] = ()
) -> tuple[list[str], DataFrame]:
    """Numeric predictor names (target, key and ``exclude`` dropped) and the projected table."""
    skip = {target, key, *exclude}
    names = [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in skip]
    return names, df.select(col(key), *[col(c) for c in names], col(target))
