"""Encoders and scalers: ordinal, label (sorted rank), one-hot, rare grouping, standard scaling.

Levels are stored values compared byte for byte and sorted by code point (Spark's binary
string order). Level tables are distinct values per column, ranked by a distributed sort and
written; joins with them are broadcast or shuffled by their size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statline.functions.columns import col, present, present_double, unpivot_columns
from statline.operators.ordering import sort_and_index
from statline.session import write_table


def ordinal_encode(df: DataFrame, name: str, order: Sequence[str], out: str | None = None) -> DataFrame:
    """Map labels to 0..k-1 in the given order; nulls stay null and an unknown label raises."""
    mapping = F.create_map(*[x for i, v in enumerate(order) for x in (F.lit(v), F.lit(i))])
    x = col(name)
    code = F.when(x.isNull(), F.lit(None).cast("int")).otherwise(
        F.coalesce(
            F.element_at(mapping, x).cast("int"),
            F.raise_error(F.concat(F.lit("unknown level: "), x.cast("string"))).cast("int"),
        )
    )
    return df.withColumn(out or name, code)


def level_table(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column, level, code, n_levels): distinct present levels of each column with their rank.

    The levels are sorted by (column, level) over many tasks with a dense global index; a level's code
    is its index minus the first index of its column. The table is written, so that joins know its size.
    """
    long = unpivot_columns(df, [], {c: present(df, c).cast("string") for c in cols}, "column", "level")
    indexed = sort_and_index(long.where(F.col("level").isNotNull()).distinct(), "column", "level")
    firsts = indexed.groupBy("column").agg(
        F.min("idx").alias("__first"), F.count(F.lit(1)).alias("n_levels")
    )
    coded = indexed.join(F.broadcast(firsts), "column").select(
        "column", "level", (F.col("idx") - F.col("__first")).cast("int").alias("code"), "n_levels"
    )
    return write_table(coded, "levels")


def label_encode(
    df: DataFrame, cols: Sequence[str], out_format: str = "NEW_{}_num"
) -> DataFrame:
    """Add the 0-based sorted rank of each value as ``out_format.format(column)``; null stays null."""
    levels = level_table(df, cols)
    out = df
    for c in cols:
        lookup = levels.where(F.col("column") == c).select(
            F.col("level").alias(f"__lvl_{c}"), F.col("code").alias(out_format.format(c))
        )
        keyed = out.withColumn(f"__key_{c}", present(out, c).cast("string"))
        out = keyed.join(lookup, F.col(f"__key_{c}") == F.col(f"__lvl_{c}"), "left").drop(f"__key_{c}", f"__lvl_{c}")
    return out


def one_hot_long(
    df: DataFrame,
    key: str,
    cols: Sequence[str],
    drop_first: bool = True,
) -> DataFrame:
    """Long one-hot form: (key, column, level, indicator) for each non-dropped level.

    A record with a null value has indicator 0 for every level.
    """
    levels = level_table(df, cols)
    if drop_first:
        levels = levels.where(F.col("code") > 0)
    long = unpivot_columns(df, [key], {c: present(df, c).cast("string") for c in cols}, "column", "value")
    return long.join(levels.select("column", "level"), "column").select(
        col(key),
        "column",
        "level",
        F.coalesce((F.col("value") == F.col("level")).cast("int"), F.lit(0)).alias("indicator"),
    )


def one_hot_encode(
    df: DataFrame,
    cols: Sequence[str],
    drop_first: bool = True,
    dummy_na: bool = False,
) -> DataFrame:
    """Wide one-hot form: replace each column with ``<col>_<level>`` 0/1 columns.

    Levels are appended in sorted order without the first by default; ``dummy_na`` adds
    ``<col>_nan``. The table gets a column per level, so use ``one_hot_vectors`` where there are many.
    """
    levels = level_table(df, cols)
    found: dict[str, list[str]] = {c: [] for c in cols}
    for r in levels.orderBy("column", "code").collect():
        found[r["column"]].append(r["level"])
    out = df
    for c in cols:
        x = present(out, c).cast("string")
        names = found[c][1:] if drop_first else found[c]
        new = {f"{c}_{v}": F.coalesce((x == F.lit(v)).cast("int"), F.lit(0)) for v in names}
        if dummy_na:
            new[f"{c}_nan"] = x.isNull().cast("int")
        clash = set(new) & (set(out.columns) - {c})
        if clash:
            raise ValueError(f"one-hot columns collide with existing ones: {sorted(clash)}")
        out = out.withColumns(new).drop(c)
    return out


def one_hot_vectors(df: DataFrame, cols: Sequence[str], out: str = "indicators", drop_first: bool = True) -> DataFrame:
    """Add ``out``, one sparse vector of 0/1 indicators: a place for each level of each column, in sorted order.

    The first level of a column has no place by default; it and missing values are 0 everywhere. A row stores only its
    own indicators, and levels are looked up by joins, so a column may have any number of them.
    """
    levels = level_table(df, cols)
    first = int(drop_first)
    counts = {r["column"]: r["n"] - first for r in levels.groupBy("column").agg(F.count(F.lit(1)).alias("n")).collect()}
    used = [c for c in cols if counts.get(c, 0) > 0]
    if not used:
        return df.withColumn(out, array_to_vector(F.array().cast("array<double>")))
    coded, places, parts = df, [], []
    for i, c in enumerate(used):
        lookup = levels.where((F.col("column") == c) & (F.col("code") >= first)).select(
            F.col("level").alias(f"__level{i}"), (F.col("code") - first).cast("double").alias(f"__code{i}")
        )
        coded = coded.join(lookup, present(df, c).cast("string") == F.col(f"__level{i}"), "left").drop(f"__level{i}")
        # The place after a column's last level stands for no indicator.
        coded = coded.withColumn(f"__code{i}", F.coalesce(f"__code{i}", F.lit(float(counts[c]))))
        places.append(f"__code{i}")
        parts.append(f"__part{i}")
    sizes = df.sparkSession.createDataFrame([[float(counts[c]) for c in used]], places)
    encoder = OneHotEncoder(inputCols=places, outputCols=parts, dropLast=True).fit(sizes)
    return VectorAssembler(inputCols=parts, outputCol=out).transform(encoder.transform(coded)).drop(*places, *parts)


def rare_analysis(df: DataFrame, target: str, cols: Sequence[str]) -> DataFrame:
    """(column, n_levels, level, n, ratio, mean_target) for each present level.

    ``ratio`` is the share of all rows, null rows included in the total.
    """
    total = df.count()
    long = unpivot_columns(
        df.withColumn("__y", present_double(df, target)),
        ["__y"],
        {c: present(df, c).cast("string") for c in cols},
        "column",
        "level",
    )
    per_level = (
        long.where(F.col("level").isNotNull())
        .groupBy("column", "level")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("__y").alias("mean_target"))
    )
    per_level = write_table(per_level, "level_means")
    n_levels = per_level.groupBy("column").agg(F.count(F.lit(1)).alias("n_levels"))
    return per_level.join(F.broadcast(n_levels), "column").select(
        "column",
        "n_levels",
        "level",
        "n",
        (F.col("n") / F.lit(total)).alias("ratio"),
        "mean_target",
    )


def frequent_levels(df: DataFrame, cols: Sequence[str], rare_perc: float) -> dict[str, list[str]]:
    """Levels whose share of all rows is at least ``rare_perc``.

    At most 1 / rare_perc levels per column can qualify, so the result is bounded.
    """
    total = df.count()
    if total == 0:
        return {c: [] for c in cols}
    long = unpivot_columns(df, [], {c: present(df, c).cast("string") for c in cols}, "column", "level")
    counts = long.where(F.col("level").isNotNull()).groupBy("column", "level").count()
    keep = counts.where(~(F.col("count") / F.lit(total) < F.lit(rare_perc)))
    out: dict[str, list[str]] = {c: [] for c in cols}
    for r in keep.collect():
        out[r["column"]].append(r["level"])
    return out


def apply_rare(df: DataFrame, keep: dict[str, list[str]], label: str = "Rare") -> DataFrame:
    exprs: dict[str, Column] = {}
    for c, levels in keep.items():
        x = col(c)
        exprs[c] = F.when(x.isNull(), x).when(x.isin(levels), x).otherwise(F.lit(label))
    return df.withColumns(exprs)


def rare_encode(
    df: DataFrame, cols: Sequence[str], rare_perc: float, fit_on: DataFrame | None = None
) -> DataFrame:
    """Levels with a share strictly below ``rare_perc`` become 'Rare'; nulls stay null."""
    return apply_rare(df, frequent_levels(fit_on if fit_on is not None else df, cols, rare_perc))


def fit_scaler(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population standard deviation of the present values of each column."""
    aggs = []
    for i, c in enumerate(cols):
        x = present_double(df, c)
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(cols)}


def apply_scaler(df: DataFrame, state: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """(x - mean) / std; a constant column becomes 0 and a missing value stays null."""
    exprs = {}
    for c, (m, s) in state.items():
        x = present_double(df, c)
        if m is None:
            exprs[c] = x
        elif not s:
            exprs[c] = F.when(x.isNotNull(), F.lit(0.0))
        else:
            exprs[c] = (x - F.lit(m)) / F.lit(s)
    return df.withColumns(exprs)


def standard_scale(
    df: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None
) -> DataFrame:
    """Standardise to mean 0 and population deviation 1 (fitted on ``fit_on`` or ``df``)."""
    return apply_scaler(df, fit_scaler(fit_on if fit_on is not None else df, cols))
