"""Profiling: table overview, column roles, numeric and categorical summaries, histograms.

Each report is computed with as few scans as possible: every per-column statistic of a report
is one expression inside a single aggregate, and exact quantiles go through
``statline.functions.quantiles`` (one counting pass and one selection pass for all columns).
Reports come back in long form, one row per column (and level, bin or probability).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statline.functions.columns import (
    col,
    dtype_of,
    is_numeric,
    is_text,
    numeric_columns,
    present,
    present_double,
    spread,
    unpivot_columns,
)
from statline.functions.quantiles import DEFAULT_ACCURACY, approx_quantiles, exact_quantiles

DESCRIBE_PROBS = (0.25, 0.5, 0.75)
QUANTILE_TABLE_PROBS = (0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99, 1.0)
SUMMARY_PROBS = (0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95, 0.99)


def _explode_structs(stats: DataFrame, structs: list[Column]) -> DataFrame:
    """Turn a one-row aggregate into one row per struct (used to unpivot reports)."""
    return stats.select(F.inline(F.array(*structs)))


def _value_kind(dt: T.DataType) -> str:
    """The common type a column's values are compared in when counting distinct values."""
    if isinstance(dt, T.IntegralType):
        return "bigint"
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        return "double"
    if isinstance(dt, T.DecimalType):
        return "decimal(38,18)"
    if isinstance(dt, (T.StringType, T.VarcharType, T.CharType)):
        return "string"
    if isinstance(dt, (T.TimestampType, T.DateType, T.BooleanType, T.TimestampNTZType, T.BinaryType)):
        return dt.simpleString()
    return "json"


def distinct_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """(column, distinct): exact number of distinct present values of each column.

    Columns of one value type are unpivoted together into narrow (column, value) rows, reduced
    to distinct pairs (partially inside each task, so a value repeated a billion times costs one
    row per task), then counted per column. Text compares byte for byte; NaN and null are not
    values; -0.0 equals 0.0.
    """
    cols = list(cols) if cols is not None else df.columns
    groups: dict[str, list[str]] = {}
    for c in cols:
        groups.setdefault(_value_kind(dtype_of(df, c)), []).append(c)
    parts = []
    for kind, names in groups.items():
        if kind == "json":
            values = {c: F.to_json(col(c)) for c in names}
        else:
            values = {c: present(df, c).cast(kind) for c in names}
        narrow = spread(df.select(*[v.alias(f"v{i}") for i, v in enumerate(values.values())]))
        long = narrow.unpivot(
            [], [F.col(f"v{i}").alias(c) for i, c in enumerate(names)], "column", "value"
        ).where(F.col("value").isNotNull())
        parts.append(long.distinct().groupBy("column").agg(F.count(F.lit(1)).alias("distinct")))
    found = parts[0]
    for p in parts[1:]:
        found = found.unionByName(p)
    every = df.sparkSession.createDataFrame([(i + 1, c) for i, c in enumerate(cols)], "pos int, column string")
    return (
        F.broadcast(every)
        .join(found, "column", "left")
        .select("pos", "column", F.coalesce("distinct", F.lit(0)).cast("bigint").alias("distinct"))
    )


def table_overview(df: DataFrame) -> DataFrame:
    """Per column: position, type, table size, present, missing and exact distinct counts.

    NaN counts as missing. Distinct counts compare text byte for byte and skip nulls. Present
    counts for every column are one aggregate; distinct counts come from ``distinct_counts``.
    """
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, name in enumerate(names):
        aggs.append(F.count(present(df, name)).alias(f"nn{i}"))
    stats = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(name).alias("column"),
            F.lit(dtype_of(df, name).simpleString()).alias("type"),
            F.col("__n").alias("n_rows"),
            F.lit(len(names)).cast("int").alias("n_columns"),
            F.col(f"nn{i}").alias("non_null"),
            (F.col("__n") - F.col(f"nn{i}")).alias("missing"),
        )
        for i, name in enumerate(names)
    ]
    counts = _explode_structs(stats, structs)
    distinct = distinct_counts(df, names).select("column", "distinct")
    return counts.join(distinct, "column").select(
        "position", "column", "type", "n_rows", "n_columns", "non_null", "missing", "distinct"
    )


def sketch_input(df: DataFrame, name: str) -> Column:
    """The column as a type a distinct-count sketch accepts, keeping distinct values distinct.

    Floating values become text (after NaN to null and -0.0 to 0.0), timestamps microseconds,
    dates day numbers, and nested values JSON.
    """
    dt = dtype_of(df, name)
    x = present(df, name)
    if isinstance(dt, (T.IntegerType, T.LongType, T.StringType, T.BinaryType)):
        return x
    if isinstance(dt, (T.ByteType, T.ShortType, T.BooleanType)):
        return x.cast("int")
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        return (x.cast("double") + F.lit(0.0)).cast("string")
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(x.cast("timestamp"))
    if isinstance(dt, T.DateType):
        return F.unix_date(x)
    if isinstance(dt, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(x)
    return x.cast("string")


def approx_table_overview(df: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """``table_overview`` with HyperLogLog distinct estimates (2^lg_config_k buckets).

    Counts of present and missing values stay exact. Each distinct estimate is one compact
    DataSketches HLL sketch per task, merged across tasks: no values are shuffled. With the
    default 2^14 buckets the relative standard error is about 0.8%.
    """
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, name in enumerate(names):
        aggs += [
            F.count(present(df, name)).alias(f"nn{i}"),
            F.hll_sketch_agg(sketch_input(df, name), lg_config_k).alias(f"d{i}"),
        ]
    stats = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(name).alias("column"),
            F.lit(dtype_of(df, name).simpleString()).alias("type"),
            F.col("__n").alias("n_rows"),
            F.lit(len(names)).cast("int").alias("n_columns"),
            F.col(f"nn{i}").alias("non_null"),
            (F.col("__n") - F.col(f"nn{i}")).alias("missing"),
            F.hll_sketch_estimate(F.col(f"d{i}")).alias("approx_distinct"),
        )
        for i, name in enumerate(names)
    ]
    return _explode_structs(stats, structs)


def classify_columns(df: DataFrame, cat_th: int = 10, car_th: int = 20) -> DataFrame:
    """Role of each column from its type and exact distinct count (both tests strict).

    Text: ``cardinal`` if distinct > ``car_th`` else ``categorical``. Numeric:
    ``numeric_categorical`` if distinct < ``cat_th`` else ``numeric``. Other types: ``other``.
    """
    names = df.columns
    kinds = df.sparkSession.createDataFrame(
        [
            (c, "text" if is_text(dtype_of(df, c)) else "numeric" if is_numeric(dtype_of(df, c)) else "other")
            for c in names
        ],
        "column string, kind string",
    )
    d = F.col("distinct")
    role = (
        F.when(F.col("kind") == "text", F.when(d > car_th, "cardinal").otherwise("categorical"))
        .when(F.col("kind") == "numeric", F.when(d < cat_th, "numeric_categorical").otherwise("numeric"))
        .otherwise("other")
    )
    return (
        distinct_counts(df, names)
        .join(F.broadcast(kinds), "column")
        .select("column", role.alias("role"), "distinct", "pos")
        .orderBy("pos")
        .drop("pos")
    )


def column_roles(df: DataFrame, cat_th: int = 10, car_th: int = 20) -> dict[str, list[str]]:
    """The four role lists: categorical (text, then numeric-categorical), numeric, cardinal, other.

    A small driver-side view of ``classify_columns``: one row per column.
    """
    rows = {r["column"]: r["role"] for r in classify_columns(df, cat_th, car_th).collect()}
    order = df.columns
    text_cat = [c for c in order if rows[c] == "categorical"]
    num_cat = [c for c in order if rows[c] == "numeric_categorical"]
    return {
        "categorical": text_cat + num_cat,
        "numeric": [c for c in order if rows[c] == "numeric"],
        "cardinal": [c for c in order if rows[c] == "cardinal"],
        "other": [c for c in order if rows[c] == "other"],
    }


def _sources(df: DataFrame, cols: Sequence[str]) -> dict[str, Column]:
    return {c: present_double(df, c) for c in cols}


def _summary(df: DataFrame, cols: Sequence[str], probs: Sequence[float], names: Sequence[str],
             with_order: Sequence[str]) -> DataFrame:
    quants = exact_quantiles(df, _sources(df, cols), probs)
    aggs = []
    for i, c in enumerate(cols):
        x = present_double(df, c)
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"m{i}"),
            F.stddev_samp(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"),
            F.max(x).alias(f"hi{i}"),
        ]
    stats = df.agg(*aggs)
    structs = []
    for i, c in enumerate(cols):
        fields = {
            "column": F.lit(c),
            "count": F.col(f"n{i}"),
            "mean": F.col(f"m{i}"),
            "std": F.col(f"s{i}"),
            "min": F.col(f"lo{i}"),
            "max": F.col(f"hi{i}"),
        }
        for qname, value in zip(names, quants[c]):
            fields[qname] = F.lit(value).cast("double")
        structs.append(F.struct(*[fields[k].alias(k) for k in with_order]))
    return _explode_structs(stats, structs)


def describe_numeric(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of each numeric column."""
    cols = list(cols) if cols is not None else numeric_columns(df)
    return _summary(
        df, cols, DESCRIBE_PROBS, ("q25", "q50", "q75"),
        ("column", "count", "mean", "std", "min", "q25", "q50", "q75", "max"),
    )


def numeric_summary(
    df: DataFrame, cols: Sequence[str], probs: Sequence[float] = SUMMARY_PROBS
) -> DataFrame:
    """Count, mean, sample std, min, max and quantiles ``p05`` ... ``p99`` of each column."""
    names = tuple(f"p{round(p * 100):02d}" for p in probs)
    return _summary(
        df, cols, probs, names, ("column", "count", "mean", "std", "min", "max", *names)
    )


def quantile_table(
    df: DataFrame, cols: Sequence[str] | None = None, probs: Sequence[float] = QUANTILE_TABLE_PROBS
) -> DataFrame:
    """Exact interpolated quantiles, one row per column and probability."""
    cols = list(cols) if cols is not None else numeric_columns(df)
    quants = exact_quantiles(df, _sources(df, cols), probs)
    rows = [(c, float(p), quants[c][j]) for c in cols for j, p in enumerate(probs)]
    return df.sparkSession.createDataFrame(rows, "column string, prob double, value double")


def approx_quantile_table(
    df: DataFrame,
    cols: Sequence[str] | None = None,
    probs: Sequence[float] = QUANTILE_TABLE_PROBS,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Quantiles from mergeable sketches: rank error at most n / ``accuracy``, one pass."""
    cols = list(cols) if cols is not None else numeric_columns(df)
    quants = approx_quantiles(df, _sources(df, cols), probs, accuracy)
    rows = [(c, float(p), quants[c][j]) for c in cols for j, p in enumerate(probs)]
    return df.sparkSession.createDataFrame(rows, "column string, prob double, value double")


def row_count(df: DataFrame) -> int:
    return int(df.count())


def category_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count of each present level and its percent of all rows (null rows in the total)."""
    total = row_count(df)
    long = unpivot_columns(df, [], {c: present(df, c).cast("string") for c in cols}, "column", "level")
    return (
        long.where(F.col("level").isNotNull())
        .groupBy("column", "level")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("percent", F.lit(100.0) * F.col("n") / F.lit(total))
    )


def target_mean_by(
    df: DataFrame, target: str, cols: Sequence[str], out: str = "mean_target"
) -> DataFrame:
    """Mean of the target per value of each column; null keys dropped, null means kept.

    Values are compared as stored and returned as text (numbers in base 10).
    """
    y = present_double(df, target)
    long = unpivot_columns(
        df.withColumn("__y", y), ["__y"], {c: present(df, c).cast("string") for c in cols}
    )
    return (
        long.where(F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(F.avg("__y").alias(out))
    )


def mean_by_target(df: DataFrame, target: str, cols: Sequence[str]) -> DataFrame:
    """Mean of each numeric column per present value of the target: (column, target, mean)."""
    grouped = (
        df.where(present(df, target).isNotNull())
        .groupBy(col(target).alias("__t"))
        .agg(*[F.avg(present_double(df, c)).alias(f"m{i}") for i, c in enumerate(cols)])
    )
    structs = [
        F.struct(F.lit(c).alias("column"), F.col("__t").alias(target), F.col(f"m{i}").alias("mean"))
        for i, c in enumerate(cols)
    ]
    return grouped.select(F.inline(F.array(*structs)))


def histogram_of(values: DataFrame, x: str, bins: int) -> DataFrame:
    """Equal-width bins over [min, max] of column ``x`` (nulls dropped).

    Bin b covers [min + (b - 1) w, min + b w); the last bin also holds max. A constant column
    spans value +/- 0.5. Empty bins are kept. Only min and max reach the driver; counting is a
    grouped aggregate on the bin number, joined to the bin list (``bins`` rows).
    """
    spark = values.sparkSession
    v = values.select(F.col(x).cast("double").alias("x")).where(F.col("x").isNotNull())
    mm = v.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    schema = "bin int, low double, high double, count bigint"
    if mm["lo"] is None:
        return spark.createDataFrame([], schema)
    lo, hi = float(mm["lo"]), float(mm["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    b = F.least(F.floor((F.col("x") - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    counts = v.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    edges = spark.range(1, bins + 1).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo) + (F.col("id") - 1) * F.lit(width)).alias("low"),
        (F.lit(lo) + F.col("id") * F.lit(width)).alias("high"),
    )
    return (
        edges.join(F.broadcast(counts), "bin", "left")
        .select("bin", "low", "high", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
    )


def histogram(df: DataFrame, name: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of a numeric column; NaN is missing."""
    return histogram_of(df.select(present_double(df, name).alias("x")), "x", bins)


def column_histograms(df: DataFrame, cols: Sequence[str], bins: int = 20) -> DataFrame:
    """``histogram`` of many columns in two passes: (column, bin, low, high, count).

    A value's bin comes from its share of the range, not from a rounded bin width, so a value on an edge
    falls into the bin that starts there. A column without values has no rows.
    """
    spark = df.sparkSession
    xs = {c: present_double(df, c) for c in cols}
    ends = df.agg(*[f(x).alias(f"{n}{i}") for i, x in enumerate(xs.values()) for n, f in (("lo", F.min), ("hi", F.max))]).first()
    ranges = []
    for i, c in enumerate(xs):
        lo, hi = ends[f"lo{i}"], ends[f"hi{i}"]
        if lo is not None:
            ranges.append((c, lo - 0.5, hi + 0.5) if lo == hi else (c, lo, hi))
    known = F.broadcast(spark.createDataFrame(ranges, "column string, lo double, hi double"))
    share = bins * (F.col("x") - F.col("lo")) / (F.col("hi") - F.col("lo"))
    counts = (
        unpivot_columns(df, [], xs, "column", "x").where("x IS NOT NULL").join(known, "column")
        .groupBy("column", F.least(F.floor(share).cast("int") + 1, F.lit(bins)).alias("bin"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    edge = lambda b: F.col("lo") + b * (F.col("hi") - F.col("lo")) / bins
    edges = known.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    return edges.join(counts, ["column", "bin"], "left").select(
        "column", "bin", edge(F.col("bin") - 1).alias("low"), edge(F.col("bin")).alias("high"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )


def target_mean_by_number(df: DataFrame, target: str, cols: Sequence[str], out: str) -> DataFrame:
    """(column, value, ``out``): mean present target per distinct present value of numeric columns."""
    long = unpivot_columns(
        df.withColumn("__y", present_double(df, target)), ["__y"], {c: present_double(df, c) for c in cols}
    )
    return long.where("value IS NOT NULL").groupBy("column", "value").agg(F.avg("__y").alias(out))


def log_histogram(df: DataFrame, name: str, bins: int = 50) -> DataFrame:
    """Histogram of ln(1 + x); values at or below -1 and missing values are dropped."""
    x = present_double(df, name)
    return histogram_of(
        df.select(F.when(x > -1, F.log1p(x)).alias("x")), "x", bins
    )


def box_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Quartiles, whiskers (extreme values within 1.5 IQR) and the count beyond the fences."""
    quants = exact_quantiles(df, _sources(df, cols), (0.25, 0.5, 0.75))
    aggs = []
    for i, c in enumerate(cols):
        x = present_double(df, c)
        q1, _, q3 = quants[c]
        if q1 is None:
            aggs += [F.lit(None).cast("double").alias(f"lw{i}"), F.lit(None).cast("double").alias(f"uw{i}"),
                     F.lit(0).cast("bigint").alias(f"nb{i}")]
            continue
        low, up = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        aggs += [
            F.min(F.when(x >= F.lit(low), x)).alias(f"lw{i}"),
            F.max(F.when(x <= F.lit(up), x)).alias(f"uw{i}"),
            F.count_if((x < F.lit(low)) | (x > F.lit(up))).alias(f"nb{i}"),
        ]
    stats = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column"),
            F.lit(quants[c][0]).cast("double").alias("q1"),
            F.lit(quants[c][1]).cast("double").alias("median"),
            F.lit(quants[c][2]).cast("double").alias("q3"),
            F.col(f"lw{i}").alias("lower_whisker"),
            F.col(f"uw{i}").alias("upper_whisker"),
            F.col(f"nb{i}").alias("n_beyond"),
        )
        for i, c in enumerate(cols)
    ]
    return _explode_structs(stats, structs)


__all__ = [
    "table_overview",
    "approx_table_overview",
    "classify_columns",
    "column_roles",
    "describe_numeric",
    "numeric_summary",
    "quantile_table",
    "approx_quantile_table",
    "category_summary",
    "target_mean_by",
    "mean_by_target",
    "histogram",
    "histogram_of",
    "log_histogram",
    "box_stats",
]
