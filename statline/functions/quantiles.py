"""Exact order statistics and quantiles without holding a column in one task.

Spark's exact ``percentile`` aggregate keeps every distinct value of a column in one buffer,
which does not scale to billions of values. ``select_ranks`` instead finds exact order
statistics by bracketing:

1. Count the present values of each source (one aggregate over all sources).
2. Where these are at most ``max_bracket_rows``, count each distinct value (partial aggregation first, so a value that
   repeats a billion times becomes one row per task).
3. Otherwise cut the values into at least ``accuracy`` equal ranges, count these, and go on with those that hold a wanted
   rank, until each is one value; a range of few rows is settled by its distinct values. The ranges are equal in the
   order of the numbers' 64 bits, so a pass settles 14 bits whatever the data: five passes at most, mostly two or three.
   All sources share a pass, and a task adds up its own counts before anything moves.
4. Order the counts with a window partitioned by range, and pick the wanted ranks with a join against the small table of
   targets.

What a window orders is bounded by ``max_bracket_rows`` and ``accuracy``, not by the table, and nothing but the
final ranks reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_ACCURACY = 10_000
DEFAULT_MAX_BRACKET_ROWS = 2_000_000
#: A range of at most as many rows is settled by its distinct values.
FEW_ROWS = 50_000
SIGN = 1 << 63


@dataclass
class _Bracket:
    source: str
    lo: int | None = None  # bounds as ``_keys`` gives them; None: unbounded
    hi: int | None = None
    below: int = 0  # present values below lo
    inside: int = 0  # present values in [lo, hi]
    ranks: list[int] = field(default_factory=list)


def _keys(values: np.ndarray) -> np.ndarray:
    """Unsigned numbers in the order of ``values``, which are doubles or 64-bit integers."""
    if values.dtype.kind != "f":
        return values.view("uint64") ^ np.uint64(SIGN)
    bits = np.where(np.isnan(values), np.nan, values + 0.0).view("int64")
    return np.where(bits < 0, ~bits, bits ^ np.int64(-SIGN)).view("uint64")


def _value(key: int, whole: bool) -> int | float:
    """The number that ``_keys`` turns into ``key``."""
    if whole:
        return key - SIGN
    bits = key ^ SIGN if key >= SIGN else key ^ (2 * SIGN - 1)
    return float(np.array([bits], "uint64").view("float64")[0])


def _is_whole(df: DataFrame, x: Column) -> bool:
    return isinstance(df.select(x).schema[0].dataType, T.IntegralType)


def present_counts(df: DataFrame, sources: dict[str, Column]) -> dict[str, int]:
    """Number of non-null values of each source expression, in one aggregate."""
    if not sources:
        return {}
    row = df.agg(*[F.count(e).alias(f"n{i}") for i, e in enumerate(sources.values())]).first()
    return {name: int(row[f"n{i}"]) for i, name in enumerate(sources)}


def _place_ranks(counts: DataFrame, targets: list[tuple[int, int]]) -> DataFrame:
    """The row of ``counts`` (``b``, ``v``, ``count``) at each 0-based place ``rel`` of the ordered values ``v`` of a ``b``."""
    w = Window.partitionBy("b").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    runs = counts.withColumn("upto", F.sum("count").over(w)).withColumn("start", F.col("upto") - F.col("count"))
    wanted = F.broadcast(counts.sparkSession.createDataFrame(targets, "tb int, rel long"))
    return runs.join(wanted, (F.col("b") == F.col("tb")) & (F.col("rel") >= F.col("start")) & (F.col("rel") < F.col("upto")))


def _refine(
    df: DataFrame, sources: dict[str, Column], brackets: list[_Bracket], accuracy: int, max_bracket_rows: int
) -> list[_Bracket]:
    """One narrowing pass for the given brackets; returns the replacement brackets."""
    names = list(dict.fromkeys(b.source for b in brackets))
    numbers = {name: sources[name].cast("long" if _is_whole(df, sources[name]) else "double") for name in names}
    unbounded = [b for b in brackets if b.lo is None]
    if unbounded:
        ends = [f(numbers[b.source]).alias(f"{f.__name__}{i}") for i, b in enumerate(unbounded) for f in (F.min, F.max)]
        found = iter(df.agg(*ends).first())
        for b in unbounded:
            b.lo, b.hi = (int(_keys(np.array([next(found)]))[0]) for _ in range(2))
    bits, few = accuracy.bit_length(), min(max_bracket_rows, FEW_ROWS)
    shifts = [0 if b.inside <= few else max(0, (b.hi - b.lo).bit_length() - bits) for b in brackets]
    spans = [
        [(i, np.uint64(b.lo), np.uint64(b.hi), np.uint64(shifts[i]), b.inside <= few) for i, b in enumerate(brackets) if b.source == name]
        for name in names
    ]

    def count_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense, distinct, differ = {}, {}, {}
        for batch in batches:
            for column, own in zip(batch.columns, spans):
                keys = _keys(column.drop_null().to_numpy(zero_copy_only=False))
                for i, lo, hi, shift, is_few in own:
                    above = keys[(keys >= lo) & (keys <= hi)] - lo
                    if not len(above):
                        continue
                    differ[i] = differ.get(i, 0) | int(np.bitwise_or.reduce(above))
                    places = (above >> shift).view("int64")
                    if is_few:
                        distinct.setdefault(i, []).append(places)
                    else:
                        dense[i] = dense.get(i, 0) + np.bincount(places, minlength=1 << bits)
        for i in differ:
            if i in dense:
                v = np.flatnonzero(dense[i])
                n = dense[i][v]
            else:
                v, n = np.unique(np.concatenate(distinct[i]), return_counts=True)
            differs = np.full(len(v), differ[i], "uint64").view("int64")
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(v), i, "int32")), pa.array(v), pa.array(n), pa.array(differs)], ["b", "v", "count", "differ"]
            )

    ranges = (
        df.select(*[x.alias(f"m{i}") for i, x in enumerate(numbers.values())])
        .mapInArrow(count_ranges, "b int, v long, count long, differ long")
        .groupBy("b", "v").agg(F.sum("count").alias("count"), F.bit_or("differ").alias("differ"))
        .withColumn("differ", F.bit_or("differ").over(Window.partitionBy("b")))
    )
    targets = [(i, r - b.below) for i, b in enumerate(brackets) for r in b.ranks]
    out: dict[tuple[int, int], _Bracket] = {}
    for row in _place_ranks(ranges, targets).collect():
        b, shift = brackets[row["b"]], shifts[row["b"]]
        lo = b.lo + (row["v"] << shift)
        # Bits in which no value differs from the lower bound do not count as room for other values.
        step = row["differ"] & -row["differ"] or 1 << 64
        hi = min(b.hi, lo + max(0, (1 << shift) - step))
        new = out.setdefault((row["b"], row["v"]), _Bracket(b.source, lo, hi, b.below + row["start"], row["count"]))
        new.ranks.append(row["rel"] + b.below)
    return list(out.values())


def select_ranks(
    df: DataFrame,
    sources: dict[str, Column],
    ranks: dict[str, Iterable[int]],
    *,
    counts: dict[str, int] | None = None,
    accuracy: int = DEFAULT_ACCURACY,
    max_bracket_rows: int = DEFAULT_MAX_BRACKET_ROWS,
) -> dict[str, dict[int, Any]]:
    """Exact order statistics: ``{source: {rank: value}}`` for 0-based ranks among non-null values.

    ``sources`` maps a name to a numeric expression over ``df``; nulls are not values. Ranks outside
    ``[0, n)`` are ignored. More than ``max_bracket_rows`` values are compared as 64-bit integers or doubles.
    """
    n = counts if counts is not None else present_counts(df, sources)
    brackets = []
    for name in sources:
        wanted = sorted({int(r) for r in ranks.get(name, ()) if 0 <= int(r) < n[name]})
        if wanted:
            brackets.append(_Bracket(name, inside=n[name], ranks=wanted))
    result: dict[str, dict[int, Any]] = {name: {} for name in sources}
    small = [b for b in brackets if b.inside <= max_bracket_rows]
    brackets = [b for b in brackets if b.inside > max_bracket_rows]
    while brackets:
        brackets = _refine(df, sources, brackets, accuracy, max_bracket_rows)
        for b in brackets:
            if b.lo == b.hi:
                result[b.source].update(dict.fromkeys(b.ranks, _value(b.lo, _is_whole(df, sources[b.source]))))
        brackets = [b for b in brackets if b.lo < b.hi]

    # One job per value type, so long values are never squeezed through double.
    by_type: dict[str, list[int]] = {}
    for i, b in enumerate(small):
        by_type.setdefault(df.select(sources[b.source]).schema[0].dataType.simpleString(), []).append(i)
    for ids in by_type.values():
        values = (
            df.select(*[sources[small[i].source].alias(f"s{i}") for i in ids])
            .unpivot([], [F.col(f"s{i}").alias(str(i)) for i in ids], "b", "v")
            .where(F.col("v").isNotNull())
            .select(F.col("b").cast("int").alias("b"), "v")
            .groupBy("b", "v")
            .count()
        )
        for row in _place_ranks(values, [(i, r) for i in ids for r in small[i].ranks]).collect():
            result[small[row["b"]].source][row["rel"]] = row["v"]
    return result


def quantile_positions(n: int, p: float) -> tuple[int, int, float]:
    """Order statistics and weight of the linear quantile at position ``p (n - 1)``."""
    pos = p * (n - 1)
    k0 = math.floor(pos)
    k1 = math.ceil(pos)
    return k0, k1, pos - k0


def exact_quantiles(
    df: DataFrame,
    sources: dict[str, Column],
    probs: Sequence[float],
    **kwargs: Any,
) -> dict[str, list[float | None]]:
    """Linearly interpolated quantiles (as pandas, NumPy and DuckDB's ``quantile_cont``).

    The p quantile of n sorted present values sits at position p(n - 1), counted from 0.
    Returns ``{source: [value per prob]}``; values are None for a source with no values.
    """
    counts = present_counts(df, sources)
    ranks: dict[str, set[int]] = {}
    for name in sources:
        if counts[name]:
            for p in probs:
                k0, k1, _ = quantile_positions(counts[name], p)
                ranks.setdefault(name, set()).update((k0, k1))
    picked = select_ranks(df, sources, ranks, counts=counts, **kwargs)
    out: dict[str, list[float | None]] = {}
    for name in sources:
        vals: list[float | None] = []
        for p in probs:
            if not counts[name]:
                vals.append(None)
                continue
            k0, k1, frac = quantile_positions(counts[name], p)
            lo, hi = float(picked[name][k0]), float(picked[name][k1])
            vals.append(lo if k0 == k1 or frac == 0.0 else lo + (hi - lo) * frac)
        out[name] = vals
    return out


def approx_quantiles(
    df: DataFrame,
    sources: dict[str, Column],
    probs: Sequence[float],
    accuracy: int = DEFAULT_ACCURACY,
) -> dict[str, list[float | None]]:
    """Quantiles from ``percentile_approx`` (rank error at most n / accuracy), in one pass.

    Each value is a present value of the column; probability 0 and 1 give the exact extremes.
    """
    exprs = []
    for i, x in enumerate(sources.values()):
        exprs += [
            F.percentile_approx(x, list(probs), accuracy).alias(f"a{i}"),
            F.min(x).alias(f"mn{i}"),
            F.max(x).alias(f"mx{i}"),
        ]
    row = df.agg(*exprs).first()
    out: dict[str, list[float | None]] = {}
    for i, name in enumerate(sources):
        approx = row[f"a{i}"]
        vals: list[float | None] = []
        for j, p in enumerate(probs):
            if approx is None:
                vals.append(None)
            elif p <= 0:
                vals.append(float(row[f"mn{i}"]))
            elif p >= 1:
                vals.append(float(row[f"mx{i}"]))
            else:
                vals.append(float(approx[j]))
        out[name] = vals
    return out
