"""How far the values of delivered rows have moved from a reference table, per group of rows and column.

The distance of two sets of values is the largest difference, over all numbers x, between their shares of values that
are at most x (the two-sample Kolmogorov-Smirnov distance). It is exact: values are counted, the distinct ones are sorted
over many tasks, and running counts in each task start from the totals of the tasks before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statline.functions.columns import col, is_missing, present_double, unpivot_columns
from statline.session import write_table


def missing_shares(df: DataFrame, cols: Sequence[str], by: str) -> DataFrame:
    """Per value of ``by`` and column: ``n_rows`` and ``missing_share``, the share of its rows without a value."""
    counts = df.groupBy(col(by)).agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.avg(is_missing(df, c).cast("double")).alias(c) for c in cols]
    )
    return unpivot_columns(counts, [by, "n_rows"], {c: col(c) for c in cols}, "column", "missing_share")


def distribution_distances(df: DataFrame, reference: DataFrame, cols: Sequence[str], by: str) -> DataFrame:
    """Per value of ``by`` and column: ``distance`` between the present values of these rows and of ``reference``.

    A pair without a present value on either side has no row. ``by`` must not be null.
    """
    own = _value_counts(df.withColumn("__by", col(by)), cols, ["__by"])
    theirs = _value_counts(reference, cols, []).withColumn("__by", F.lit(None).cast(df.schema[by].dataType))
    parts = max(df.sparkSession.sparkContext.defaultParallelism, 1)
    # Equal values share a part, and the parts of a column follow each other in its order.
    placed = write_table(
        own.unionByName(theirs).repartitionByRange(parts, "column", "value").withColumn("part", F.spark_partition_id()),
        "value_counts",
    )
    is_reference = F.col("__by").isNull()
    reference_n = F.when(is_reference, F.col("n")).otherwise(F.lit(0))

    def running(n: Column, keys: Sequence[str]) -> Column:
        return F.sum(n).over(Window.partitionBy("part", "column", *keys).orderBy("value"))

    at_value = Window.partitionBy("part", "column").orderBy("value").rangeBetween(Window.currentRow, Window.currentRow)
    counted = (
        placed.withColumns({"theirs": running(reference_n, []), "theirs_here": F.sum(reference_n).over(at_value)})
        .where(~is_reference)
        .withColumn("own", running(F.col("n"), ["__by"]))
    )
    own_before = _before(placed.where(~is_reference), F.col("n"), ["column", "__by"], "own")
    theirs_before = _before(placed, reference_n, ["column"], "theirs")
    shares = counted.join(own_before, ["part", "column", "__by"]).join(theirs_before, ["part", "column"])

    def difference(own_n: Column, theirs_n: Column) -> Column:
        own_share = (own_n + F.col("own_before")) / F.col("own_total")
        return F.abs(own_share - F.try_divide(theirs_n + F.col("theirs_before"), F.col("theirs_total")))

    # Between two own values only the reference's share changes, so the largest difference lies at or just below one.
    here = difference(F.col("own"), F.col("theirs"))
    below = difference(F.col("own") - F.col("n"), F.col("theirs") - F.col("theirs_here"))
    return shares.groupBy(F.col("__by").alias(by), "column").agg(F.max(F.greatest(here, below)).alias("distance")).where(
        F.col("distance").isNotNull()
    )


def _value_counts(df: DataFrame, cols: Sequence[str], ids: Sequence[str]) -> DataFrame:
    """Each distinct present value of each column, with its number of rows ``n``."""
    values = unpivot_columns(df, ids, {c: present_double(df, c) for c in cols}).where(F.col("value").isNotNull())
    return values.groupBy(*ids, "column", "value").agg(F.count(F.lit(1)).alias("n"))


def _before(placed: DataFrame, n: Column, keys: Sequence[str], name: str) -> DataFrame:
    """Per part and ``keys``: the count in all earlier parts, and the total over all parts."""
    sums = placed.groupBy("part", *keys).agg(F.sum(n).alias("__n"))
    everywhere = Window.partitionBy(*keys)
    earlier = everywhere.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return sums.select(
        "part", *keys,
        F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias(f"{name}_before"),
        F.sum("__n").over(everywhere).alias(f"{name}_total"),
    )
