"""Order-dependent operators: global index, head and tail, repeatable split and folds.

Nothing here sorts the table into one partition. A global index comes from a range-partitioned
sort plus per-partition offsets; a split or fold boundary is an exact order statistic found by
``select_ranks``; heads and tails are top-k (``TakeOrderedAndProject``).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statline.functions.columns import col
from statline.functions.quantiles import present_counts, select_ranks
from statline.session import reliable_checkpoint

#: Hashes of more keys than these are counted in ranges: as all differ, ordering them takes longer.
ORDERED_HASHES = 100_000


def smallest_keys(df: DataFrame, key: str, n: int, descending: bool = False) -> list:
    """The ``n`` smallest (or largest) distinct non-null values of ``key``.

    Rows equal in the key are combined inside each task before the top-k.
    """
    keys = df.select(col(key).alias("k")).where(F.col("k").isNotNull()).distinct()
    order = F.col("k").desc() if descending else F.col("k").asc()
    return [r["k"] for r in keys.orderBy(order).limit(n).collect()]


def head_tail(df: DataFrame, key: str, n: int = 5, cols: Sequence[str] = ()) -> DataFrame:
    """First and last ``n`` records by ``key`` (rows equal in the key are exact copies).

    Returns ``end`` ('head' or 'tail'), the key and ``cols``. The key filters are literals, so
    the final read of the records is pushed to the scan.
    """
    head = smallest_keys(df, key, n)
    tail = smallest_keys(df, key, n, descending=True)
    picked = df.where(col(key).isin(head + tail)).select(col(key), *[col(c) for c in cols])
    picked = picked.distinct()
    return picked.where(col(key).isin(head)).select(F.lit("head").alias("end"), "*").unionByName(
        picked.where(col(key).isin(tail)).select(F.lit("tail").alias("end"), "*")
    )


def sort_and_index(
    df: DataFrame, by: str, key: str, partitions: int | None = None, index_col: str = "idx"
) -> DataFrame:
    """Sort ascending by ``by`` (nulls last, ties by the unique ``key``) and add a 0-based index.

    The sort range-partitions on (by, key), so even a value shared by a third of the rows is
    spread over many tasks. Each row's position inside its partition comes from
    ``monotonically_increasing_id``; the sorted rows are checkpointed to shared storage so the
    positions are fixed, then a table of per-partition counts (one row per partition) gives
    each partition its offset.
    """
    n_parts = partitions or max(df.sparkSession.sparkContext.defaultParallelism, 1)
    ordered = df.repartitionByRange(n_parts, col(by).asc_nulls_last(), col(key).asc()).sortWithinPartitions(
        col(by).asc_nulls_last(), col(key).asc()
    )
    with_pos = ordered.select(
        "*",
        F.spark_partition_id().alias("__part"),
        F.monotonically_increasing_id().alias("__mid"),
    )
    fixed = reliable_checkpoint(with_pos)
    firsts = fixed.groupBy("__part").agg(F.count(F.lit(1)).alias("__cnt"), F.min("__mid").alias("__first"))
    w = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = firsts.select(
        "__part", "__first", F.coalesce(F.sum("__cnt").over(w), F.lit(0)).alias("__offset")
    )
    return (
        fixed.join(F.broadcast(offsets), "__part")
        .withColumn(index_col, F.col("__offset") + F.col("__mid") - F.col("__first"))
        .drop("__part", "__mid", "__first", "__offset")
    )


def rank_within(df: DataFrame, group: str, by: str, out: str = "rank") -> DataFrame:
    """Add 1 plus the number of rows of the same group with a smaller ``by``; null where ``by`` is null.

    All groups are sorted together over many tasks, so a group may hold any share of the rows. Only values that several
    rows of a group share are looked up again, to give these rows the rank of their first.
    """
    placed = sort_and_index(df, group, by, index_col="__idx")
    keys = [col(group).alias("__group"), col(by).alias("__by")]
    ranked = col(by).isNotNull()
    firsts = placed.groupBy(keys[0]).agg(F.min(F.when(ranked, F.col("__idx"))).alias("__first"))
    shared = placed.where(ranked).groupBy(*keys).agg(F.min("__idx").alias("__tied"), F.count(F.lit(1)).alias("__n"))
    same_group = col(group).eqNullSafe(F.col("__group"))
    return (
        placed.join(firsts, same_group).drop("__group")
        .join(shared.where("__n > 1"), same_group & (col(by) == F.col("__by")), "left")
        .withColumn(out, F.when(ranked, F.coalesce("__tied", "__idx") - F.col("__first") + 1))
        .select(*[col(c) for c in df.columns], out)
    )


def split_hash(key: str, seed: int) -> Column:
    """A repeatable 64-bit hash of the key and the seed; the same on any cluster or layout."""
    return F.xxhash64(F.lit(seed), col(key))


def train_test_split(
    df: DataFrame, key: str, test_size: float = 0.20, seed: int = 17, split_col: str = "split"
) -> DataFrame:
    """Label exactly ceil(test_size * n) records 'test' and the rest 'train'.

    The test records are the smallest by (hash(seed, key), key); the boundary is one exact order
    statistic, so there is no sort of the table and the result does not depend on partitioning.
    The key must be unique.
    """
    h = split_hash(key, seed)
    n = present_counts(df, {"h": h})["h"]
    n_test = math.ceil(test_size * n - 1e-9) if n else 0
    if n_test == 0:
        return df.withColumn(split_col, F.lit("train"))
    if n_test >= n:
        return df.withColumn(split_col, F.lit("test"))
    boundary = select_ranks(df, {"h": h}, {"h": [n_test - 1]}, counts={"h": n}, max_bracket_rows=ORDERED_HASHES)
    cut = boundary["h"][n_test - 1]
    counts = df.agg(
        F.count_if(h < F.lit(cut)).alias("below"), F.count_if(h == F.lit(cut)).alias("at")
    ).first()
    below, at = int(counts["below"]), int(counts["at"])
    if below + at == n_test:
        is_test = h <= F.lit(cut)
    else:
        # Keys sharing the boundary hash (a 64-bit collision) are ordered by key; only those
        # few rows are read.
        ties = df.where(h == F.lit(cut)).select(col(key).alias("k")).orderBy("k").limit(n_test - below)
        tie_keys = [r["k"] for r in ties.collect()]
        is_test = (h < F.lit(cut)) | ((h == F.lit(cut)) & col(key).isin(tie_keys))
    return df.withColumn(split_col, F.when(is_test, "test").otherwise("train"))


def run_bounds(n: int, folds: int) -> list[int]:
    """Start ranks of ``folds`` consecutive near-equal runs of n items (larger runs first)."""
    base, extra = divmod(n, folds)
    return [i * base + min(i, extra) for i in range(folds)]


def stratified_folds(
    df: DataFrame, key: str, label: str | None, folds: int = 10, fold_col: str = "fold"
) -> DataFrame:
    """Fold number 0..folds-1: within each class, records in key order cut into runs.

    Run k of every class forms fold k; rows without a label have no fold. With ``label=None`` the whole table is one
    class. ``key`` must be unique. Keys are sorted by class over many tasks, so neither the number of classes nor the
    size of one matters, and only keys and labels move.
    """
    if label is None:
        keys = df.select(F.lit(0).alias("__class"), col(key).alias("__key"))
    else:
        keys = df.select(col(label).alias("__class"), col(key).alias("__key")).where(F.col("__class").isNotNull())
    indexed = sort_and_index(keys, "__class", "__key", index_col="__idx")
    classes = indexed.groupBy("__class").agg(F.min("__idx").alias("__first"), F.count(F.lit(1)).alias("__n"))
    # The first n % folds runs have one row more than the others.
    rank, n = F.col("__idx") - F.col("__first"), F.col("__n")
    short, longer = F.floor(n / folds), n % folds
    in_longer = rank < longer * (short + 1)
    run = F.when(in_longer, F.floor(rank / (short + 1))).otherwise(
        longer + F.floor((rank - longer * (short + 1)) / F.greatest(short, F.lit(1)))
    )
    numbered = indexed.join(classes, "__class").select("__key", run.cast("int").alias(fold_col))
    return df.join(numbered, col(key) == F.col("__key"), "left").drop("__key")
