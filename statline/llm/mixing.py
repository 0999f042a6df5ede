"""Mixing sources to target weights by Sainte-Laguë apportionment.

The words of a source are laid end to end in blocks of equal length, shard by shard and inside a
shard in a seeded order of its documents. Highest quotients first give every source a whole
number of blocks, then every shard of the source its part of them. A shard's blocks are taken in
their seeded order, and from the start again once all are taken, so at most one document of a
shard and source is cut.

Everything is DataFrame work: one pass over the texts counts words; after it only ids and counts
move. Documents are dealt into about ``sqrt(documents)`` shards, so neither a shard of the
largest source nor the list of shards outgrows a task. One row per source is ranked in one
partition, which is as long as the list of weights that a mix is configured with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statline.llm.columns import word_count
from statline.session import write_table


def cycled_weights(*weights: float) -> Column:
    """Weights dealt to the sources in code-point order, starting anew after the last one."""
    return F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("source_rank") % len(weights))


def apportion(parties: DataFrame, within: list[str], votes: str, seats: str, out: str, ties: tuple[str, ...] = ()) -> DataFrame:
    """Sainte-Laguë: add ``out``, the seats of each party, the ``seats`` highest quotients winning.

    ``seats`` is the same for all rows equal in ``within``. With n parties, the quotients that
    win for ``seats - n / 2`` by rounding are certain and those beyond ``seats + n / 2`` are out,
    so at most 2 n quotients between them are ranked, however many seats there are. Equal quotients win in the order
    of the columns ``ties``; where these tell all parties apart, the seats don't depend on how rows are laid out.
    """
    group = Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0))
    order = [F.col(c).asc_nulls_last() for c in ties]
    # Sums of fractions depend on their order, so it is fixed.
    whole = group.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing) if ties else group
    rate = lambda half: F.coalesce(
        F.greatest(F.col(seats) + half * F.col("__n") / 2, F.lit(0.0)) / F.nullif(F.col("__sum"), F.lit(0.0)),
        F.lit(0.0),
    )
    rounded = lambda half: F.floor(F.col(votes) * rate(half) + 0.5).cast("bigint")
    bounds = (
        parties.withColumn("__party", F.monotonically_increasing_id())
        .withColumn("__n", F.count(F.lit(1)).over(group))
        .withColumn("__sum", F.sum(F.col(votes).cast("double")).over(whole))
        .withColumn("__sure", rounded(-1))
        .withColumn("__most", F.when(F.col(seats) > 0, rounded(1)).otherwise(F.lit(0)))
        .withColumn("__left", F.col(seats) - F.sum("__sure").over(group))
    )
    open_seats = F.when(F.col("__most") > F.col("__sure"), F.sequence(F.col("__sure") + 1, F.col("__most")))
    ranked = bounds.withColumn("__seat", F.explode_outer(open_seats)).withColumn(
        "__rank",
        F.row_number().over(
            group.orderBy((F.col(votes) / (2 * F.col("__seat") - 1)).desc_nulls_last(), *order, F.col("__party"))
        ),
    )
    won = F.count_if(F.col("__seat").isNotNull() & (F.col("__rank") <= F.col("__left")))
    return ranked.groupBy(*parties.columns, "__party", "__sure").agg(won.alias("__won")).select(
        *parties.columns, (F.col("__sure") + F.col("__won")).alias(out)
    )


def source_targets(sizes: DataFrame, weight: Column, share: float, max_repeats: int) -> DataFrame:
    """Words wanted of each source: ``share`` of all words split by weight, within the limit.

    No source gives more than ``max_repeats`` times its words; what is cut there goes to the
    others by weight. That is one level ``lambda`` with target = min(limit, lambda * weight).
    """
    everything = Window.partitionBy(F.lit(0))
    ranked = sizes.withColumn(
        "source_rank", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    limits = ranked.select(
        "source", "source_size", "blocks",
        weight.cast("double").alias("__weight"),
        (F.col("source_size") * float(max_repeats)).alias("__limit"),
        (F.sum("source_size").over(everything) * float(share)).alias("__total"),
    ).withColumn("__full_at", F.col("__limit") / F.nullif(F.col("__weight"), F.lit(0.0)))
    order = everything.orderBy(F.col("__full_at").asc_nulls_last(), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("__limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("__weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.col("__total") - before) / F.nullif(after, F.lit(0.0))
    return (
        limits.withColumn("__level", level)
        .withColumn("__level", F.max(F.when(F.col("__level") <= F.col("__full_at"), F.col("__level"))).over(everything))
        .withColumn(
            "target",
            F.when(F.col("__weight") > 0, F.least("__limit", F.coalesce(F.col("__level") * F.col("__weight"), F.col("__limit"))))
            .otherwise(F.lit(0.0)),
        )
        .select("source", "source_size", "blocks", "target")
    )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    share: float = 1.5,
    max_repeats: int = 2,
    block_words: int = 16,
    seed: int = 17,
) -> DataFrame:
    """How often each document is taken so that the sources reach their target weights.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; ``weight`` may use ``source`` and its
    0-based ``source_rank`` in code-point order, null last. Returns one row per input row:
    ``doc_id``, ``size`` in words, ``source``, ``source_size``, ``target`` (both its source's),
    ``copies`` (whole copies taken), ``part`` (first words taken once more) and ``taken``, the
    words taken in all. Null and empty texts have size 0 and are taken 0 times. A null source is
    a source of its own. Repeated rows count as separate documents.
    """
    counted = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    sized = write_table(counted, "mix_sizes")
    shards = max(1, int(sized.count() ** 0.5))
    sized = sized.withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(shards)))
    groups = sized.groupBy("source", "shard").agg(F.sum("size").alias("shard_size")).withColumn(
        "shard_blocks",
        F.when(F.col("shard_size") > 0, F.greatest(F.round(F.col("shard_size") / block_words), F.lit(1)))
        .otherwise(F.lit(0)).cast("bigint"),
    )
    groups = write_table(groups, "mix_shards")
    sizes = groups.groupBy("source").agg(
        F.sum("shard_size").alias("source_size"), F.sum("shard_blocks").alias("blocks")
    )
    targets = source_targets(sizes, weight, share, max_repeats).withColumn(
        "votes", F.coalesce(F.col("blocks") * F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    )
    all_sources = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    seats = F.round(F.sum("votes").over(all_sources.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).cast("bigint")
    by_source = apportion(targets.withColumn("seats", seats), [], "votes", "seats", "source_blocks", ties=("source",)).select(
        F.col("source").alias("of_source"), "source_size", "target",
        F.least(F.col("source_blocks"), F.col("blocks") * max_repeats).alias("source_blocks"),
    )
    by_shard = groups.join(by_source, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
    quotas = apportion(by_shard, ["source"], "shard_blocks", "source_blocks", "quota", ties=("shard",)).select(
        F.col("source").alias("of_source"), F.col("shard").alias("of_shard"),
        "source_size", "target", "shard_size", "shard_blocks", "quota",
    )
    seeded = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size")
    start = F.sum("size").over(seeded.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    blocks = F.greatest(F.col("shard_blocks"), F.lit(1))
    cut = F.floor((F.col("quota") % blocks) * F.col("shard_size") / blocks)
    return (
        sized.join(
            quotas,
            F.col("source").eqNullSafe(F.col("of_source")) & (F.col("shard") == F.col("of_shard")),
        )
        .withColumn("copies", F.when(F.col("size") > 0, F.floor(F.col("quota") / blocks)).otherwise(F.lit(0)).cast("bigint"))
        .withColumn("part", F.least(F.greatest(cut - start, F.lit(0)), F.col("size")).cast("bigint"))
        .select(
            "doc_id", "size", "source", "source_size", "target", "copies", "part",
            (F.col("copies") * F.col("size") + F.col("part")).alias("taken"),
        )
    )


def mixed_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The mixed corpus: one row per copy taken, whole documents only, with the columns of ``docs``.

    Where ``mix`` takes part of a document, the corpus has all of it or nothing. Of each source these documents are
    gone through from the longest to the shortest, one being taken whenever the parts so far add up to another
    document, so a source's words differ from its target by about one document at most.

    Rows equal in ``doc_id`` (null too) are taken equally often, as often as the one that ``mix`` takes most.
    """
    mix = write_table(mix.where(F.col("taken") > 0).select("doc_id", "source", "size", "copies", "part"), "mix")
    # One document of each source and shard at most is cut.
    cut = mix.where((F.col("part") > 0) & (F.col("part") < F.col("size")))
    order = Window.partitionBy("source").orderBy(F.col("size").desc(), "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    share = F.col("part") / F.col("size")
    due = F.floor(F.sum(share).over(order) + 0.5)
    earlier = F.lag("due", 1, 0).over(Window.partitionBy("source").orderBy(F.col("size").desc(), "doc_id"))
    rounded = cut.withColumn("due", due).withColumn("more", F.col("due") - earlier)
    whole = mix.select("doc_id", (F.col("copies") + (F.col("part") == F.col("size")).cast("bigint")).alias("copies"), F.lit(0).alias("more"))
    chosen = whole.union(rounded.select("doc_id", F.lit(0), "more")).groupBy(F.col("doc_id").alias("__id")).agg(
        (F.max("copies") + F.max("more")).alias("__copies")
    )
    joined = docs.join(chosen.where(F.col("__copies") > 0), F.col("doc_id").eqNullSafe(F.col("__id")))
    copies = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("__copies")))
    return joined.withColumn("__copy", copies).select(*[f"`{c}`" for c in docs.columns])
