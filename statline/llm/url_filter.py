"""URL filters as Bloom filter cascades, exact for every key that the corpus holds.

A rule names a host, with all its subdomains, and the start of a path. A url's candidate keys are
its host cut to as many labels, and its path cut to as many characters, as some rule has, so one
look-up per shape of rule finds every rule that fits. A cascade answers the look-ups: its first
Bloom filter holds the listed keys, the second the keys of the corpus that the first one wrongly
claims, the third the listed keys that the second one claims, and so on until none is left. Over the
keys it was built for, it never errs, and applying it joins nothing.

A cascade takes about ``listed * (1.44 * log2(keys / listed) + 5)`` bits, so what is sent to the
tasks is bounded by the length of the list, not by the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statline.llm.columns import ascii_lower
from statline.session import write_table

HALF = 0.5


def url_host(url: Column) -> Column:
    """Host in lower case: after the first ``://`` up to ``/``, ``?``, ``#`` or the end."""
    return ascii_lower(F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


class BloomFilter:
    """A Bloom filter of the column ``key``, held as one binary literal."""

    def __init__(self, keys: DataFrame, count: int, miss: float, level: int):
        self.bits = max(64, math.ceil(count * math.log2(1 / miss) / math.log(2)))
        self.hashes = max(1, round(math.log2(1 / miss)))
        self.level = level
        at = keys.select(F.explode(self._positions(F.col("key"))).alias("at"))
        words = at.select(F.floor(F.col("at") / 64).alias("word"), F.expr("shiftleft(1L, int(at % 64))").alias("bits"))
        empty = keys.sparkSession.range(math.ceil(self.bits / 64)).select(
            F.col("id").alias("word"), F.lit(0).cast("bigint").alias("bits")
        )
        dense = words.union(empty).groupBy("word").agg(F.lpad(F.hex(F.bit_or("bits")), 16, "0").alias("hex"))
        in_order = F.array_sort(F.collect_list(F.struct("word", "hex"))).getField("hex")
        self.words = dense.agg(F.unhex(F.array_join(in_order, ""))).first()[0]

    def _positions(self, key: Column) -> Column:
        first, step = (F.pmod(F.xxhash64(F.lit(self.level), F.lit(i), key), F.lit(self.bits)) for i in (0, 1))
        return F.transform(
            F.sequence(F.lit(0), F.lit(self.hashes - 1)), lambda i: (first + i * (step + 1)) % F.lit(self.bits)
        )

    def claims(self, key: Column) -> Column:
        """Whether the filter holds ``key``, or wrongly seems to."""
        words = F.lit(self.words)

        def is_set(p: Column) -> Column:
            byte = F.floor(p / 64) * 8 + 7 - F.floor((p % 64) / 8)
            value = F.conv(F.hex(F.substring(words, byte.cast("int") + 1, F.lit(1))), 16, 10).cast("int")
            return F.getbit(value, (p % 8).cast("int")) == 1

        return F.forall(self._positions(key), is_set)


class Cascade:
    """Exact membership in ``listed`` for every key of ``universe``; both have one column ``key``."""

    def __init__(self, listed: DataFrame, universe: DataFrame, seed: int = 0):
        marked = listed.select("key", F.lit(1).alias("in_list")).union(universe.select("key", F.lit(0)))
        keys = write_table(
            marked.where(F.col("key").isNotNull()).groupBy("key").agg(F.max("in_list").alias("in_list")), "filter_keys"
        )
        inside, outside = (keys.where(F.col("in_list") == flag).select("key") for flag in (1, 0))
        n_inside, n_outside = inside.count(), outside.count()
        self.levels: list[BloomFilter] = []
        miss = min(HALF, n_inside * math.sqrt(HALF) / max(n_outside, 1))
        while n_inside:
            level = BloomFilter(inside, n_inside, miss, seed + len(self.levels))
            self.levels.append(level)
            claimed = write_table(outside.where(level.claims(F.col("key"))), "filter_claims")
            inside, outside = claimed, inside
            n_inside, miss = claimed.count(), HALF

    def holds(self, key: Column) -> Column:
        """Whether ``key`` is listed. The first filter that does not claim it settles it."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for i in reversed(range(len(self.levels))):
            answer = F.when(self.levels[i].claims(key), answer).otherwise(F.lit(i % 2 == 1))
        return F.coalesce(answer, F.lit(False))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Verdict on every url of ``pages`` (``page_id``, ``url``) by the longest rule that fits.

    ``rules`` has ``rule`` (host and path start, such as ``example.net/en/``) and ``verdict``
    (``allow`` or ``block``). Returns one row per input row: ``page_id``, ``host``, ``path``,
    ``rule`` (null if none fits) and ``verdict``. Among rules of one length, the one with the
    longer host wins. A url that is null or has no ``://`` has an empty host and path. A url that no rule
    fits is in no list and gets ``default``.
    """
    listed = rules.select(
        ascii_lower(F.regexp_extract("rule", r"^[^/]*", 0)).alias("host"),
        F.regexp_extract("rule", r"^[^/]*(.*)$", 1).alias("path"), "verdict",
    ).distinct()
    labels = F.size(F.split("host", r"\."))
    # One entry per combination of label count and path length, however long the list is.
    shapes = listed.select(labels.alias("labels"), F.length("path").alias("length")).distinct().collect()
    split = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    keys = [
        F.when(
            (labels >= s["labels"]) & (F.length("path") >= s["length"]),
            F.concat(F.substring_index("host", ".", -s["labels"]), F.substring("path", 1, s["length"])),
        )
        for s in sorted(shapes)
    ]
    if not keys:
        return split.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    universe = split.select(F.explode(F.array(*keys)).alias("key")).where("key IS NOT NULL").distinct()
    universe = write_table(universe, "url_keys")
    lists = {
        verdict: Cascade(
            listed.where(F.col("verdict") == verdict).select(F.concat("host", "path").alias("key")), universe, seed
        )
        for verdict, seed in (("allow", 0), ("block", 1000))
    }
    def fit(verdict: str) -> Callable[[Column], Column]:
        return lambda key: F.when(
            lists[verdict].holds(key),
            F.struct(
                F.length(key).alias("length"), F.length(F.substring_index(key, "/", 1)).alias("host_length"),
                key.alias("rule"), F.lit(verdict).alias("verdict"),
            ),
        )

    fits = F.concat(*[F.transform(F.array(*keys), fit(verdict)) for verdict in lists])
    return split.withColumn("__best", F.array_max(fits)).select(
        "page_id", "host", "path", F.col("__best.rule").alias("rule"),
        F.coalesce("__best.verdict", F.lit(default)).alias("verdict"),
    )
