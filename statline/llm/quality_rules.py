"""Quality rules whose cut-offs keep the share of good documents they reject under a proven limit.

Each rule rejects a document when one of its measures reaches a cut-off. The cut-offs are chosen per stratum
(a language, say) from documents labelled good or poor, which serve as a holdout: measures and candidate
cut-offs are fixed beforehand, so nothing is learned from the labels but which cut-off to take. A cut-off
may be taken only if so few good documents of the holdout reach it that, by the exact binomial tail, a true
false-rejection rate above the limit would be too unlikely. The limit and the chance of error are divided over
all rules, the latter over all strata as well, so the promise holds for all of them at once. Along one rule's
cut-offs no further correction is needed: they are tested from the mildest on and the first failure ends them.

Everything is column expressions and aggregates. Texts are read once; their measures are written, and only
these move. A stratum without enough labelled documents to prove anything has no cut-off.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statline.llm.columns import SPACE
from statline.session import write_table

#: Measures in percent, each as (part, whole); more is worse.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "repeats": ("n_repeat_words", "n_words"),
    "copied_lines": ("n_dup_lines", "n_lines"),
}


def measure_texts(docs: DataFrame, *keep: str) -> DataFrame:
    """Counts of each text, beside the columns ``keep`` of ``docs``.

    ``n_words``; ``word_chars``, their characters; ``n_symbols`` of ``#*$%&|<>``; ``n_capitals`` (A-Z);
    ``n_lines`` with a word and ``n_dup_lines``, those equal to an earlier one; ``n_repeat_words``, the words
    inside any run of three words that the text holds twice or more. Null and empty texts have 0 of all.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("bigint")
    words = F.array_remove(F.split(text, f"[{SPACE}]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    cut = docs.select(
        *keep, words.alias("__words"), lines.alias("__lines"), count("[#*$%&|<>]").alias("n_symbols"),
        count("[A-Z]").alias("n_capitals"),
    )
    # Every list below is used more than once by the next step, so Spark computes it once a text, not once an element.
    runs = F.size("__words") - 2
    column = lambda start: F.slice("__words", F.lit(start), runs)
    triples = F.when(
        runs > 1,
        F.sort_array(F.arrays_zip(column(1).alias("a"), column(2).alias("b"), column(3).alias("c"), F.sequence(F.lit(0), runs - 1).alias("at"))),
    )
    counted = cut.select(
        *keep, "n_symbols", "n_capitals", triples.alias("__triples"),
        F.size("__words").cast("bigint").alias("n_words"),
        F.length(F.array_join("__words", "")).cast("bigint").alias("word_chars"),
        F.size("__lines").cast("bigint").alias("n_lines"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("bigint").alias("n_dup_lines"),
    )
    pairs = F.arrays_zip(F.col("__triples").alias("x"), F.slice("__triples", F.lit(2), F.size("__triples")).alias("y"))
    equal = F.filter(pairs, lambda p: (p["x"]["a"] == p["y"]["a"]) & (p["x"]["b"] == p["y"]["b"]) & (p["x"]["c"] == p["y"]["c"]))
    places = F.flatten(F.transform(equal, lambda p: F.array(p["x"]["at"], p["y"]["at"])))
    found = counted.withColumn("__twice", F.sort_array(F.array_distinct(places))).drop("__triples")
    # A run covers three words, or as many as lie before the next one.
    covered = F.transform("__twice", lambda at, i: F.least(F.coalesce(F.get("__twice", i + 1) - at, F.lit(3)), F.lit(3)))
    repeated = F.aggregate(covered, F.lit(0).cast("bigint"), lambda total, n: total + n)
    return found.withColumn("n_repeat_words", F.coalesce(repeated, F.lit(0))).drop("__twice")


def _level(part: str, whole: str) -> Column:
    """Whole percent from 0 to 100."""
    return F.coalesce(F.least(F.floor(F.try_divide(100 * F.col(part), F.col(whole))), F.lit(100)), F.lit(0)).cast("int")


def most_rejected(n: Column, limit: float, error: Column) -> Column:
    """How many of ``n`` good documents a rule may reject: the largest k with P(Binomial(n, limit) <= k) <= error.

    If that many are rejected or fewer, a true rate above ``limit`` has been ruled out up to a chance of
    ``error``. It is -1 where even no rejection proves nothing. Sums run over logarithms, so no n is too large.
    """
    odds = math.log(limit) - math.log1p(-limit)
    start = F.struct(
        (n * math.log1p(-limit)).alias("term"), F.lit(float("-inf")).alias("total"), F.lit(-1).cast("bigint").alias("k")
    )

    def add(state: Column, i: Column) -> Column:
        total = F.greatest(state["total"], state["term"]) + F.log1p(F.exp(-F.abs(state["total"] - state["term"])))
        return F.struct(
            (state["term"] + F.log((n - i) / (i + 1)) + odds).alias("term"), total.alias("total"),
            F.when(total <= F.log(error), i).otherwise(state["k"]).alias("k"),
        )

    # Beyond its mean the distribution has passed any error below one half.
    upto = F.floor(n * limit).cast("bigint")
    return F.aggregate(F.sequence(F.lit(0).cast("bigint"), upto), start, add, lambda state: state["k"])


def fit_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str, risk: float = 0.05, error: float = 0.05) -> DataFrame:
    """Cut-offs per stratum: ``stratum`` and ``cutoffs``, a map from rule to the percent that rejects.

    ``labels`` needs ``doc_id`` and ``quality`` (1 good, 0 poor; null is no label). With probability
    ``1 - error`` all rules together reject at most a share ``risk`` of the good documents in every stratum.
    Among the cut-offs that this allows, a rule takes the one that best tells poor from good, the milder of
    equals, and none if none rejects more of the poor than of the good. A document labelled repeatedly counts
    once, as good if all its labels say so; rows without ``doc_id`` don't count.
    """
    judged = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    levels = F.array(*[F.struct(F.lit(rule).alias("rule"), _level(*parts).alias("level")) for rule, parts in RULES.items()])
    rows = measured.join(judged, "doc_id").select(F.col(stratum).alias("stratum"), "good", F.inline(levels))
    bins = rows.groupBy("stratum", "rule", "level").agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("poor")
    )
    # From here on there are at most 101 rows a rule and stratum.
    bins = write_table(bins, "quality_levels")
    totals = bins.groupBy("stratum", "rule").agg(F.sum("good").alias("n_good"), F.sum("poor").alias("n_poor"))
    tests = F.count(F.lit(1)).over(Window.partitionBy(F.lit(0)))  # a row for every rule and stratum
    allowed = totals.withColumn("share", F.lit(error) / tests).withColumn(
        "allowed", most_rejected(F.col("n_good"), risk / len(RULES), F.col("share"))
    )
    reached = bins.groupBy("stratum", "rule").agg(F.collect_list(F.struct("level", "good", "poor")).alias("bins"))
    other = allowed.select(F.col("stratum").alias("of"), F.col("rule").alias("by"), "n_good", "n_poor", "allowed")
    above = lambda level, part: F.aggregate(
        "bins", F.lit(0).cast("bigint"), lambda total, b: total + F.when(b["level"] >= level, b[part]).otherwise(0)
    )
    tested = reached.join(other, F.col("stratum").eqNullSafe(F.col("of")) & (F.col("rule") == F.col("by"))).select(
        "stratum", "rule", "n_good", "n_poor", "allowed",
        F.inline(F.transform("bins", lambda b: F.struct(
            b["level"].alias("level"), above(b["level"], "good").alias("good"), above(b["level"], "poor").alias("poor")
        ))),
    )
    gain = F.try_divide(F.col("poor"), F.col("n_poor")) - F.try_divide(F.col("good"), F.col("n_good"))
    best = tested.where((F.col("good") <= F.col("allowed")) & (gain > 0)).groupBy("stratum", "rule").agg(
        F.max_by("level", F.struct(gain, "level")).alias("cutoff")
    )
    return best.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    min_words: int = 50,
    max_repeated: int = 50,
    risk: float = 0.05,
    error: float = 0.05,
) -> DataFrame:
    """Measure every text and decide whether it is kept.

    ``docs`` needs ``doc_id``, ``text`` and the column ``stratum``, whose null is a stratum of its own. A text fails
    the base rules (``base_failed``) with fewer than ``min_words`` words, or more than ``max_repeated`` percent of
    them in repeated runs. ``kept`` are those that pass and reach no cut-off of ``fit_cutoffs``. Returns one row per
    input row, repeated rows included: ``doc_id``, the counts of ``measure_texts``, ``base_failed``, ``kept`` and
    ``failed_rules``, the rules whose cut-off the text reaches.
    """
    source = docs.select("doc_id", "text", F.col(stratum).alias("stratum"))
    measured = write_table(measure_texts(source, "doc_id", "stratum"), "text_measures")
    cutoffs = fit_cutoffs(measured, labels, "stratum", risk, error).withColumnRenamed("stratum", "of")
    failed = F.filter(
        F.array(*[F.when(_level(*parts) >= F.col("cutoffs")[rule], rule) for rule, parts in RULES.items()]),
        lambda rule: rule.isNotNull(),
    )
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    joined = measured.join(cutoffs, F.col("stratum").eqNullSafe(F.col("of")), "left").withColumns(
        {"base_failed": base, "failed_rules": failed}
    )
    return joined.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"),
        "n_capitals", "n_lines", "failed_rules",
    )
