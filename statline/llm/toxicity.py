"""Toxicity scores by a factorization machine over hashed terms.

The terms of a text are its words and their first letters, so that new forms of a known stem count
too. Terms are hashed into buckets, and the buckets whose presence tells most about the label
become features. The factorization machine gives each feature a weight and a short vector; the
products of the vectors add what pairs of terms mean together, which weights alone would miss.

Only the labelled sample, bounded by ``max_labelled``, is used for fitting. All texts are scored whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statline.llm.columns import small_batches, text_slices
from statline.session import write_table

BUCKET_BITS = 20
STEMS = (4, 5)
SLICE_BYTES = 2_000_000
WORD = re.compile(rb"[a-z\x80-\xff]+")


def buckets(word: bytes) -> list[int]:
    """Hash buckets of a word and of its first letters."""
    letters = word.decode("utf-8", "replace")
    stems = [f"{n}:{letters[:n]}" for n in STEMS if len(letters) >= n]
    return [xxhash.xxh3_64_intdigest(t) >> (64 - BUCKET_BITS) for t in (f"w:{letters}", *stems)]


class TermFeatures(dict):
    """The features that each word stands for, most words standing for none."""

    def __init__(self, features: dict[int, int]):
        super().__init__()
        self.features = features

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        found = tuple(self.features[b] for b in buckets(word) if b in self.features)
        if len(self) < 200_000:
            self[word] = found
        return found

    def of(self, text: bytes) -> list[int]:
        """Sorted features of a text."""
        return sorted({f for found in map(self.__getitem__, set(WORD.findall(text.lower()))) for f in found})


class ToxicityModel:
    """A fitted model: the toxic share of the labels, each bucket's feature, and the machine's numbers."""

    def __init__(self, share: float, features: dict[int, int], bias: float, weights: np.ndarray, factors: np.ndarray):
        self.share, self.features, self.bias, self.weights, self.factors = share, features, bias, weights, factors

    def score(self, present: list[int]) -> float:
        """Probability that a text with these features is toxic; without any, the toxic share of the labels."""
        if not present:
            return self.share
        factors = self.factors[present]
        pairs = (factors.sum(0) ** 2 - (factors**2).sum(0)).sum() / 2
        margin = self.bias + self.weights[present].sum() + pairs
        return float(1 / (1 + np.exp(-np.clip(margin, -500, 500))))


def untrained(share: float) -> ToxicityModel:
    """A model without features, for which every text scores ``share``."""
    return ToxicityModel(share, {}, 0.0, np.zeros(0), np.zeros((0, 1)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    usable: Column | None = None,
    max_labelled: int = 20_000,
    n_features: int = 4096,
    seed: int = 42,
) -> ToxicityModel:
    """Fit on the documents that ``labels`` (``doc_id``, ``toxic``) covers.

    ``usable`` is a condition on ``doc_id`` that limits which labels are seen. If it leaves more than
    ``max_labelled``, that many are drawn by a seeded hash. Rows without a label are skipped, null texts
    have no terms. Without both labels present, every score is the share of toxic labels.
    """
    small_batches(docs.sparkSession)
    given = labels.select("doc_id", F.col("toxic").cast("double").alias("label")).where("label IS NOT NULL")
    if usable is not None:
        given = given.where(usable)
    given = given.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(max_labelled)

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, "text", SLICE_BYTES):
            found = [sorted({str(b) for w in set(WORD.findall(t.lower())) for b in buckets(w)}) for t in texts]
            yield pa.RecordBatch.from_arrays([rows.column("label"), pa.array(found, pa.list_(pa.string()))], ["label", "terms"])

    sample = write_table(
        docs.select("doc_id", "text").join(F.broadcast(given), "doc_id").select("label", "text").mapInArrow(
            terms, "label double, terms array<string>"
        ),
        "toxicity_sample",
    )
    n, toxic = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if not 0 < toxic < n:
        return untrained(toxic / n if n else 0.0)
    counted = sample.select("label", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("toxic")
    )
    # How far the toxic share among texts with the term lies from the overall share, in deviations.
    share = toxic / n
    surprise = F.abs(F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    chosen = counted.where("n > 1").orderBy(surprise.desc(), "term").limit(n_features).select("term").collect()
    chosen = [r["term"] for r in chosen]
    if not chosen:
        return untrained(share)
    vectors = CountVectorizerModel.from_vocabulary(chosen, "terms", "features").setBinary(True).transform(sample)
    tasks = docs.sparkSession.sparkContext.defaultParallelism
    fitted = FMClassifier(factorSize=4, maxIter=60, stepSize=0.05, regParam=1e-4, seed=seed).fit(
        vectors.select("label", "features").coalesce(tasks)
    )
    features = {int(term): i for i, term in enumerate(chosen)}
    return ToxicityModel(share, features, float(fitted.intercept), fitted.linear.toArray(), fitted.factors.toArray())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity``, the probability that ``text`` is toxic; a null text counts as empty."""
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known, features = shared.value, TermFeatures(shared.value.features)
        for texts in batches:
            yield texts.map(lambda t: known.score(features.of((t or "").encode())))

    return docs.withColumn("toxicity", score(F.coalesce("text", F.lit(""))))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``docs`` without the texts that score ``threshold`` or more."""
    return score_toxicity(docs, fit_toxicity(docs, labels)).where(F.col("toxicity") < threshold).drop("toxicity")
