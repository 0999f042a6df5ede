"""Ranked lexical search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from statline.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms_of(text):
    return TERM.findall((text or "").translate(LOWER))


def brute_force(docs, items, best):
    """(item, rank, doc, score) by the definition, for unique items."""
    counted = [(doc, Counter(terms_of(text))) for doc, text in docs]
    sizes = [sum(c.values()) for _, c in counted]
    n_docs, length = sum(s > 0 for s in sizes), sum(sizes)
    holding = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        scored = []
        for (doc, counts), size in zip(counted, sizes):
            if not size:
                continue
            m = 25 + 75 * size * n_docs // length
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                for t in terms_of(text) if counts[t]
            )
            if score > 0:
                scored.append((-score, doc is None, doc))
        out += [(item, rank + 1, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scored)[:best])]
    return out


@pytest.fixture
def corpus():
    """Made-up texts: common and rare terms, copies, odd characters, one long text, nulls."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)] + ["été", "naïve", "x_y", "日本"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    texts = [" ".join(rng.choices(vocabulary, weights, k=rng.choice([1, 5, 40, 200]))) for _ in range(600)]
    texts += texts[:30] * 3 + [None, "", "...", "W1 w1, W2!", " ".join(rng.choices(vocabulary, weights, k=20_000))]
    docs = [(i * 7 % 10_007, t) for i, t in enumerate(texts)]
    items = [(f"i{i}", " ".join(rng.choices(vocabulary, k=12))) for i in range(40)]
    items += [("copy", texts[3]), ("rare", "日本 été"), ("none", "unheard of"), ("empty", ""), ("null", None), ("twice", "w9 w9 w250")]
    return docs, items


@pytest.mark.parametrize("bucket", [7, 2_000])
def test_best_documents_equal_brute_force(spark, monkeypatch, corpus, bucket):
    monkeypatch.setattr(lexical_search, "BUCKET_ROWS", bucket)
    docs, items = corpus
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id bigint, text string, score string").repartition(3)
    found = lexical_search.rank_documents(frame, spark.createDataFrame(items, "item_id string, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(docs, items, 10))


def test_items_in_blocks_give_the_same(spark, monkeypatch, corpus):
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", 500)
    monkeypatch.setattr(lexical_search, "CHUNK_ROWS", 50)
    docs, items = corpus
    found = lexical_search.rank_documents(
        spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id string, text string"), best=3
    )
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(docs, items, 3))


def test_buckets_skip_documents_that_cannot_reach_the_score():
    terms = np.array([0, 1, 0, 1, 2])
    bucket = lexical_search.Bucket(
        np.array([0, 2, 3, 5]), terms, np.array([9, 9, 5, 1, 9]), np.sqrt([162.0, 25.0, 82.0]), 3
    )
    weights, of = np.array([10, 1]), np.array([0, 1])
    assert bucket.candidates(weights, of, 0).tolist() == [0, 1, 2]
    assert bucket.candidates(weights, of, 99).tolist() == [0]
    assert bucket.candidates(weights, of, 1_000).tolist() == []


def test_nulls_repeats_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (2, "a b"), (2, "a b"), (1, "c")], "doc_id bigint, text string")
    items = spark.createDataFrame([(None, "a"), ("q", "b"), ("q", "b"), ("q", "a")], "item_id string, text string")
    found = lexical_search.rank_documents(docs, items)
    by_item = {}
    for item, rank, doc, _ in sorted(found.collect(), key=lambda r: (r[0] or "", r[1])):
        by_item.setdefault(item, []).append((rank, doc))
    assert by_item == {None: [(1, 2), (2, 2), (3, None)], "q": [(1, 2), (2, 2), (3, None)]}
    both = found.groupBy("item_id").agg(F.max("score").alias("s")).collect()
    assert {r["item_id"]: r["s"] for r in both}["q"] == 2 * {r["item_id"]: r["s"] for r in both}[None]
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0
