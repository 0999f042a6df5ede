"""Collocations against plain counting, and the filters that carry the counts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from statline.llm import collocations, quotient_filter

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(docs, min_count, longest, best):
    """Rows by the definition."""
    counts: dict[str, Counter] = defaultdict(Counter)
    for text, lang in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        n = sum(v for phrase, v in f.items() if len(phrase) == 1)
        candidates = {p: v for p, v in f.items() if len(p) > 1 and v >= min_count}
        inside = {
            p[i:j] for p, v in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and v >= f[p[i:j]]
        }
        scored = []
        for p, a in candidates.items():
            if p not in inside:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


@pytest.fixture
def texts():
    """Made-up texts: common words, set phrases, repeated words, odd characters, copies, nulls, one long text."""
    rng = random.Random(3)
    vocabulary = ["the", "of", "The", "a b", "été", "x\x01", "x", "'tis", *(f"w{i}" for i in range(60))]
    phrases = ["New York City", "once upon a time there", "la la la la la la", "x\x01 y x y"]
    docs = []
    for i in range(500):
        parts = [rng.choice(phrases) if rng.random() < 0.1 else rng.choice(vocabulary) for _ in range(rng.choice([1, 20, 80]))]
        text = "".join(p + rng.choice([" ", " ", " ", "\t", ", ", ".\n", "  ", "\r\n"]) for p in parts)
        docs.append((text, rng.choice(["en", "en", "fr", None, "und"])))
    return docs + docs[:40] * 2 + [(None, "en"), ("", "fr"), ("...", "xx"), (" ".join(docs[i][0] for i in range(300)), "en")]


@pytest.mark.parametrize(("min_count", "best", "slice_keys"), [(20, 10_000, 4_000_000), (5, 50, 300)])
def test_equal_plain_counting(spark, monkeypatch, texts, min_count, best, slice_keys):
    monkeypatch.setattr(collocations, "SLICE_KEYS", slice_keys)
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 20_000)
    frame = spark.createDataFrame([(*d, 1) for d in texts], "text string, lang string, number int").repartition(3)
    found = collocations.mine_collocations(frame, min_count, best=best)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    expected = brute_force(texts, min_count, 5, best)
    assert len(expected) > 20
    assert sorted(map(tuple, found.collect())) == expected


def test_nothing_frequent(spark, texts):
    frame = spark.createDataFrame(texts, "text string, lang string")
    assert collocations.mine_collocations(frame.limit(0)).count() == 0
    assert collocations.mine_collocations(frame, min_count=10**6).count() == 0


@given(st.lists(st.integers(0, 2**64 - 1), max_size=60), st.integers(0, 9))
def test_filters_lose_nothing(keys, top):
    places, counts = np.unique(quotient_filter.permute(np.array(keys, np.uint64)), return_counts=True)
    found = []
    for part in range(1 << top):
        inside = places >> np.uint64(64 - top) == part if top else np.ones(len(places), bool)
        if inside.any():
            held = quotient_filter.pack(places[inside], counts[inside], 64 - top)
            found.append(quotient_filter.unpack(held, part, 64 - top))
    if found:
        back, sums = quotient_filter.merge(found + found)
        assert Counter(dict(zip(quotient_filter.restore(back).tolist(), sums.tolist()))) == Counter(keys + keys)


def test_filters_of_many_keys_are_smaller_than_the_keys():
    keys = np.random.default_rng(1).integers(0, 2**63, 100_000).astype(np.uint64)
    places, counts = np.unique(quotient_filter.permute(keys), return_counts=True)
    held = quotient_filter.pack(places, counts, 64)
    assert sum(len(part) for part in held[1:5]) < 0.85 * places.nbytes
    assert np.array_equal(quotient_filter.unpack(held, 0, 64)[0], places)
