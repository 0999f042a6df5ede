"""The language model against a plain Python version, and what it learns from texts made up for the test."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from statline.llm import context_mixing as mixing
from statline.llm import language_model


def test_no_code_begins_another():
    counts = np.array([1, 900, 3, 3, 0, 77, 10**12, 5, 1])
    codes = [f"{c:b}"[1:] for c in mixing.prefix_codes(counts)]
    assert all(not b.startswith(a) for i, a in enumerate(codes) for j, b in enumerate(codes) if i != j)
    assert len(codes[6]) == 1
    assert mixing.prefix_codes(np.array([0])).tolist() == [2]


def number_hash(*parts):
    total = len(parts)
    for place, part in enumerate(parts):
        total = (total ^ int(part)) * int(mixing.ODD[place]) % 2**32
        total ^= total >> 15
    return total


def plain_score(words, codes, tables, weights):
    """Log10 probability of a text, one bit at a time."""
    own = [((w % 2**64) * 0x9E3779B97F4A7C15 % 2**64) >> 32 for w in words]
    total, bits = 0.0, tables.shape[1].bit_length() - 1
    for i, code in enumerate(codes):
        before, earlier = (own[i - b] if i >= b else 0 for b in (1, 2))
        contexts = [0, number_hash(before), number_hash(before, earlier)]
        string = f"{code:b}"
        for place in range(1, len(string)):
            node = int(string[:place], 2) * int(mixing.ODD[12]) % 2**32
            packed = []
            for context, table in zip(contexts, tables, strict=True):
                mixed = (context ^ node) * int(mixing.ODD[13]) % 2**32
                mixed = (mixed ^ (mixed >> 15)) * int(mixing.ODD[14]) % 2**32
                packed.append(int(table[mixed >> (32 - bits)]))
            gate = packed[1] % 4 * 4 + packed[2] % 4
            odds = sum(w[gate] * (p // 4) / mixing.STEPS for p, w in zip(packed, weights, strict=True))
            odds = max(-14.0, min(14.0, odds))
            total -= math.log10(1 + math.exp(-odds if string[place] == "1" else odds))
    return total


def test_scores_equal_a_plain_version():
    rng = np.random.default_rng(5)
    codes = mixing.prefix_codes(rng.integers(1, 500, 40))
    words, firsts = rng.zipf(1.5, 3_000) % 40, np.array([0, 1, 3, 1_000, 2_990])
    words[::50] = -7  # a word without a number of its own
    learner = mixing.Learner(3, 16)
    learner.learn(codes[words], mixing.running(words, firsts))
    predictor = mixing.Predictor(np.array([mixing.pack(c.view("<u4")) for c in learner.counts]), learner.weights)
    found = np.add.reduceat(predictor.log10_probability(codes[words], mixing.running(words, firsts)), firsts)
    for start, end, score in zip(firsts, [*firsts[1:], 3_000], found, strict=True):
        own = words[start:end].tolist()
        assert score == pytest.approx(plain_score(own, codes[own].tolist(), predictor.tables, predictor.weights), rel=1e-4)


def test_chances_of_all_words_add_up_to_one_at_most():
    codes = mixing.prefix_codes(np.array([50, 20, 9, 9, 1]))
    words = np.array([0, 1, 0, 2, 0, 3, 4, 0, 1] * 200)
    learner = mixing.Learner(3, 16)
    learner.learn(codes[words], mixing.running(words, np.array([0])))
    predictor = mixing.Predictor(np.array([mixing.pack(c.view("<u4")) for c in learner.counts]), learner.weights)
    after_a_one = [mixing.running(np.array([0, 1, w]), np.array([0])) for w in range(5)]
    chances = [10 ** predictor.log10_probability(codes[[0, 1, w]], c)[2] for w, c in enumerate(after_a_one)]
    assert 0.9 < sum(chances) <= 1.0001 and max(chances) == chances[0]


def test_order_of_words_counts(spark):
    """Held-out texts that follow the training texts' order score better than the same words shuffled."""
    chance = random.Random(3)
    follow = {w: [(w * 7 + s) % 60 for s in (1, 2, 3)] for w in range(60)}

    def text():
        words = [chance.randrange(60)]
        while len(words) < 80:
            words.append(chance.choice(follow[words[-1]]))
        return [f"word{w}" for w in words]

    rows = [(i, " ".join(text())) for i in range(1_000)]
    held_out = [text() for _ in range(30)]
    rows += [(1_000 + i, " ".join(t)) for i, t in enumerate(held_out)]
    rows += [(2_000 + i, " ".join(chance.sample(t, len(t)))) for i, t in enumerate(held_out)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3, "doc_id")
    found = {r["doc_id"]: r for r in language_model.score_texts(docs, F.col("doc_id") >= 1_000).collect()}
    for i in range(30):
        ordered, shuffled = found[1_000 + i], found[2_000 + i]
        assert ordered["base_score"] == pytest.approx(shuffled["base_score"])
        assert shuffled["score"] < ordered["score"]
        assert ordered["score"] > 0.6 * ordered["base_score"]
