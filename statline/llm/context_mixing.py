"""Logistic mixing of hashed-context bit predictors, learned online.

A symbol, a word or a byte, is a string of bits. Each bit is predicted from several contexts, from the
least to the most specific. A context has counts of both bits in a slot of a hashed table, one slot for each
bit string that may come before the next bit. The predictions are added as log-odds; the gate, how much
the two most specific contexts have seen, picks the set of weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

GATES = 16
#: Log-odds are stored in steps of 1 / STEPS.
STEPS = 256
#: Log-odds of a bit stay within this, so that no symbol is held impossible.
SURE = np.float32(14)
BATCH = 1 << 15
HALF = np.uint64(32)
ODD = np.random.default_rng(3).integers(1, 2**32, 16, dtype=np.uint64).astype(np.uint32) | np.uint32(1)


def prefix_codes(counts: np.ndarray) -> np.ndarray:
    """A bit string for each count, about as long as its share of all demands; none begins another.

    A string is given as a number: a leading 1, then the string. Very small counts are raised to a millionth of the
    whole, so that a million strings fit in 32 bits each.
    """
    raised = np.maximum(counts, max(counts.sum() / 1e6, 1))
    shares = raised / raised.sum()
    lengths = np.maximum(np.ceil(-np.log2(shares)), 1).astype(np.int64)
    order = np.argsort(lengths, kind="stable")
    room = np.int64(1) << (lengths.max() - lengths[order])
    codes = np.empty(len(counts), np.uint32)
    codes[order] = (np.cumsum(room) - room) // room + (np.int64(1) << lengths[order])
    return codes


def hashed(*parts: np.ndarray) -> np.ndarray:
    """One 32-bit context from several arrays of numbers."""
    total = np.full(len(parts[0]), len(parts), np.uint32)
    for place, part in enumerate(parts):
        total = (total ^ part.astype(np.uint32)) * ODD[place]
        total ^= total >> np.uint32(15)
    return total


def levels(codes: np.ndarray, contexts: list[np.ndarray], table_bits: int) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """The first bits of all symbols, then their second bits, and so on, with a table slot per context.

    The symbols must come longest first, so that those that still have a bit lead the others.
    """
    lengths = np.frexp(codes.astype(np.float64))[1] - 1
    for place in range(int(lengths.max(initial=0))):
        n = np.count_nonzero(lengths > place)
        left = (lengths[:n] - place).astype(np.uint32)
        before = (codes[:n] >> left) * ODD[12]
        slots = []
        for context in contexts:
            mixed = (context[:n] ^ before) * ODD[13]
            mixed ^= mixed >> np.uint32(15)
            slots.append(((mixed * ODD[14]) >> np.uint32(32 - table_bits)).astype(np.int64))
        yield (codes[:n] >> (left - np.uint32(1))) & np.uint32(1), slots


def log_odds(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.log((ones + np.float32(0.4)) / (zeros + np.float32(0.4)))


def evidence(seen: np.ndarray) -> np.ndarray:
    """How much a context has seen, from 0 to 3."""
    return (seen > 0).astype(np.int8) + (seen > 2) + (seen > 15)


def mix(odds: list[np.ndarray], gate: np.ndarray, weights: np.ndarray) -> np.ndarray:
    total = np.zeros(len(gate), np.float32)
    for x, w in zip(odds, weights.astype(np.float32), strict=True):
        total += x * w.take(gate)
    return np.clip(total, -SURE, SURE)


class Learner:
    """Predicts each batch of symbols from those before it, then corrects its weights and counts."""

    def __init__(self, contexts: int, table_bits: int):
        self.table_bits = table_bits
        # Zeros are counted in the lower half of each number, ones in the upper half.
        self.counts = np.zeros((contexts, 1 << table_bits), np.uint64)
        self.weights = np.full((contexts, GATES), 1.2 / contexts)
        self.curvature = np.full((contexts, GATES), 50.0)
        self.mass = np.zeros(GATES)
        self.batch = 1 << 10

    def learn(self, codes: np.ndarray, contexts: list[np.ndarray]) -> None:
        """Batches grow from small ones, so that short texts teach the weights too."""
        start = 0
        while start < len(codes):
            run = slice(start, start + self.batch)
            self._step(codes[run], [c[run] for c in contexts])
            start += self.batch
            self.batch = min(2 * self.batch, BATCH)

    def _step(self, codes: np.ndarray, contexts: list[np.ndarray]) -> None:
        order = np.argsort(codes)[::-1]
        self.curvature *= 0.95
        for bit, slots in levels(codes[order], [c[order] for c in contexts], self.table_bits):
            odds, seen = [], []
            for counts, slot in zip(self.counts, slots, strict=True):
                pair = counts.take(slot)
                zeros, ones = pair.astype(np.uint32).astype(np.float32), (pair >> HALF).astype(np.float32)
                odds.append(log_odds(zeros, ones))
                seen.append(evidence(zeros + ones))
            gate = (seen[-2] * 4 + seen[-1]).astype(np.int64)
            chance = 1 / (1 + np.exp(-mix(odds, gate, self.weights)))
            miss, spread = bit - chance, chance * (1 - chance)
            self.mass += np.bincount(gate, minlength=GATES)
            for c, x in enumerate(odds):
                self.curvature[c] += np.bincount(gate, spread * x * x, GATES)
                self.weights[c] += np.bincount(gate, miss * x, GATES) / (len(odds) * (self.curvature[c] + 5))
            seen_once = np.where(bit == 1, np.uint64(1) << HALF, np.uint64(1))
            for counts, slot in zip(self.counts, slots, strict=True):
                np.add.at(counts, slot, seen_once)


def pack(counts: np.ndarray) -> np.ndarray:
    """Log-odds and evidence of slots in 16 bits each, from pairs of counts, zeros first."""
    zeros, ones = counts.reshape(-1, 2).T.astype(np.float32)
    odds = np.rint(np.clip(log_odds(zeros, ones), -SURE, SURE) * STEPS)
    return (odds.astype(np.int16) * 4 + evidence(zeros + ones)).astype(np.int16)


class Predictor:
    """Scores symbols with learned tables (one of packed slots per context) and weights."""

    def __init__(self, tables: np.ndarray, weights: np.ndarray):
        self.tables, self.weights = tables, weights
        self.table_bits = tables.shape[1].bit_length() - 1

    def log10_probability(self, codes: np.ndarray, contexts: list[np.ndarray]) -> np.ndarray:
        """Log10 probability of each symbol, given its contexts."""
        runs = range(0, len(codes), BATCH)
        return np.concatenate([np.zeros(0), *(self._score(codes[r : r + BATCH], [c[r : r + BATCH] for c in contexts]) for r in runs)])

    def _score(self, codes: np.ndarray, contexts: list[np.ndarray]) -> np.ndarray:
        order = np.argsort(codes)[::-1]
        costs = np.zeros(len(codes))
        for bit, slots in levels(codes[order], [c[order] for c in contexts], self.table_bits):
            packed = [table.take(slot) for table, slot in zip(self.tables, slots, strict=True)]
            gate = ((packed[-2] & 3) * 4 + (packed[-1] & 3)).astype(np.int64)
            margin = mix([(p >> 2) * np.float32(1 / STEPS) for p in packed], gate, self.weights)
            costs[: len(bit)] += np.log(1 + np.exp(np.where(bit == 1, -margin, margin)))
        found = np.empty(len(codes))
        found[order] = costs / -np.log(10)
        return found


def spelling(words: list[bytes]) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """The bytes of all words, a space ending each, as symbols with their contexts; and each word's first."""
    text = np.frombuffer(b"".join(w + b" " for w in words), np.uint8).astype(np.uint32)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    starts = np.cumsum(lengths) - lengths
    place = np.arange(len(text)) - np.repeat(starts, lengths)
    earlier = []
    for back in range(1, 6):
        moved = np.zeros(len(text), np.uint32)
        moved[back:] = text[:-back]
        earlier.append(np.where(place >= back, moved, 0))
    return text + np.uint32(256), [hashed(*earlier[:n]) for n in (2, 3, 5)], starts


def running(words: np.ndarray, firsts: np.ndarray) -> list[np.ndarray]:
    """Contexts of each word of texts in a row: none, the word before, and the two words before.

    ``words`` has a number for each word, ``firsts`` the place of each text's first word.
    """
    own = (words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32)
    before, earlier = np.zeros(len(own), np.uint32), np.zeros(len(own), np.uint32)
    before[1:], earlier[2:] = own[:-1], own[:-2]
    before[firsts] = earlier[firsts] = 0
    earlier[np.minimum(firsts + 1, len(own) - 1)] = 0
    return [np.zeros(len(own), np.uint32), hashed(before), hashed(before, earlier)]
