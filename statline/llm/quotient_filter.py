"""Counting quotient filters without loss: sorted 64-bit keys with their counts in few bytes.

A key is first permuted, so that any set of keys spreads evenly; as the permutation can be undone, nothing is lost.
The top bits of a permuted key are its quotient, the others its remainder. Only the remainders are stored one by
one: a bitmap tells which quotients occur, another where the keys of each one end. A third marks the keys that
occur more than once, whose counts follow. Keys stand in order, so filters of several shards merge like sorted lists.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: An odd number, whose product with a key mixes its low bits into its top bits; and what undoes it.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


def permute(keys: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit keys over the whole range, each to a place of its own."""
    keys = keys * np.uint64(FACTOR)
    keys ^= keys >> np.uint64(32)
    return keys * np.uint64(FACTOR)


def restore(places: np.ndarray) -> np.ndarray:
    """Undo ``permute``."""
    places = places * np.uint64(INVERSE)
    places ^= places >> np.uint64(32)
    return places * np.uint64(INVERSE)


class Filter(NamedTuple):
    """Permuted keys that share their top bits, and how often each occurs."""

    size: int
    quotients: bytes
    ends: bytes
    remainders: bytes
    repeated: bytes
    counts: np.ndarray


def _widths(size: int, bits: int) -> tuple[int, int]:
    """Quotient bits and remainder bytes for ``size`` keys of ``bits`` bits: about one quotient a key."""
    remainder = -(-(bits - min(size.bit_length(), bits)) // 8)
    return max(bits - 8 * remainder, 0), remainder


def pack(places: np.ndarray, counts: np.ndarray, bits: int) -> Filter:
    """A filter of distinct permuted keys in order, of which the lowest ``bits`` bits are kept."""
    quotient_bits, remainder = _widths(len(places), bits)
    if quotient_bits:
        low = places & np.uint64((1 << bits) - 1)
        quotients = (low >> np.uint64(8 * remainder)).astype(np.int64)
    else:
        quotients = np.zeros(len(places), np.int64)
    occupied = np.zeros(1 << quotient_bits, np.uint8)
    occupied[quotients] = 1
    ends = np.append(quotients[1:] != quotients[:-1], True) if len(places) else np.zeros(0, bool)
    repeated = counts > 1
    return Filter(
        len(places), np.packbits(occupied).tobytes(), np.packbits(ends).tobytes(),
        places.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :remainder].tobytes(),
        np.packbits(repeated).tobytes(), counts[repeated],
    )


def unpack(held: Filter, top: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The permuted keys of a filter, in order, and their counts; ``top`` are the bits above the lowest ``bits``."""
    quotient_bits, remainder = _widths(held.size, bits)
    data = np.zeros((held.size, 8), np.uint8)
    data[:, :remainder] = np.frombuffer(held.remainders, np.uint8).reshape(held.size, remainder)
    places = data.view("<u8").reshape(-1).astype(np.uint64)
    if 8 * remainder > bits:
        places &= np.uint64((1 << bits) - 1)
    if quotient_bits:
        occupied = np.flatnonzero(np.unpackbits(np.frombuffer(held.quotients, np.uint8)))
        ends = np.unpackbits(np.frombuffer(held.ends, np.uint8), count=held.size).astype(np.int64)
        places |= occupied[np.cumsum(ends) - ends].astype(np.uint64) << np.uint64(8 * remainder)
    if bits < 64:
        places |= np.uint64(top << bits)
    counts = np.ones(held.size, np.int64)
    counts[np.unpackbits(np.frombuffer(held.repeated, np.uint8), count=held.size).astype(bool)] = held.counts
    return places, counts


def merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of several sorted lists in order, with the sums of their counts."""
    places, counts = (np.concatenate(column) for column in zip(*parts, strict=True))
    order = np.argsort(places, kind="stable")  # merges the sorted runs
    places, counts = places[order], counts[order]
    first = np.flatnonzero(np.append(True, places[1:] != places[:-1])) if len(places) else np.zeros(0, np.int64)
    return places[first], np.add.reduceat(counts, first) if len(first) else counts
