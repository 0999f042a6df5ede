"""Benchmark decontamination: an FM-index per shard of the corpus finds benchmark passages.

A task indexes its documents shard by shard and searches each index for all benchmark phrases at
once. The index's alphabet is the benchmark's words: any other word ends a run, and runs shorter than
the shortest phrase cannot hold one, so only text that could match is sorted. Documents never leave
their partition. The benchmark goes to the tasks in blocks of bounded size, one after the other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statline.llm.columns import small_batches, text_slices
from statline.session import write_table

#: Text indexed at once, in bytes.
SHARD_BYTES = 16_000_000
#: Benchmark text sent to the tasks at once, in bytes.
BENCHMARK_BYTES = 16_000_000
#: Every byte outside words as a space; A-Z in lower case. Bytes of non-ASCII characters are word parts.
TO_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
ANY_WORD = re.compile(rb"[^ ]+")
SPANS = "array<struct<start:bigint,stop:bigint>>"


def words(text: bytes) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, A-Z in lower case."""
    return text.translate(TO_WORDS).split()


class Phrases:
    """The phrases of some benchmark items as rows of word numbers."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            row = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words(text)]
            for at in range(max(1, len(row) - window + 1) if row else 0):
                owners.setdefault(tuple(row[at : at + window]), set()).update([] if item is None else [item])
        self.owners = list(owners.values())
        self.lengths = np.array([len(p) for p in owners], np.int64)
        self.rows = np.zeros((len(owners), window), np.int64)
        for i, phrase in enumerate(owners):
            self.rows[i, : len(phrase)] = phrase

    def search(self, texts: list[bytes]) -> tuple[np.ndarray, list[list[tuple[int, int]]], list[set[str]]]:
        """Of each text: its number of words, the span of words of each occurrence, and the items found."""
        from statline.llm.fm_index import FMIndex

        get, number = self.numbers.get, []
        for text in texts:
            found = words(text)
            number.append(np.fromiter(map(get, found, repeat(0)), np.int64, len(found)))
            number.append(np.zeros(1, np.int64))
        counts = np.array([len(n) for n in number[::2]], np.int64)
        starts = np.cumsum(counts + 1) - counts - 1
        flat = np.concatenate(number) if number else np.zeros(0, np.int64)
        ends = np.flatnonzero(flat == 0)
        lengths = np.diff(ends, prepend=-1) - 1
        long = lengths >= self.lengths.min(initial=len(flat) + 1)
        # The places of the runs that could hold a phrase, each with the 0 after it.
        at = np.repeat(ends[long] + 1 - np.cumsum(lengths[long] + 1), lengths[long] + 1) + np.arange((lengths[long] + 1).sum())
        spans: list[list[tuple[int, int]]] = [[] for _ in texts]
        items: list[set[str]] = [set() for _ in texts]
        if len(at):
            phrase, position = FMIndex(flat[at]).find(self.rows, self.lengths)
            position = at[position]
            doc = np.searchsorted(starts, position, "right") - 1
            start = position - starts[doc]
            for d, a, b in zip(doc.tolist(), start.tolist(), (start + self.lengths[phrase]).tolist(), strict=True):
                spans[d].append((a, b))
            pairs = np.unique(doc * len(self.owners) + phrase)
            for d, p in zip((pairs // len(self.owners)).tolist(), (pairs % len(self.owners)).tolist(), strict=True):
                items[d] |= self.owners[p]
        return counts, spans, items


@lru_cache(maxsize=1)
def _phrases(items: tuple[tuple[str | None, bytes], ...], window: int) -> Phrases:
    return Phrases(list(items), window)


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans, those that touch or overlap joined."""
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Find passages of ``benchmark`` (``item_id``, ``text``) in ``docs`` (``doc_id``, ``text``).

    A passage is ``window`` consecutive words of an item, or all its words if it has fewer. Returns the
    columns of ``docs`` with ``n_words``, ``spans`` (merged ranges of words inside any occurrence) and
    ``items`` (ids of the items found, as strings); columns of ``docs`` with these names are replaced.
    Null and empty texts have no words and match nothing, on either side. Repeated items count once;
    an item without an id still marks its spans.
    """
    small_batches(docs.sparkSession)
    given = [f for f in docs.schema.fields if f.name not in ("n_words", "spans", "items")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in given)
    schema += f", n_words bigint, spans {SPANS}, items array<string>"
    source = benchmark.select(F.col("item_id").cast("string").alias("item"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    size = source.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // BENCHMARK_BYTES + 1
    found = docs.select(*[f"`{f.name}`" for f in given]).withColumns(
        {"n_words": F.lit(None).cast("bigint"), "spans": F.array().cast(SPANS), "items": F.array().cast("array<string>")}
    )
    part = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    for block in range(blocks):
        rows = source.where(part == block).distinct().collect()
        items = tuple(sorted(((r["item"], bytes(r["text"])) for r in rows), key=lambda r: (r[0] or "", r[1])))
        found = found.mapInArrow(_searcher(docs.sparkSession.sparkContext.broadcast(items), window), schema)
    return found


def _searcher(items: Broadcast, window: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = _phrases(items.value, window)
        for rows, texts in text_slices(batches, "text", SHARD_BYTES):
            counts, spans, names = phrases.search(texts)
            earlier = rows.column("spans").to_pylist(), rows.column("items").to_pylist()
            spans = [merge_spans([*new, *((s["start"], s["stop"]) for s in old)]) for new, old in zip(spans, earlier[0], strict=True)]
            names = [sorted({*new, *old}) for new, old in zip(names, earlier[1], strict=True)]
            columns = {name: rows.column(name) for name in rows.schema.names}
            columns["n_words"] = pa.array(counts, pa.int64())
            columns["spans"] = pa.array([[{"start": a, "stop": b} for a, b in s] for s in spans], rows.schema.field("spans").type)
            columns["items"] = pa.array(names, rows.schema.field("items").type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return search


def cut_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` without the given ranges of words; what stood around them goes to lines of its own."""
    places = [m.span() for m in ANY_WORD.finditer(text.translate(TO_WORDS))]
    kept, last = [], 0
    for start, stop in spans:
        kept.append(text[last : places[start][0]])
        last = places[stop - 1][1]
    return b"\n".join(part for part in [*kept, text[last:]] if part.strip())


def remove_leaks(found: DataFrame) -> DataFrame:
    """Cut the spans out of the texts of ``find_leaks``; documents left without a word go.

    Returns the other columns of the documents as they were, ``n_chars`` counted anew. ``found`` is written
    first, so the search runs once and its Python workers are free before the cutting starts.
    """
    names = [c for c in found.columns if c not in ("n_words", "spans", "items")]

    @F.pandas_udf("string")
    def cut(texts, spans):
        return texts.combine(spans, lambda t, s: cut_spans(t.encode(), [(x["start"], x["stop"]) for x in s]).decode())

    found = write_table(found, "leaks")
    dirty = F.size("spans") > 0
    clean = found.where(~dirty).select(*names)
    changed = found.where(dirty).withColumn("text", cut("text", "spans")).where(F.length("text") > 0)
    if "n_chars" in names:
        changed = changed.withColumn("n_chars", F.length("text").cast(found.schema["n_chars"].dataType))
    return clean.union(changed.select(*names))
