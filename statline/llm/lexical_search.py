"""Ranked lexical search: the documents that match each item best, by rare terms, with exact integer scores.

A score is an inner product: the item's vector holds the weight of each of its terms, a document's vector the
impact of each term there. Searching it follows the LEMP scheme. A task orders its documents' vectors by length
and cuts them into buckets. By the Cauchy-Schwarz inequality no vector of a bucket scores above the item's length
times the bucket's greatest length, so once that falls below the item's tenth best score, the rest is skipped.
Inside a bucket only the item's heaviest terms are looked up: as few as leave the others unable to reach that score
alone. What a document still can add is bounded by the length that these coordinates leave of both vectors. The
survivors' scores are then computed from all terms in 64-bit integers.

Texts are read twice: once to count the terms that items use, once, from the written counts, to search. Documents
stay in their partitions; a task returns its best of each item and Spark ranks those. Items go to the tasks in
blocks of bounded size, one after the other.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statline.llm.columns import small_batches, text_slices
from statline.llm.decontaminate import words
from statline.session import write_table

#: Text of items sent to the tasks at once, in bytes.
ITEM_BYTES = 16_000_000
#: Text of documents counted at once, in bytes.
TEXT_BYTES = 8_000_000
#: Vectors ordered by length at once, and vectors of one bucket.
CHUNK_ROWS = 50_000
BUCKET_ROWS = 2_000
#: Bounds are computed in floating point; a score this much above its bound (as a share) is still looked at.
SLACK = 1e-9


def rank_documents(docs: DataFrame, items: DataFrame, best: int = 10) -> DataFrame:
    """The ``best`` documents of each item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``. Terms are runs of digits, letters
    and non-ASCII characters, A-Z in lower case. With N documents that have terms, L terms in all, and df documents
    holding a term, its weight is ``floor(1000 ln((2N + 2) / (2df + 1)))``. Its impact in a document of n terms, tf of
    them this one, is ``10^9 tf div (1000 tf + 8m)`` with ``m = 25 + 75nN div L``. A score sums weight times impact
    over the item's terms, repeats included. Only scores above 0 count; equal ones go by ascending ``doc_id``, null last.

    Null and empty texts have no terms, on either side. Rows equal in ``item_id`` (null too) are one item, with the
    terms of its distinct texts. Repeated documents are ranked one by one.
    """
    small_batches(docs.sparkSession)
    source = items.select("item_id", F.coalesce("text", F.lit("")).alias("text")).distinct()
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // ITEM_BYTES + 1
    part = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = [_rank_block(docs, source.where(part == block), items.schema["item_id"].dataType.simpleString(), best) for block in range(blocks)]
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def _rank_block(docs: DataFrame, items: DataFrame, item_type: str, best: int) -> DataFrame:
    """Each task's best documents for a block of items."""
    context = docs.sparkSession.sparkContext
    terms: dict[object, Counter] = {}
    for row in items.collect():
        terms.setdefault(row["item_id"], Counter()).update(words(row["text"].encode()))
    numbers = {term: i for i, term in enumerate(sorted(set().union(*terms.values())))}
    id_type = docs.schema["doc_id"].dataType.simpleString()
    counted = write_table(
        docs.select("doc_id", "text").mapInArrow(
            _term_counter(context.broadcast(numbers)), f"doc_id {id_type}, n bigint, terms array<int>, counts array<bigint>"
        ),
        "term_counts",
    )
    total = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    holding = np.zeros(len(numbers), np.int64)
    # One row for each term of the items.
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = [math.floor(1000 * math.log((2 * total[0] + 2) / (2 * n + 1))) for n in holding.tolist()]
    queries = []
    for item, counts in terms.items():
        vector = sorted(((weights[numbers[term]] * n, numbers[term]) for term, n in counts.items()), reverse=True)
        queries.append((item, np.array([v for v, _ in vector], np.int64), np.array([t for _, t in vector], np.int64)))
    search = _searcher(context.broadcast(queries), len(numbers), total[0], max(total[1] or 0, 1), best)
    return counted.where(F.size("terms") > 0).mapInArrow(search, f"item_id {item_type}, doc_id {id_type}, score bigint")


def _term_counter(numbers: Broadcast):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get, many = numbers.value.get, max(len(numbers.value), 1)
        for rows, texts in text_slices(batches, "text", TEXT_BYTES):
            lengths, found = [], []
            for row, text in enumerate(texts):
                split = words(text)
                known = np.fromiter(map(get, split, repeat(-1)), np.int64, len(split))
                lengths.append(len(split))
                found.append(known[known >= 0] + row * many)
            places, counts = np.unique(np.concatenate(found), return_counts=True)
            ends = pa.array(np.searchsorted(places, np.arange(len(texts) + 1) * many), pa.int32())
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": rows.column("doc_id"),
                    "n": pa.array(lengths, pa.int64()),
                    "terms": pa.ListArray.from_arrays(ends, pa.array(places % many, pa.int32())),
                    "counts": pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64())),
                }
            )

    return count


class Bucket:
    """Document vectors of similar length, found by row or by term."""

    def __init__(self, starts: np.ndarray, terms: np.ndarray, impacts: np.ndarray, lengths: np.ndarray, n_terms: int):
        self.starts, self.terms, self.impacts, self.lengths = starts, terms, impacts, lengths
        order = np.argsort(terms, kind="stable")
        self.by_term = np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.rows = np.repeat(np.arange(len(lengths)), np.diff(starts))[order]
        self.values = impacts[order].astype(np.float64)

    def candidates(self, weights: np.ndarray, terms: np.ndarray, least: int) -> np.ndarray:
        """Rows that may score ``least`` or more (and above 0); ``weights`` descend."""
        squares = np.append(np.cumsum(weights[::-1].astype(np.float64) ** 2)[::-1], 0.0)
        rest = np.sqrt(squares)  # length of the item's vector from each of its terms on
        reach = rest * self.lengths.max(initial=0.0) * (1 + SLACK)
        if reach[0] < least or reach[0] == 0:
            return np.zeros(0, np.int64)
        # With the first ``focus`` terms missing, a document stays below ``least``.
        focus = min(int(np.count_nonzero(reach >= max(least, 1))), len(weights))
        spans = [slice(self.by_term[t], self.by_term[t + 1]) for t in terms[:focus]]
        rows = np.concatenate([self.rows[s] for s in spans])
        values = np.concatenate([self.values[s] for s in spans])
        products = values * np.repeat(weights[:focus], [s.stop - s.start for s in spans])
        known = np.bincount(rows, products, len(self.lengths))
        left = np.maximum(self.lengths**2 - np.bincount(rows, values**2, len(self.lengths)), 0.0)
        # Rounding may take a little of a length that cancels out; the slack is a share of the whole of it.
        bound = known + rest[focus] * (np.sqrt(left) + SLACK * self.lengths)
        return np.flatnonzero((bound * (1 + SLACK) >= least) & (known > 0))

    def scores(self, rows: np.ndarray, item: np.ndarray) -> np.ndarray:
        """Exact scores of some rows; ``item`` has the item's weight of every term."""
        counts = self.starts[rows + 1] - self.starts[rows]
        before = np.cumsum(counts) - counts
        at = np.arange(counts.sum()) + np.repeat(self.starts[rows] - before, counts)
        return np.add.reduceat(self.impacts[at] * item[self.terms[at]], before)


def length_buckets(n: np.ndarray, ends: np.ndarray, terms: np.ndarray, counts: np.ndarray, n_terms: int, docs: int, length: int):
    """Cut document vectors into buckets, the longest vectors first; yields each bucket with its rows.

    ``n`` has each document's terms, ``ends`` where its part of ``terms`` and ``counts`` ends; ``docs`` and ``length``
    are the corpus's documents and terms.
    """
    sizes = np.diff(ends, prepend=0)
    impacts = 10**9 * counts // (1000 * counts + 8 * np.repeat(25 + 75 * n * docs // length, sizes))
    lengths = np.sqrt(np.add.reduceat(impacts.astype(np.float64) ** 2, ends - sizes))
    order = np.argsort(-lengths, kind="stable")
    for first in range(0, len(order), BUCKET_ROWS):
        rows = order[first : first + BUCKET_ROWS]
        starts = np.concatenate(([0], np.cumsum(sizes[rows])))
        at = np.arange(starts[-1]) + np.repeat((ends - sizes)[rows] - starts[:-1], sizes[rows])
        yield rows, Bucket(starts, terms[at], impacts[at], lengths[rows], n_terms)


def _searcher(queries: Broadcast, n_terms: int, docs: int, length: int, best: int):
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= CHUNK_ROWS:
                yield pa.Table.from_batches(held)
                held, rows = [], 0
        if rows:
            yield pa.Table.from_batches(held)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top: list[list[tuple]] = [[] for _ in queries.value]  # (-score, id is null, id), best first
        schema = None
        for chunk in chunks(batches):
            schema = chunk.schema
            ids = chunk.column("doc_id").to_pylist()
            place = np.empty(len(ids), np.int64)
            place[sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i]))] = np.arange(len(ids))
            terms, counts = chunk.column("terms").combine_chunks(), chunk.column("counts").combine_chunks()
            ends = np.cumsum(terms.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
            vectors = length_buckets(
                chunk.column("n").to_numpy(), ends, terms.flatten().to_numpy(), counts.flatten().to_numpy(), n_terms, docs, length
            )
            for rows, bucket in vectors:
                for i, (_, weights, of) in enumerate(queries.value):
                    least = -top[i][-1][0] if len(top[i]) == best else 0
                    found = bucket.candidates(weights, of, least)
                    if not len(found):
                        continue
                    item = np.zeros(n_terms, np.int64)
                    item[of] = weights
                    scores = bucket.scores(found, item)
                    first = np.lexsort((place[rows[found]], -scores))[:best]
                    new = [(-s, ids[r] is None, ids[r]) for s, r in zip(scores[first].tolist(), rows[found[first]].tolist(), strict=True) if s > 0]
                    top[i] = heapq.nsmallest(best, top[i] + new)
        found = [(query[0], doc, -score) for query, scored in zip(queries.value, top, strict=True) for score, _, doc in scored]
        if found:
            items, docs_found, scores = zip(*found, strict=True)
            yield pa.RecordBatch.from_pydict(
                {"item_id": pa.array(items), "doc_id": pa.array(docs_found, schema.field("doc_id").type), "score": pa.array(scores, pa.int64())}
            )

    return search
