"""Near-duplicates by circulant MinHash, confirmed on full shingle sets.

One permutation scatters the shingles over a circle of slots; a second one, shifted by one slot per
coordinate, gives all coordinates of the signature. The shifted values of a slot stand side by side in
one table, so a signature is a minimum over rows of it. Documents that agree in a band of
coordinates meet in a bucket.

Equal sets are one class from the start. The members of a bucket are first compared with the one that
shares the most company over all its buckets, often the text that the others were derived from. Where
that left a bucket in several components, all its members are compared across them, block against block,
so texts are linked also if what they were derived from is missing. Every link is confirmed by the exact
Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statline.llm.columns import small_batches, text_slices
from statline.llm.components import connected_components
from statline.session import write_table

BANDS, ROWS = 24, 5
SLOT_BITS = 20
SLICE_BYTES = 4_000_000
#: Texts and shingles that a block of a bucket holds on average at most; a longer text is a block's only one.
BLOCK_TEXTS, BLOCK_SHINGLES = 2_000, 1_000_000
#: Cells of the largest matrix in which shared shingles are counted.
CELLS = 1 << 22
MIX = np.random.default_rng(1).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


class WordHashes(dict):
    """64-bit hashes of words, the first ``limit`` of them remembered.

    Each task makes its own, so that Python workers, which outlive tasks, keep nothing of it.
    """

    def __init__(self, limit: int = 100_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        found = xxhash.xxh3_64_intdigest(word)
        if len(self) < self.limit:
            self[word] = found
        return found


def shingles(text: bytes, length: int, known: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``length`` words; a shorter text is one run."""
    words = text.lower().split()
    hashed = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    if not words:
        return hashed
    width = min(length, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        runs = runs * MIX[0] + (hashed[i : len(hashed) - width + 1 + i] ^ MIX[i + 1])
        runs ^= runs >> np.uint64(31)
    return np.unique(runs)


@lru_cache(maxsize=1)
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    """The scattering permutation, and of each slot the values of the second one at all shifts."""
    draw = np.random.default_rng(2)
    scatter, values = (draw.permutation(1 << SLOT_BITS).astype(np.uint32) for _ in range(2))
    circle = np.concatenate((values, values[: BANDS * ROWS - 1]))
    return scatter, np.lib.stride_tricks.sliding_window_view(circle, BANDS * ROWS)


def signature(found: np.ndarray) -> np.ndarray:
    """Circulant MinHash of a set of shingles, ``BANDS * ROWS`` coordinates."""
    scatter, shifted = _permutations()
    slots = scatter[found >> np.uint64(64 - SLOT_BITS)]
    parts = [shifted[slots[i : i + 20_000]].min(0) for i in range(0, len(slots), 20_000)]
    return parts[0] if len(parts) == 1 else np.min(parts, 0)


def near_groups(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar sets of ``length``-word shingles.

    ``docs`` needs unique ``doc_id`` and ``text``. Two documents are linked if the sets' intersection is
    at least ``percent`` of their union. Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id reachable by links) and ``kept``, whether that is its own.
    Words are split at ASCII white space, A-Z in lower case. A text with fewer words is one shingle; a
    null, empty or blank text has none and is linked with nothing. A row without ``doc_id`` is in no group: it has
    no component and is kept. Rows that share a ``doc_id`` are one document and stay or go together.
    """
    small_batches(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for rows, slice_ in text_slices(batches, "text", SLICE_BYTES):
            sets = [shingles(t, length, known) for t in slice_]
            signs = np.array([signature(s) if len(s) else np.zeros(BANDS * ROWS, np.uint32) for s in sets], np.uint64)
            bands = (signs.reshape(-1, BANDS, ROWS) * MIX[:ROWS]).sum(2)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"),
                    pa.array(map(len, sets), pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                    pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "content", "bands"],
            )

    sketches = write_table(
        texts.mapInArrow(sketch, f"doc_id {id_type}, n_shingles bigint, content binary, bands array<bigint>"), "sketches"
    )
    classes = write_table(
        sketches.where("content IS NOT NULL AND doc_id IS NOT NULL").groupBy("content").agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("first"))
        .select("content", "first.*"),
        "shingle_classes",
    )
    members = _shared_buckets(classes)

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for rows, slice_ in text_slices(batches, "text", SLICE_BYTES):
            sets = [shingles(t, length, known).tobytes() for t in slice_]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    sets = write_table(
        texts.join(members.select("doc_id").distinct(), "doc_id", "left_semi").mapInArrow(
            full_sets, f"doc_id {id_type}, shingles binary"
        ),
        "shingle_sets",
    )
    company = members.groupBy("doc_id").agg(F.sum("size").alias("company"))
    central = members.join(company, "doc_id").groupBy("band", "value").agg(
        F.max(F.struct("company", "doc_id")).getField("doc_id").alias("pivot")
    )
    links = write_table(_confirm(_pairs(members, central), sets, percent), "near_links")
    found = write_table(connected_components(links), "near_components")
    rooted = members.join(found, members["doc_id"] == found["node"], "left").select(
        "band", "value", "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("root")
    )
    more = _links_across(write_table(rooted, "near_members"), sets.join(classes.select("doc_id", "bands"), "doc_id"), percent)
    found = write_table(connected_components(links.union(more)), "near_components")
    grouped = classes.select("content", "doc_id").join(found, F.col("doc_id") == F.col("node"), "left").select(
        "content", F.coalesce("root", "doc_id").alias("component_id")
    )
    return (
        sketches.select("doc_id", "n_shingles", "content")
        .join(write_table(grouped, "near_classes"), "content", "left")
        .select(
            "doc_id", "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _shared_buckets(classes: DataFrame) -> DataFrame:
    """``band``, ``value``, ``doc_id``, ``n_shingles`` and ``size`` of every bucket with two members or more."""
    at = classes.select("doc_id", "n_shingles", F.posexplode("bands").alias("band", "value"))
    sizes = at.groupBy("band", "value").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return write_table(at.join(write_table(sizes, "bucket_sizes"), ["band", "value"]), "bucket_members")


def _pairs(members: DataFrame, pivots: DataFrame) -> DataFrame:
    """Distinct pairs of a bucket's members with its pivot."""
    met = members.select("band", "value", "doc_id").join(write_table(pivots, "near_pivots"), ["band", "value"])
    return met.where("doc_id <> pivot").select("doc_id", "pivot").distinct()


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough, as links ``a``, ``b``."""
    id_type = sets.schema["doc_id"].dataType.simpleString()

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mine, other = (batch.column(c) for c in ("shingles", "pivot_shingles"))
            linked = []
            for a, b in zip(mine, other, strict=True):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                both = np.concatenate((a, b))
                both.sort(kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                linked.append(100 * common >= percent * (len(both) - common))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("pivot")], ["a", "b"]).filter(pa.array(linked, pa.bool_()))

    pivots = sets.select(F.col("doc_id").alias("pivot"), F.col("shingles").alias("pivot_shingles"))
    return (
        write_table(pairs, "near_pairs").join(sets, "doc_id").join(pivots, "pivot")
        .select("doc_id", "pivot", "shingles", "pivot_shingles")
        .mapInArrow(similar, f"a {id_type}, b {id_type}")
    )


def _links_across(rooted: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that join the components (``root``) of each bucket's members.

    A bucket's members are dealt into blocks, and each pair of blocks is compared by itself. Of the links
    found there, as many are returned as keep its texts connected. A bucket of two has been compared before.
    """
    id_type = sets.schema["doc_id"].dataType.simpleString()
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_TEXTS, F.sum("n_shingles") / BLOCK_SHINGLES))
    several = rooted.groupBy("band", "value").agg(
        blocks.alias("blocks"), F.count(F.lit(1)).alias("size"), F.min("root").alias("first_root"), F.max("root").alias("last_root")
    ).where("size > 2 AND first_root <> last_root")
    unit = ["band", "value", "low", "high"]
    dealt = (
        rooted.join(write_table(several.select("band", "value", "blocks"), "near_blocks"), ["band", "value"])
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
        .select("band", "value", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "doc_id", "root")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _runs(batches, unit):
            band, low, high = (rows.column(c)[0].as_py() for c in ("band", "low", "high"))
            block = rows.column("block").to_numpy()
            left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
            root = rows.column("root").combine_chunks().dictionary_encode().indices.to_numpy()
            bands = np.array(rows.column("bands").combine_chunks().flatten()).reshape(-1, BANDS)
            found = [np.frombuffer(s.as_buffer(), np.uint64) for s in rows.column("shingles")]
            size = np.fromiter(map(len, found), np.int64, len(found))
            wanted = root[left][:, None] != root[right]
            if low == high:
                wanted = np.triu(wanted)
            for earlier in range(band):  # compared there
                wanted &= bands[left, earlier][:, None] != bands[right, earlier]
            at, to = wanted.any(1), wanted.any(0)
            left, right, wanted = left[at], right[to], wanted[at][:, to]
            if not len(left):
                continue
            common = shared_counts([found[i] for i in left], [found[i] for i in right])
            linked = wanted & (100 * common >= percent * (size[left][:, None] + size[right] - common))
            a, b = spanning_links(linked)
            ids = rows.column("doc_id").combine_chunks()
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(left[a])), ids.take(pa.array(right[b]))], ["a", "b"])

    return (
        write_table(dealt, "near_dealt").join(sets, "doc_id").select(*unit, "block", "doc_id", "root", "bands", "shingles")
        .repartition(*unit).sortWithinPartitions(*unit).mapInArrow(compare, f"a {id_type}, b {id_type}")
    )


def _runs(batches: Iterator[pa.RecordBatch], by: list[str]) -> Iterator[pa.Table]:
    """Rows equal in the integer columns ``by``, which they are sorted by, as one table each."""
    held, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(c).to_numpy() for c in by], 1)
        starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
        for start, stop in zip(starts[:-1], starts[1:], strict=True):
            key = tuple(keys[start].tolist())
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of each set of ``left`` with each of ``right``."""
    both = np.intersect1d(np.concatenate(left), np.concatenate(right))
    counts = np.zeros((len(left), len(right)), np.int64)
    if not len(both):
        return counts
    sides = []
    for sets in (left, right):
        every = np.concatenate(sets)
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        column = np.minimum(np.searchsorted(both, every), len(both) - 1)
        shared = both[column] == every
        owner, column = owner[shared], column[shared]
        order = np.argsort(column, kind="stable")
        sides.append((len(sets), owner[order], column[order]))
    width = max(1, CELLS // max(len(left), len(right)))
    for start in range(0, len(both), width):
        held = []
        for n, owner, column in sides:
            part = slice(*np.searchsorted(column, (start, start + width)))
            cells = np.zeros((n, min(width, len(both) - start)), np.float32)
            cells[owner[part], column[part] - start] = 1
            held.append(cells)
        counts += (held[0] @ held[1].T).astype(np.int64)
    return counts


def spanning_links(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of as many true cells as connect all rows and columns that true cells connect."""
    group = np.arange(linked.shape[1])
    rows, columns = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for row in np.flatnonzero(linked.any(1)):
        mine = np.flatnonzero(linked[row])
        groups, first = np.unique(group[mine], return_index=True)
        rows.append(np.full(len(first), row))
        columns.append(mine[first])
        group[np.isin(group, groups)] = groups[0]
    return np.concatenate(rows), np.concatenate(columns)


def drop_near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of ``near_groups``, the one with the smallest id."""
    dropped = near_groups(docs, length, percent).where("NOT kept").select(F.col("doc_id").alias("__dropped"))
    return docs.join(dropped, F.col("doc_id") == F.col("__dropped"), "left_anti")
