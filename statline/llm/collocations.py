"""Phrases whose words occur together far more often than chance, from exact counts over a whole corpus.

Phrases are counted length by length. A phrase of n words can only be frequent if its first and its last n - 1 words
are, so it is packed as the numbers of these two in one 64-bit key, and all others are left out from the start. Each
block of text counts its keys in quotient filters (see ``quotient_filter``), one for each slice of the key range;
a task merges the filters of one slice over all blocks, numbers the frequent phrases and tells every block which
of its own are among them. So no task needs a list of all phrases or words, nothing grows with the corpus
but the number of blocks and slices, and a phrase found everywhere is one counter a block.

Every step reads and writes tables, so a lost executor costs the running step only.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statline.llm.columns import small_batches, text_slices
from statline.llm.quotient_filter import Filter, merge, pack, permute, restore, unpack
from statline.session import write_table

#: Text of one block in bytes, and keys of all blocks that one task merges.
BLOCK_BYTES = 4_000_000
SLICE_KEYS = 4_000_000
#: Marks that end a piece as line breaks, tabs as spaces, A-Z in lower case.
TO_PIECES = bytes(10 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b for b in range(256)).lower()
FILTER = "size int, quotients binary, ends binary, remainders binary, repeated binary, counts array<bigint>"


def mine_collocations(docs: DataFrame, min_count: int = 100, longest: int = 5, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of each language, by how much more often they occur than their parts let expect.

    ``docs`` needs ``text`` and ``lang`` (null: ``und``). Texts are cut into pieces at ``.,;:!?`` and line breaks, pieces
    into words at spaces and tabs, A-Z in lower case. Candidates are phrases of 2 to ``longest`` words inside a piece
    that occur ``min_count`` times or more, overlaps included. With n words in the language, a candidate found a times
    whose first words occur l times and whose rest occurs r times scores ``1000 a n div (l r)`` at that cut; its lowest
    cut counts, the earliest of equals. A candidate inside a longer one that occurs as often is left out.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``, ranked by score, a (both descending) and
    phrase. Null and empty texts have no words; repeated rows count as often as they stand. There can be 2^31 frequent
    phrases of one length; beyond that, an error asks for a larger ``min_count``.
    """
    blocks = write_table(_number_words(docs), "phrase_blocks")
    totals = blocks.groupBy("lang").agg(F.sum("n_words").alias("n"))
    state, known = _frequent_words(blocks, min_count)
    levels = [known]
    for length in range(2, longest + 1):
        merged = _count_pairs(state, min_count)
        levels.append(_describe(merged, levels[-1], length))
        if length < longest:
            state = _renumber(state, merged, _translate_pairs)
    return _rank(levels, totals, best)


def _number_words(docs: DataFrame) -> DataFrame:
    """Texts as word numbers, a row per block and language.

    ``numbers`` holds ``size`` places in the block's own list ``words``, from 1, and 0 where a piece ends (see ``_press``).
    The list goes from the most frequent word to the rarest; ``counts`` are theirs.
    """
    small_batches(docs.sparkSession)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = count(TaskContext.get().partitionId() << 32)
        for rows, texts in text_slices(batches, "text", BLOCK_BYTES):
            by_lang: dict[str, list[bytes]] = defaultdict(list)
            for lang, text in zip(rows.column("lang").to_pylist(), texts, strict=True):
                by_lang[lang].append(text.translate(TO_PIECES).replace(b"\n", b" \n "))
            for lang, parts in by_lang.items():
                places: dict[bytes, int] = defaultdict(count(2).__next__)
                places[b""], places[b"\n"] = 0, 1
                split = b" \n ".join(parts).split(b" ")
                numbers = np.fromiter(map(places.__getitem__, split), np.int32, len(split))
                del split
                numbers = numbers[numbers > 0] - 1
                counts = np.bincount(numbers, minlength=len(places) - 1)[1:]
                order = np.argsort(-counts, kind="stable")
                ranks = np.zeros(len(places) - 1, np.int32)
                ranks[order + 1] = np.arange(1, len(order) + 1)
                words = list(places)[2:]
                yield pa.RecordBatch.from_pydict(
                    {
                        "block": pa.array([next(made)], pa.int64()),
                        "lang": pa.array([lang], pa.string()),
                        "n_words": pa.array([counts.sum()], pa.int64()),
                        "words": pa.array([[words[i].decode("utf-8", "replace") for i in order.tolist()]], pa.list_(pa.string())),
                        "counts": pa.array([counts[order]], pa.list_(pa.int64())),
                    }
                    | _press(ranks[numbers])
                )

    known = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    return known.mapInArrow(
        blocks, "block bigint, lang string, n_words bigint, words array<string>, counts array<bigint>, size int, numbers binary"
    )


def _press(numbers: np.ndarray) -> dict[str, pa.Array]:
    """The columns ``size`` and ``numbers``: 32-bit numbers, their low bytes first, then the next ones, compressed."""
    layers = numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return {"size": pa.array([len(numbers)], pa.int32()), "numbers": pa.array([pa.compress(layers, "zstd", asbytes=True)], pa.binary())}


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict[str, pa.Scalar], np.ndarray]]:
    """Each row with its numbers as they were before ``_press``."""
    for batch in batches:
        for at in range(batch.num_rows):
            row = {name: batch.column(name)[at] for name in batch.schema.names}
            size = row["size"].as_py()
            layers = pa.decompress(row["numbers"].as_py(), 4 * size, "zstd", asbytes=True) if size else b""
            yield row, np.frombuffer(layers, np.uint8).reshape(4, size).T.copy().view("<i4").reshape(-1)


def _number(value: Column) -> Column:
    """A phrase's number, which must fit in 31 bits."""
    message = F.lit("more than 2^31 frequent phrases of one length; raise min_count")
    return F.when(value < 2**31, value.cast("int")).otherwise(F.raise_error(message).cast("int"))


def _state_row(row: dict[str, pa.Scalar], numbers: np.ndarray) -> pa.RecordBatch:
    """A block's frequent phrases in the order of the text, one 0 wherever others stand between them."""
    kept = numbers[(numbers > 0) | np.append(numbers[1:] > 0, False)]
    return pa.RecordBatch.from_pydict({"block": pa.array([row["block"].as_py()], pa.int64())} | _press(kept))


def _slice_bits(total: int | None) -> int:
    """Top bits of a key that tell its slice, so that a slice has at most ``SLICE_KEYS`` of ``total`` keys."""
    return ((total or 0) // SLICE_KEYS).bit_length()


def _merge_slices(counted: DataFrame, merge_slice, kind: str) -> DataFrame:
    """Merge the counts of each slice over all blocks, and number what is frequent.

    A row without ``block`` lists the frequent ``keys`` of a ``slice`` and their ``counts``. A row with one says which of
    the block's own keys (``own``, places in its list) are among them and where (``places``). ``before`` are the frequent
    keys of all earlier slices.
    """
    merged = write_table(
        counted.groupBy("slice").applyInArrow(
            merge_slice, f"slice int, block bigint, keys array<{kind}>, counts array<bigint>, own array<int>, places array<int>"
        ),
        "phrase_counts",
    )
    # This list has one row a slice.
    earlier = Window.partitionBy(F.lit(0)).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = merged.where(F.col("block").isNull()).select(
        "slice", F.coalesce(F.sum(F.size("keys").cast("bigint")).over(earlier), F.lit(0)).alias("before")
    )
    return merged.join(before, "slice")


def _merged_table(at: int, keys: pa.Array, counts: np.ndarray, own: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.Table:
    """The rows of one slice for ``_merge_slices``."""
    own = [part for part in own if len(part[1])]
    rest = [None] * len(own)
    return pa.table(
        {
            "slice": pa.array([at] * (len(own) + 1), pa.int32()),
            "block": pa.array([None, *(part[0] for part in own)], pa.int64()),
            "keys": pa.array([keys, *rest], pa.list_(keys.type)),
            "counts": pa.array([counts, *rest], pa.list_(pa.int64())),
            "own": pa.array([None, *(part[1] for part in own)], pa.list_(pa.int32())),
            "places": pa.array([None, *(part[2] for part in own)], pa.list_(pa.int32())),
        }
    )


def _listed(merged: DataFrame) -> DataFrame:
    """Each frequent key with its ``number`` and ``count``."""
    found = merged.where(F.col("block").isNull()).select("before", F.posexplode(F.arrays_zip("keys", "counts")).alias("at", "pair"))
    return found.select(
        _number(F.col("before") + F.col("at") + 1).alias("number"), F.col("pair.keys").alias("key"), F.col("pair.counts").alias("count")
    )


def _own_numbers(merged: DataFrame) -> DataFrame:
    """What each block needs to know: ``known``, the numbers of its own frequent keys."""
    numbers = F.transform("places", lambda place: _number(F.col("before") + place + 1))
    own = merged.where(F.col("block").isNotNull()).select("block", F.struct("own", numbers.alias("numbers")).alias("part"))
    return own.groupBy("block").agg(F.collect_list("part").alias("known"))


def _known(row: dict[str, pa.Scalar]) -> tuple[np.ndarray, np.ndarray]:
    parts = row["known"].values
    return parts.field("own").flatten().to_numpy(), parts.field("numbers").flatten().to_numpy()


def _frequent_words(blocks: DataFrame, min_count: int) -> tuple[DataFrame, DataFrame]:
    """The blocks in numbers of frequent words that hold for all of them, and these words."""
    top = _slice_bits(blocks.agg(F.sum(F.size("words").cast("bigint"))).first()[0])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                # A word holds no tab, so the last one ends the language.
                lang = batch.column("lang")[at].as_py() + "\t"
                words = [lang + word for word in batch.column("words")[at].as_py()]
                slices = np.fromiter((crc32(word.encode()) for word in words), np.int64, len(words)) >> (32 - top)
                order = np.argsort(slices, kind="stable")
                bounds = np.searchsorted(slices[order], np.arange((1 << top) + 1))
                used = np.flatnonzero(np.diff(bounds))
                ends = pa.array([0, *bounds[used + 1]], pa.int32())
                parts = {
                    "words": pa.array(words, pa.string()), "counts": batch.column("counts")[at].values, "own": pa.array(np.arange(len(words)), pa.int32()),
                }
                yield pa.RecordBatch.from_pydict(
                    {"slice": pa.array(used, pa.int32()), "block": pa.array([batch.column("block")[at].as_py()] * len(used), pa.int64())}
                    | {name: pa.ListArray.from_arrays(ends, part.take(pa.array(order))) for name, part in parts.items()}
                )

    def merge_slice(table: pa.Table) -> pa.Table:
        words, counts, own = (table.column(name).combine_chunks() for name in ("words", "counts", "own"))
        coded = words.flatten().dictionary_encode()
        codes = coded.indices.to_numpy()
        totals = np.zeros(len(coded.dictionary), np.int64)
        np.add.at(totals, codes, counts.flatten().to_numpy())
        often = totals >= min_count
        places = np.where(often, np.cumsum(often) - 1, -1)[codes]
        places = np.split(places, np.cumsum(words.value_lengths().to_numpy())[:-1])
        parts = [
            (block, mine.values.to_numpy()[found >= 0], found[found >= 0])
            for block, mine, found in zip(table.column("block").to_pylist(), own, places, strict=True)
        ]
        return _merged_table(table.column("slice")[0].as_py(), coded.dictionary.filter(pa.array(often)), totals[often], parts)

    dealt = blocks.select("block", "lang", "words", "counts").mapInArrow(
        deal, "slice int, block bigint, words array<string>, counts array<bigint>, own array<int>"
    )
    merged = _merge_slices(dealt, merge_slice, "string")
    word = F.substring_index("key", "\t", -1)
    none = F.array().cast("array<bigint>")
    known = write_table(
        _listed(merged).select(
            "number", F.left("key", F.length("key") - F.length(word) - 1).alias("lang"), word.alias("phrase"), word.alias("last"),
            "count", none.alias("firsts"), none.alias("lasts"),
        ),
        "phrases_1",
    )

    def translate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, numbers in _rows(batches):
            own, known = _known(row)
            new = np.zeros(numbers.max(initial=0) + 1, np.int32)
            new[own + 1] = known
            yield _state_row(row, new[numbers])

    return _renumber(blocks, merged, translate), known


def _renumber(state: DataFrame, merged: DataFrame, translate) -> DataFrame:
    """The blocks in the numbers of ``merged``; those without any go."""
    joined = state.select("block", "size", "numbers").join(_own_numbers(merged), "block")
    return write_table(joined.mapInArrow(translate, "block bigint, size int, numbers binary"), "phrase_state")


def _pairs(numbers: np.ndarray) -> np.ndarray:
    """Permuted key of each phrase and the next one, 0 where one of them is missing."""
    first, last = numbers[:-1].astype(np.uint64), numbers[1:].astype(np.uint64)
    return np.where((first > 0) & (last > 0), permute(first << np.uint64(32) | last), np.uint64(0))


def _count_pairs(state: DataFrame, min_count: int) -> DataFrame:
    """Frequent phrases one word longer, as ``_merge_slices`` returns them; a key packs the numbers of both parts."""
    top = _slice_bits(state.agg(F.sum(F.col("size").cast("bigint"))).first()[0])

    def count_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, numbers in _rows(batches):
            pairs = _pairs(numbers)
            places, counts = np.unique(pairs[pairs > 0], return_counts=True)
            slices = places >> np.uint64(64 - top) if top else np.zeros(len(places), np.uint64)
            bounds = np.searchsorted(slices, np.arange((1 << top) + 1, dtype=np.uint64))
            used = np.flatnonzero(np.diff(bounds))
            if not len(used):
                continue
            filters = [pack(places[a:b], counts[a:b], 64 - top) for a, b in zip(bounds[used], bounds[used + 1], strict=True)]
            columns = dict(zip(Filter._fields, zip(*filters, strict=True), strict=True))
            types = defaultdict(pa.binary, size=pa.int32(), counts=pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict(
                {
                    "slice": pa.array(used, pa.int32()), "block": pa.array([row["block"].as_py()] * len(used), pa.int64()),
                    "first": pa.array(bounds[used], pa.int32()),
                }
                | {name: pa.array(column, types[name]) for name, column in columns.items()}
            )

    def merge_slice(table: pa.Table) -> pa.Table:
        at = table.column("slice")[0].as_py()
        columns = [table.column(name).to_pylist() for name in Filter._fields]
        held = [unpack(Filter(*row), at, 64 - top) for row in zip(*columns, strict=True)]
        places, counts = merge(held)
        often = counts >= min_count
        places, counts = places[often], counts[often]
        parts = []
        for block, first, (own, _) in zip(table.column("block").to_pylist(), table.column("first").to_pylist(), held, strict=True):
            found = np.searchsorted(places, own)
            known = np.append(places, np.uint64(0))[found] == own
            parts.append((block, first + np.flatnonzero(known), found[known]))
        return _merged_table(at, pa.array(restore(places).view(np.int64)), counts, parts)

    return _merge_slices(state.mapInArrow(count_block, f"slice int, block bigint, first int, {FILTER}"), merge_slice, "bigint")


def _translate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks in the numbers of phrases one word longer."""
    for row, numbers in _rows(batches):
        own, known = _known(row)
        order = np.argsort(own)
        pairs = _pairs(numbers)
        keys, new = np.unique(pairs[pairs > 0])[own[order]], known[order]
        at = np.minimum(np.searchsorted(keys, pairs), len(keys) - 1)
        yield _state_row(row, np.where(keys[at] == pairs, new[at], 0).astype(np.int32))


def _describe(merged: DataFrame, shorter: DataFrame, length: int) -> DataFrame:
    """Each frequent phrase with its text, its last word, and how often its first and last words occur.

    ``firsts`` and ``lasts`` count the phrase's first and last 1, 2, ... words; ``head`` and ``tail`` are the numbers of its
    first and last ``length - 1`` words.
    """
    found = _listed(merged).select(
        "number", F.shiftright("key", 32).cast("int").alias("head"),
        F.col("key").bitwiseAND(2**32 - 1).cast("int").alias("tail"), "count",
    )
    head = shorter.select(
        F.col("number").alias("head"), "lang", F.col("phrase").alias("start"), F.array_append("firsts", F.col("count")).alias("firsts")
    )
    tail = shorter.select(F.col("number").alias("tail"), "last", F.array_append("lasts", F.col("count")).alias("lasts"))
    described = found.join(head, "head").join(tail, "tail").select(
        "number", "lang", F.concat_ws(" ", "start", "last").alias("phrase"), "last", "count", "firsts", "lasts", "head", "tail"
    )
    return write_table(described, f"phrases_{length}")


def _rank(levels: list[DataFrame], totals: DataFrame, best: int) -> DataFrame:
    """Score the phrases of two words or more, leave out those inside longer ones, and take the best of each language."""
    candidates = []
    for length, phrases in enumerate(levels[1:], 2):
        if length <= len(levels) - 1:
            # If a longer phrase is as frequent, so is one that is longer by one word.
            longer = levels[length].select("count", F.explode(F.array("head", "tail")).alias("number"))
            longer = longer.groupBy("number").agg(F.max("count").alias("longer"))
            phrases = phrases.join(longer, "number", "left").where(F.coalesce("longer", F.lit(0)) < F.col("count"))
        candidates.append(phrases.select("lang", "phrase", F.col("count").alias("a"), "firsts", "lasts"))
    found = reduce(DataFrame.union, candidates).join(totals, "lang")
    # Products may pass 64 bits: decimals of 38 digits hold them exactly.
    cuts = F.expr(
        "transform(firsts, (l, i) -> named_struct("
        "'score', cast(a as decimal(19)) * cast(n as decimal(16)) * 1000bd div (cast(l as decimal(19)) * lasts[size(lasts) - 1 - i]), "
        "'k', i, 'l', l, 'r', lasts[size(lasts) - 1 - i]))"
    )
    scored = found.withColumn("cut", F.array_min(cuts)).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
