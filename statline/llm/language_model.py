"""Scores of whole texts by a language model learned from the corpus.

A text is read word by word. Every word that makes up at least ``1 / COMMON`` of the training text, and was seen
``SETTLED`` times, has a bit string of its own, and one more string stands for all other words. ``context_mixing`` predicts these bits from
the words before. Which of the other words it is, is told by its share of their occurrences, mixed with its
spelling, which covers words never seen. A text's score adds up its words and its end.

The common words, at most ``COMMON`` by number, and the tables, at most ``2 ** table_bits`` slots per context,
are sent to every task. What the other words cost is joined by hash.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statline.llm import context_mixing as mixing
from statline.llm.columns import text_slices
from statline.session import write_table

COMMON = 1_000_000
#: Words seen less often than this are spelled, at any share: they teach how new words are spelled.
SETTLED = 3
SLICE_BYTES = 2_000_000
BATCH_WORDS = 20_000
CHUNK = 1 << 16
CONTEXTS = 3
Symbols = tuple[np.ndarray, list[np.ndarray]]


def rare_key(word: bytes) -> int:
    """A negative 64-bit number for a word that has no bit string of its own."""
    return -1 - (xxhash.xxh3_64_intdigest(word) >> 1)


class Vocabulary(dict):
    """Numbers of the common words, from 0; any other word gives its ``rare_key``."""

    __missing__ = staticmethod(rare_key)

    def __init__(self, words: list[bytes]):
        super().__init__(zip(words, range(len(words)), strict=True))

    def read(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of all words of ``texts``, an empty word ending each, and the place of each text's first."""
        split = [[*text.lower().split(), b""] for text in texts]
        lengths = np.fromiter(map(len, split), np.int64, len(split))
        numbers = [np.fromiter(map(self.__getitem__, words), np.int64, len(words)) for words in split]
        return np.concatenate([np.zeros(0, np.int64), *numbers]), np.cumsum(lengths) - lengths


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Training counts of all words; words of held-out texts count 0."""
    counts: Counter = Counter()

    def flush() -> pa.RecordBatch:
        rows = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])
        counts.clear()
        return rows

    for rows, texts in text_slices(batches, "text", SLICE_BYTES):
        for text, held_out in zip(texts, rows.column("held_out").to_pylist(), strict=True):
            words = [*text.lower().split(), b""]
            counts.update(dict.fromkeys(words, 0) if held_out else words)
        if len(counts) > 300_000:
            yield flush()
    yield flush()


def _learn(rows: DataFrame, symbols: Callable[[Iterator[pa.RecordBatch]], Iterator[Symbols]], table_bits: int) -> mixing.Predictor:
    """A predictor of the symbols that ``symbols`` makes of ``rows``.

    Each task learns online from its own rows. Counts are then added up, and weights averaged by the bits that
    taught them.
    """

    def study(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = mixing.Learner(CONTEXTS, table_bits)
        for codes, contexts in symbols(batches):
            learner.learn(codes, contexts)
        parts = [(at, pa.compress(part, "zstd", asbytes=True)) for at, part in enumerate(learner.counts.view("<u4").reshape(-1, CHUNK)) if part.any()]
        if parts:
            parts.append((-1, np.concatenate([learner.mass, (learner.weights * learner.mass).ravel()]).tobytes()))
        for at, part in parts:
            yield pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), pa.array([part], pa.binary())], ["at", "part"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, part in zip(batch.column("at").to_pylist(), batch.column("part").to_pylist(), strict=True):
                own = np.frombuffer(part, np.float64) if at < 0 else np.frombuffer(pa.decompress(part, CHUNK * 4, "zstd"), np.uint32)
                totals[at] = totals[at] + own if at in totals else own.astype(np.float64 if at < 0 else np.uint64)
        for at, total in totals.items():
            packed = total if at < 0 else mixing.pack(total)
            yield pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), pa.array([packed.tobytes()], pa.binary())], ["at", "part"])

    schema = "at int, part binary"
    tables = np.zeros((CONTEXTS, 1 << table_bits), np.int16)
    weights = np.full((CONTEXTS, mixing.GATES), 1.2 / CONTEXTS)
    flat = tables.reshape(-1, CHUNK // 2)
    for row in rows.mapInArrow(study, schema).repartition("at").mapInArrow(add, schema).collect():
        if row["at"] >= 0:
            flat[row["at"]] = np.frombuffer(row["part"], np.int16)
        else:
            mass, *sums = np.frombuffer(row["part"], np.float64).reshape(-1, mixing.GATES)
            weights = np.where(mass > 0, np.array(sums) / np.maximum(mass, 1), weights)
    return mixing.Predictor(tables, weights)


def _table_bits(symbols: int, most: int) -> int:
    """Bits that number 16 slots or more per symbol, but not more than ``most``."""
    return min(max(16 * symbols, 1 << 16).bit_length(), most)


def score_texts(docs: DataFrame, held_out: Column, table_bits: int = 22) -> DataFrame:
    """Log10 probability of each text of ``docs`` (unique ``doc_id``, ``text``) under the learned model.

    Texts for which ``held_out``, a condition on ``doc_id``, is true are scored but teach nothing. Words are
    split at ASCII white space, A-Z in lower case; the end of the text counts as a word. Returns one row per
    input row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (words seen in training),
    ``train_tokens``, ``base_score`` (by word frequency alone, one added to each count), ``score``, and
    ``bits_per_byte`` of the text. A null text counts as empty: only its end is scored.

    The tables grow with the training text up to ``2 ** table_bits`` slots per context, 6 bytes a slot in every
    task that scores and 24 in one that learns; in a larger corpus, more contexts share a slot.
    """
    spark = docs.sparkSession
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counted = texts.select("text", "held_out").mapInArrow(_count_words, "word binary, n bigint")
    lexicon = write_table(counted.groupBy("word").agg(F.sum("n").alias("n")), "lexicon")
    n_words, n_distinct = lexicon.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    is_common = (F.col("n") >= SETTLED) & (F.col("n") * COMMON >= n_words)
    common = lexicon.where(is_common).orderBy(F.desc("n"), "word").toArrow()
    counts = common.column("n").to_numpy()
    n_rare, rare_types = n_words - int(counts.sum()), n_distinct - len(counts)
    base = lambda n: np.log10((n + 1) / (n_words + n_distinct + 1))
    # The last bit string stands for all rare words.
    codes = mixing.prefix_codes(np.append(counts, n_rare))
    shared = spark.sparkContext.broadcast((common.column("word").to_pylist(), codes, base(counts)))

    def read_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Symbols]:
        words, codes, _ = shared.value
        known = Vocabulary(words)
        for _, slice_ in text_slices(batches, "text", SLICE_BYTES):
            numbers, firsts = known.read(slice_)
            yield codes[np.maximum(numbers, -1)], mixing.running(numbers, firsts)

    def read_spelling(batches: Iterator[pa.RecordBatch]) -> Iterator[Symbols]:
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_WORDS):
                yield mixing.spelling(batch.column("word").slice(start, BATCH_WORDS).to_pylist())[:2]

    rare = lexicon.where(~is_common)
    speller = spark.sparkContext.broadcast(_learn(rare.where("n > 0").select("word"), read_spelling, _table_bits(8 * rare_types, table_bits)))
    reader = spark.sparkContext.broadcast(_learn(texts.where("NOT held_out").select("text"), read_words, _table_bits(n_words, table_bits)))
    new = (rare_types + 1) / (n_rare + rare_types + 1)  # chance that a rare word is one not seen before

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_WORDS):
                part = batch.slice(start, BATCH_WORDS)
                words, n = part.column("word").to_pylist(), part.column("n").to_numpy()
                *symbols, starts = mixing.spelling(words)
                spelled = np.add.reduceat(speller.value.log10_probability(*symbols), starts)
                # Log10 of the sum of both chances; the spelling of a long word alone may be below any double.
                share = np.log10(np.maximum((1 - new) * n / max(n_rare, 1), 1e-300))
                score = np.where(n > 0, np.logaddexp2(share / math.log10(2), (spelled + math.log10(new)) / math.log10(2)) * math.log10(2), spelled + math.log10(new))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(map(rare_key, words), pa.int64()), pa.array((n > 0).astype(np.int64)), pa.array(base(n)), pa.array(score)],
                    ["key", "known", "base", "score"],
                )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, codes, base_scores = shared.value
        known = Vocabulary(words)
        base_scores = np.append(base_scores, 0.0)
        for rows, slice_ in text_slices(batches, "text", SLICE_BYTES):
            numbers, firsts = known.read(slice_)
            at = np.maximum(numbers, -1)
            costs = reader.value.log10_probability(codes[at], mixing.running(numbers, firsts))
            is_rare = numbers < 0
            rare_places = np.flatnonzero(is_rare)
            keys = pa.ListArray.from_arrays(
                pa.array(np.append(np.searchsorted(rare_places, firsts), len(rare_places)), pa.int32()), pa.array(numbers[rare_places])
            )
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), keys, pa.array(np.diff(np.append(firsts, len(numbers)))), pa.array(map(len, slice_), pa.int64()),
                 pa.array(np.add.reduceat((~is_rare).astype(np.int64), firsts)), pa.array(np.add.reduceat(base_scores[at], firsts)),
                 pa.array(np.add.reduceat(costs, firsts))],
                ["doc_id", "keys", "n_tokens", "n_bytes", "known", "base", "score"],
            )

    parts = write_table(
        texts.select("doc_id", "text").mapInArrow(
            score, f"doc_id {id_type}, keys array<bigint>, n_tokens bigint, n_bytes bigint, known bigint, base double, score double"
        ),
        "text_scores",
    )
    costs = rare.select("word", "n").mapInArrow(spell, "key bigint, known bigint, base double, score double")
    names = ("known", "base", "score")
    rest = (
        parts.select("doc_id", F.explode("keys").alias("key")).join(costs, "key").groupBy(F.col("doc_id").alias("of"))
        .agg(*[F.sum(c).alias(f"rare_{c}") for c in names])
    )
    both = {c: F.col(c) + F.coalesce(f"rare_{c}", F.lit(0)) for c in names}
    return parts.drop("keys").join(rest, F.col("doc_id") == F.col("of"), "left").select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "n_tokens", both["known"].alias("n_known"), F.lit(n_words).cast("bigint").alias("train_tokens"),
        both["base"].alias("base_score"), both["score"].alias("score"),
        (-both["score"] * math.log2(10) / F.nullif(F.col("n_bytes"), F.lit(0))).alias("bits_per_byte"),
    )
