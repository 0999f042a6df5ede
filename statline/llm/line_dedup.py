"""Removing lines that many documents share, such as menus, footers and licence notes.

Only hashes of lines move: each document sends a line once, hashes are counted by partial sums, and
the hashes of common lines come back to the documents that hold them. The texts are shuffled once,
to meet the lines that they lose.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statline.llm.columns import text_slices
from statline.session import write_table

SPACES = b" \t\n\v\f\r"
SLICE_BYTES = 8_000_000


def line_hash(line: bytes, min_chars: int) -> bytes | None:
    """128-bit hash of the normalised line, or None if it has under ``min_chars`` characters.

    White space is stripped at both ends and A-Z lower-cased.
    """
    key = line.strip(SPACES)
    if len(key) < min_chars or (not key.isascii() and len(key.decode("utf-8", "replace")) < min_chars):
        return None
    return xxhash.xxh3_128_digest(key.lower())


def drop_common_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Drop lines found in at least ``min_docs`` documents, except in the one with the largest id.

    ``docs`` needs unique ``doc_id`` and ``text``. Lines are split at ``\\n`` and compared by their
    normalised form (see ``line_hash``); shorter ones always stay. Returns one row per input row:
    ``doc_id``, ``text`` with the other lines in their order, ``n_lines`` before dropping and
    ``n_dropped``. A null or empty text is one empty line.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, "text", SLICE_BYTES):
            found = [{line_hash(line, min_chars) for line in set(t.split(b"\n"))} - {None} for t in texts]
            at = [i for i, lines in enumerate(found) for _ in lines]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(at, pa.int64())), pa.array([h for lines in found for h in lines], pa.binary())],
                ["doc_id", "line"],
            )

    def reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, "text", SLICE_BYTES):
            kept, totals = [], []
            for text, dropped in zip(texts, rows.column("dropped").to_pylist(), strict=True):
                lines = text.split(b"\n")
                totals.append(len(lines))
                if dropped:
                    common = set(dropped)
                    lines = [line for line in lines if line_hash(line, min_chars) not in common]
                kept.append(lines)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"),
                    pa.array([b"\n".join(lines) for lines in kept], pa.binary()).cast(pa.string()),
                    pa.array(totals, pa.int64()),
                    pa.array([n - len(lines) for n, lines in zip(totals, kept, strict=True)], pa.int64()),
                ],
                ["doc_id", "text", "n_lines", "n_dropped"],
            )

    texts = docs.select("doc_id", "text")
    lines = texts.mapInArrow(hashes, f"doc_id {id_type}, line binary")
    common = write_table(
        lines.groupBy("line").agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("holder"))
        .where(F.col("n") >= min_docs).select("line", "holder"),
        "common_lines",
    )
    dropped = (
        lines.join(common, "line").where(F.col("doc_id") != F.col("holder"))
        .groupBy("doc_id").agg(F.collect_list("line").alias("dropped"))
    )
    return texts.join(dropped, "doc_id", "left").mapInArrow(
        reassemble, f"doc_id {id_type}, text string, n_lines bigint, n_dropped bigint"
    )
