"""Token-ID files: ids packed in as few bits as the vocabulary needs.

The files are a Parquet table with one row per block. A block holds the ids of whole documents, end
to end, each id in the same number of bits, beside the documents' ids and where each one ends. As
every id has the same width, the position of any id follows from its number alone: numpy unpacks a
document, or any range of ids, without reading what comes before. Documents ascend by id over the
shards, the blocks of a shard and the rows of a block. Spark commits the files of finished tasks
only, so a lost executor leaves no half-written block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statline.llm.columns import small_batches, text_slices
from statline.llm.token_pieces import PieceEncoder, read_spec, vocabulary_size
from statline.session import new_path

#: Text of one block in bytes; a longer document has a block of its own.
BLOCK_BYTES = 1_000_000


def pack(ids: np.ndarray, width: int) -> bytes:
    """Ids below ``2 ** width`` in ``width`` bits each, lowest bit first."""
    padded = np.zeros(-(-len(ids) // 8) * 8, np.uint64)
    padded[: len(ids)] = ids
    lanes = padded.reshape(-1, 8)  # eight ids fill ``width`` whole bytes
    out = np.zeros((len(lanes), width), np.uint8)
    for lane in range(8):
        first, shift = divmod(lane * width, 8)
        value = lanes[:, lane] << np.uint64(shift)
        for byte in range(-(-(shift + width) // 8)):
            out[:, first + byte] |= (value >> np.uint64(8 * byte)).astype(np.uint8)
    return out.tobytes()[: -(-len(ids) * width // 8)]


def unpack(packed: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` (excluded) of a packed block."""
    group = start // 8
    count = -(-stop // 8) - group
    data = np.frombuffer(packed, np.uint8)[group * width : (group + count) * width]
    rows = np.zeros(count * width, np.uint8)
    rows[: len(data)] = data
    rows = rows.reshape(count, width)
    lanes = np.empty((count, 8), np.uint32)
    for lane in range(8):
        first, shift = divmod(lane * width, 8)
        value = np.zeros(count, np.uint64)
        for byte in range(-(-(shift + width) // 8)):
            value |= rows[:, first + byte].astype(np.uint64) << np.uint64(8 * byte)
        lanes[:, lane] = (value >> np.uint64(shift)) & np.uint64((1 << width) - 1)
    return lanes.reshape(-1)[start - group * 8 : stop - group * 8]


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int = 0, path: str | None = None) -> str:
    """Encode ``docs`` (``doc_id``, ``text``) and write the packed ids; returns the folder.

    ``tokenizer`` is a ``.json`` file of the tokenizers library. Every document ends with
    ``end_id``, so null and empty texts have one id. Rows with equal ids stand in the order of
    their texts. ``path`` must not exist; by default it is a new folder under ``spark.checkpoint.dir``.
    """
    small_batches(docs.sparkSession)
    text = read_spec(tokenizer)
    width = max(1, (max(vocabulary_size(text), end_id + 1) - 1).bit_length())
    spec = docs.sparkSession.sparkContext.broadcast(text)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, start = PieceEncoder(spec.value), 0
        for block, (rows, texts) in enumerate(text_slices(batches, "text", BLOCK_BYTES)):
            ids, counts = known.token_ids([t.decode("utf-8", "replace") for t in texts])
            ends = np.cumsum(counts)
            ids = np.insert(ids, ends, end_id)
            ends += np.arange(1, len(ends) + 1)
            yield pa.RecordBatch.from_pydict(
                {
                    "shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "block": pa.array([block], pa.int32()),
                    "start": pa.array([start], pa.int64()),
                    "n_tokens": pa.array([len(ids)], pa.int64()),
                    "width": pa.array([width], pa.int32()),
                    "doc_ids": pa.array([rows.column("doc_id").to_pylist()], pa.list_(rows.schema.field("doc_id").type)),
                    "ends": pa.array([ends], pa.list_(pa.int64())),
                    "ids": pa.array([pack(ids, width)], pa.binary()),
                }
            )
            start += len(ids)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    target = path or new_path(docs.sparkSession, "tables", "token_files")
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(
        blocks,
        f"shard int, block int, start bigint, n_tokens bigint, width int, doc_ids array<{id_type}>, "
        "ends array<bigint>, ids binary",
    ).write.mode("errorifexists").parquet(target)
    return target


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files back, one row per document.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` with the end id,
    and ``ids_crc32``, the CRC-32 of its ids as little-endian unsigned 32-bit integers.
    """
    files = spark.read.parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch.column(name)[row] for name in batch.schema.names}
                ends = np.array(block["ends"].values)
                starts = np.concatenate(([0], ends[:-1]))
                ids = unpack(block["ids"].as_py(), block["width"].as_py(), 0, block["n_tokens"].as_py())
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts, ends, strict=True)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": block["doc_ids"].values,
                        "shard": pa.array(np.full(len(ends), block["shard"].as_py()), pa.int32()),
                        "start": pa.array(starts + block["start"].as_py(), pa.int64()),
                        "n_tokens": pa.array(ends - starts, pa.int64()),
                        "ids_crc32": pa.array(sums, pa.int64()),
                    }
                )

    id_type = files.schema["doc_ids"].dataType.elementType.simpleString()
    found = files.mapInArrow(documents, f"doc_id {id_type}, shard int, start bigint, n_tokens bigint, ids_crc32 bigint")
    # One row per written partition, so the running sum over shards stays short.
    earlier = Window.partitionBy(F.lit(0)).orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = files.groupBy("shard").agg(F.sum("n_tokens").alias("size")).select(
        "shard", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before")
    )
    return found.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"
    )
