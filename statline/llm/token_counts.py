"""Token counts of whole texts, encoded in Arrow batches that return lengths only."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statline.llm.columns import text_slices
from statline.llm.token_pieces import PieceEncoder, read_spec

#: Text encoded at once by a task, in bytes.
BATCH_BYTES = 1_000_000


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """Tokens of each text as the tokenizers library counts them for the ``.json`` file ``tokenizer``.

    ``docs`` needs ``doc_id`` and ``text``. Returns one row per input row: ``doc_id``, ``n_bytes``
    (UTF-8), ``n_tokens`` and ``over_limit``, whether there are more than ``limit``. No begin, end
    or padding tokens are added and nothing is cut off. Null and empty texts have 0 of both.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_spec(tokenizer))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = PieceEncoder(spec.value)
        for rows, texts in text_slices(batches, "text", BATCH_BYTES):
            counts = known.counts([t.decode("utf-8", "replace") for t in texts])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(map(len, texts), pa.int64()), pa.array(counts, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", "text").mapInArrow(count, f"doc_id {id_type}, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
