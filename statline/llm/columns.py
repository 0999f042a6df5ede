"""SQL expressions and small helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"
BATCH_ROWS_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


def small_batches(spark: SparkSession, rows: int = 1_000) -> None:
    """Let the session hand texts to Python in batches of at most ``rows`` rows.

    Spark's default of 10,000 suits numbers; that many texts are tens of megabytes, held several times over
    by the executor and its Python workers. A smaller setting of the session stays.
    """
    if not 0 < int(spark.conf.get(BATCH_ROWS_CONF)) <= rows:
        spark.conf.set(BATCH_ROWS_CONF, str(rows))


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case; every other character stays as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut Arrow batches into runs of rows holding about ``max_bytes`` of text.

    Yields each run with its texts as UTF-8 bytes, null as empty. A longer text comes alone.
    """
    for batch in batches:
        texts = batch.column(column).cast(pa.binary())
        start, size = 0, 0
        for row, length in enumerate(pc.binary_length(texts).to_pylist()):
            size += length or 0
            if size >= max_bytes or row == batch.num_rows - 1:
                run = batch.slice(start, row + 1 - start)
                yield run, [t or b"" for t in texts.slice(start, row + 1 - start).to_pylist()]
                start, size = row + 1, 0
