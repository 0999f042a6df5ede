"""Exact de-duplication: a 128-bit content hash groups the texts, their bytes decide.

Grouping by hash and text together compares the bytes inside a hash group, so texts that merely
collide never meet. Copies collapse inside each task before the shuffle, so a text that a third of
the documents share costs one row per task. Documents then look up their group by hash and
SHA-256 digest; no text moves in that join, and adaptive execution splits a large group's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exact_groups(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """The group of equal texts of every document, and which one stays.

    ``docs`` needs ``doc_id`` and ``text``. ``keep`` is ``smallest`` or ``largest``, the id that
    stays in each group. Null counts as an empty text, and empty texts are equal. Returns one row
    per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    pick = F.min if keep == "smallest" else F.max
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    digests = [F.unhex(F.md5("text")).alias("hash"), F.sha2("text", 256).alias("text_sha256")]
    groups = (
        texts.groupBy(digests[0], "text")
        .agg(pick("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
        .select("hash", digests[1], "keep_id", "group_size")
    )
    return (
        texts.select("doc_id", *digests)
        .join(groups, ["hash", "text_sha256"], "left")
        .select(
            "doc_id",
            F.coalesce("keep_id", "doc_id").alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
            F.coalesce("keep_id", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"),
            "text_sha256",
        )
    )
