"""Continuous ingest of delivered roster lines, exactly once across stops and restarts.

Lines arrive as Parquet files in a landing folder. The stream drops exact repeats of a
(file_name, line_no) with state kept in the checkpoint (no lateness cut-off, so the state keeps
every key; use the RocksDB state store provider for large volumes). Whether a file is headed is
decided by its line 1, which may arrive in a later micro-batch than other lines of the file, so
each micro-batch:

1. records the header flag of every file whose line 1 it holds (``_files/batch=N``);
2. classifies the lines (its own and those still pending) of files whose flag is known, with the
   flags of all batches so far, into ``batch=N`` (accepted rows, rejects with their reason);
3. keeps the lines of files whose line 1 has not arrived in ``_pending/batch=N``.

A replay of micro-batch N after a failure reads the same inputs and rewrites only the stream's
own folders of batch N, so every accepted row is written exactly once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from statline.sources import roster

ROSTER_SCHEMA = "file_name string, line_no int, line string, received_at timestamp"
HEADER_SCHEMA = "file_name string, has_header boolean"


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or no rows if nothing was written there yet; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def start_roster_ingest(
    spark: SparkSession,
    landing_glob: str,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops once the landed files are done."""
    lines = spark.readStream.schema(ROSTER_SCHEMA).parquet(landing_glob)
    unique = lines.dropDuplicates(["file_name", "line_no"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = batch.select("file_name", "line_no", "line", "received_at").persist()
        pending = _read_or_empty(session, f"{out_dir}/_pending/batch={batch_id - 1}", ROSTER_SCHEMA)
        waiting = batch.unionByName(pending).persist()
        new_flags = roster.headed_files(batch)
        # Only a replay of this same micro-batch (after a failure before its commit) finds its
        # folders already there; it then rewrites the stream's own output of that batch.
        new_flags.write.mode("overwrite").parquet(f"{out_dir}/_files/batch={batch_id}")
        flags = _read_or_empty(session, f"{out_dir}/_files", HEADER_SCHEMA + ", batch int").where(
            F.col("batch") <= batch_id
        ).select("file_name", "has_header")
        ready = waiting.join(flags.select("file_name"), "file_name", "left_semi")
        later = waiting.join(flags.select("file_name"), "file_name", "left_anti")
        roster.classify_lines(ready, flags).write.mode("overwrite").partitionBy("kind").parquet(
            f"{out_dir}/batch={batch_id}"
        )
        later.write.mode("overwrite").parquet(f"{out_dir}/_pending/batch={batch_id}")
        waiting.unpersist()
        batch.unpersist()

    writer = unique.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_roster_ingest(spark: SparkSession, landing_glob: str, out_dir: str, checkpoint_dir: str) -> None:
    """Process everything landed so far, then stop (a restart resumes from the checkpoint)."""
    query = start_roster_ingest(spark, landing_glob, out_dir, checkpoint_dir, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingested_tables(
    spark: SparkSession, out_dir: str, final: bool = True
) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejected lines) written by the stream so far.

    With ``final``, lines still waiting for their file's line 1 are reported as rejects of a file
    without a header, as when the whole input has been read and that line never came.
    """
    # Folders starting with an underscore (flags, pending lines) are skipped by the reader.
    written = spark.read.parquet(out_dir)
    accepted, rejected = roster.accepted_rows(written), roster.rejected_lines(written)
    if final:
        latest = _read_or_empty(spark, f"{out_dir}/_pending", ROSTER_SCHEMA + ", batch int")
        last = latest.agg(F.max("batch")).first()[0]
        if last is not None:
            left = latest.where(F.col("batch") == last).drop("batch")
            no_flags = spark.createDataFrame([], HEADER_SCHEMA)
            rejected = rejected.unionByName(roster.rejected_lines(roster.classify_lines(left, no_flags)))
    return accepted, rejected
