"""Per-league record counts and mean salary kept up to date as stat rows are loaded.

The stream drops repeated ``record_id`` values with state in the checkpoint (no watermark: late
rows are always counted, so every key stays in the state; use the RocksDB provider for large
volumes), then keeps a running aggregate per stored league value. Each micro-batch writes the
complete, current result to its own folder, so the newest folder is the answer and a replayed
batch rewrites the same folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def start_league_stream(
    spark: SparkSession,
    landing_glob: str,
    schema: str,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    rows = spark.readStream.schema(schema).parquet(landing_glob)
    unique = rows.dropDuplicates(["record_id"])
    salary = F.nanvl(F.col("salary"), F.lit(None).cast("double"))
    agg = (
        unique.where(F.col("league").isNotNull())
        .groupBy("league")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count(salary).alias("n_salary"),
            F.sum(salary).alias("sum_salary"),
        )
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Only a replay of this same micro-batch (after a failure before its commit) finds the
        # folder already there; it then rewrites the stream's own output of that batch.
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id:012d}")

    writer = agg.writeStream.outputMode("complete").foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_league_stream(
    spark: SparkSession, landing_glob: str, schema: str, out_dir: str, checkpoint_dir: str
) -> None:
    query = start_league_stream(spark, landing_glob, schema, out_dir, checkpoint_dir, True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def current_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest complete result: league, n_records, n_salary, mean_salary."""
    written = spark.read.parquet(out_dir)
    latest = written.agg(F.max("batch")).first()[0]
    return written.where(F.col("batch") == latest).select(
        "league",
        "n_records",
        "n_salary",
        F.try_divide(F.col("sum_salary"), F.col("n_salary")).alias("mean_salary"),
    )
