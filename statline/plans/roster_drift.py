"""Whether delivered roster rows still look like the stat table that the salary models learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.functions.columns import is_missing
from statline.operators import drift
from statline.plans.hitters import STAT_COLUMNS, records
from statline.session import cached, write_table
from statline.sources import roster
from statline.sources.tables import read_table


def utc_month(time: Column) -> Column:
    """The first day of a timestamp's calendar month in UTC, whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))
    return F.trunc(day, "MM")


def roster_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of arrival and stat column: missing shares, and the distance of the values from the loaded ones."""
    lines = roster.classify_lines(read_table(spark, tables_dir, "roster_lines"))
    # Written before the filter: with it, the parse would be one expression too large for generated code.
    parsed = lines.select("kind", utc_month(F.col("received_at")).alias("month"), *STAT_COLUMNS)
    delivered = write_table(parsed, "parsed_roster_lines").where(F.col("kind") == "accepted").drop("kind")
    with cached(records(spark, tables_dir, STAT_COLUMNS)) as loaded:
        shares = loaded.agg(*[F.avg(is_missing(loaded, c).cast("double")).alias(c) for c in STAT_COLUMNS]).first()
        distances = drift.distribution_distances(delivered, loaded, STAT_COLUMNS, "month")
    loaded_share = F.lit(None).cast("double")
    for c in STAT_COLUMNS:
        loaded_share = F.when(F.col("column") == c, F.lit(shares[c])).otherwise(loaded_share)
    return (
        drift.missing_shares(delivered, STAT_COLUMNS, "month")
        .withColumn("loaded_missing_share", loaded_share)
        .join(distances, ["month", "column"], "left")
        .select("month", "column", "n_rows", "missing_share", "loaded_missing_share", "distance")
    )
