"""The loaded stat table made fit for use: standard codes, and impossible rows set apart with their problems."""

from __future__ import annotations

from functools import reduce
from operator import or_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.functions.columns import col, one_per_key
from statline.plans.hitters import COUNT_COLUMNS, KEY, seasons
from statline.session import new_path
from statline.sources.tables import read_table

CODE_COLUMNS = ("team_code", "league", "division", "new_league")
# Season counts that a career total bounds; the total of ``hits`` is ``c_hits``, and so on.
CAREER_BOUND = ("at_bat", "hits", "hm_run", "runs", "rbi", "walks")


def standard_code(code: Column) -> Column:
    """A code without outer spaces and with a to z in upper case; null if nothing is left."""
    return F.nullif(F.translate(F.trim(code), ascii_lowercase, ascii_uppercase), F.lit(""))


def with_problems(records: DataFrame, clubs: DataFrame) -> DataFrame:
    """``records`` with standard codes and ``problems``, the list of what cannot be true of a row.

    A missing league or division is taken from the row's club. ``clubs`` has one row per ``team_code``. Missing counts
    are no problem, and a row without problems has an empty list.
    """
    known = clubs.select(
        F.col("team_code").alias("__club"), F.col("league").alias("__league"), F.col("division").alias("__division")
    )
    coded = records.withColumns({c: standard_code(col(c)) for c in CODE_COLUMNS})
    matched = coded.join(known, F.col("team_code") == F.col("__club"), "left")
    # A comparison with a missing count is null; a row has the problem only if one comparison is true.
    problems = {
        "unknown_club": F.col("team_code").isNotNull() & F.col("__club").isNull(),
        "negative_count": reduce(or_, [col(c) < 0 for c in COUNT_COLUMNS]),
        "season_above_career": reduce(or_, [col(c) > col(f"c_{c}") for c in CAREER_BOUND]),
    }
    return matched.withColumns(
        {
            "league": F.coalesce("league", "__league"),
            "division": F.coalesce("division", "__division"),
            "problems": F.array_compact(F.array(*[F.when(found, F.lit(name)) for name, found in problems.items()])),
        }
    ).drop("__club", "__league", "__division")


def write_by_trust(checked: DataFrame, path: str) -> DataFrame:
    """Write ``checked`` to ``path``, a new folder, and read it back.

    Rows without problems go to its part ``trusted=true`` with all their columns, the others to the quarantine
    ``trusted=false``. Both come from one pass over the rows.
    """
    parted = checked.withColumn("trusted", F.size("problems") == 0)
    parted.write.mode("errorifexists").partitionBy("trusted").parquet(path)
    return checked.sparkSession.read.schema(parted.schema).parquet(path)


def trusted_player_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record: its standard codes and its problems. The trusted rows and the quarantine are written."""
    checked = with_problems(one_per_key(seasons(spark, tables_dir), KEY), read_table(spark, tables_dir, "teams"))
    written = write_by_trust(checked, new_path(spark, "tables", "trusted_player_seasons"))
    return written.select(KEY, *CODE_COLUMNS, "problems")
