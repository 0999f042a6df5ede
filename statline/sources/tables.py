"""Reading tables: Parquet tables by name and comma-separated files with ``NA`` as missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from statline.functions.columns import col


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """``<base_dir>/<name>.parquet``; projections and filters on it reach the Parquet scan."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def widen_integers(df: DataFrame) -> DataFrame:
    """Cast int, short and byte columns to bigint, the integer type of every count."""
    small = (T.IntegerType, T.ShortType, T.ByteType)
    return df.select(
        *[
            col(f.name).cast("bigint").alias(f.name) if isinstance(f.dataType, small) else col(f.name)
            for f in df.schema.fields
        ]
    )


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType | str | None = None
) -> DataFrame:
    """Comma-separated file(s) with a header each; fields that are empty or ``NA``, quoted or not, are null.

    Fields may be quoted; inside quotes, commas and line breaks are text, a doubled quote is one, and a backslash is
    itself. Spaces around text stay. With a ``schema``, its names must be those of the header, and a number that doesn't
    parse is null. Without one, types are inferred (an extra pass over the files) and integers widened to bigint.

    As a line break may lie inside a field, a file is read by one task: deliver large tables as many files.
    """
    reader = spark.read.options(
        header=True, multiLine=True, quote='"', escape='"', nullValue="NA", emptyValue="NA", enforceSchema=False
    )
    if schema is not None:
        return reader.schema(schema).csv(path)
    return widen_integers(reader.option("inferSchema", True).csv(path))
