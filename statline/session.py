"""Shared storage for materialized tables and checkpoints.

Jobs that must write a table, or cut a long lineage, write under the folder the cluster names in
``spark.checkpoint.dir``, which the session must be started with.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints, from ``spark.checkpoint.dir``."""
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF)
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set: start the session with it, naming a folder that the "
            "driver and all executors share"
        )
    return path.rstrip("/")


def new_path(spark: SparkSession, kind: str, name: str) -> str:
    """A fresh, unique folder under the shared folder, e.g. ``<dir>/tables/<name>/<uuid>``."""
    return f"{shared_dir(spark)}/{kind}/{name}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet (to ``path``, which must not exist, or a fresh shared folder) and
    read it back.

    Reading back cuts the lineage, so later steps start from the written files and an executor
    loss re-reads them instead of recomputing the whole plan.
    """
    spark = df.sparkSession
    target = path or new_path(spark, "tables", name)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` into the shared folder (never a local checkpoint)."""
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_dir(spark)}/rdd")
    return df.checkpoint(eager=True)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Keep ``df`` in executor memory (spilling to disk) while several passes read it.

    Used where fitting statistics needs a few aggregates over the same de-duplicated rows;
    a lost executor's blocks are recomputed from the lineage. Released on exit, after which
    any remaining lazy result recomputes from the source.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield kept
    finally:
        kept.unpersist()
