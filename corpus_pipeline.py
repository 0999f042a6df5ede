"""A training corpus from raw documents: filter, de-duplicate, decontaminate, mix and write token ids.

Each stage takes the documents that the stage before it left, as a table read back from Parquet, so a
run can resume from any stage and a lost executor re-reads files instead of recomputing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statline.llm import decontaminate, mixing, near_dedup, token_files, toxicity
from statline.llm.queries import tokenizer_path
from statline.session import write_table
from statline.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on ``labels``, does not reject."""
    return toxicity.drop_toxic(docs, read_table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with passages of ``benchmark`` cut out."""
    return decontaminate.remove_leaks(decontaminate.find_leaks(docs, read_table(spark, tables_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The corpus with all sources at equal weight and as many words as before, as far as they have them.

    A document taken twice is two rows.
    """
    mix = mixing.mix_sources(docs, mixing.cycled_weights(1), share=1.0)
    return mixing.mixed_documents(docs, mix)


def write_token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token-ID files of the corpus; returns where each document stands in them."""
    return token_files.read_token_files(spark, token_files.write_token_files(docs, tokenizer_path()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmarks),
    ("source_mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, each one's result written and read back."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, tables_dir), f"corpus_{name}")
    return docs
