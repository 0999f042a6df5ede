"""The corpus jobs over a folder of tables, one function ``(spark, tables_dir) -> DataFrame`` each.

They read ``documents`` (``doc_id``, ``text``, ``source``), ``pages``, ``benchmark`` and ``labels``. Tokenizer files
come from the folder in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.llm import (
    collocations,
    decontaminate,
    exact_dedup,
    language_model,
    lexical_search,
    line_dedup,
    mixing,
    near_dedup,
    quality_rules,
    token_counts,
    token_files,
    toxicity,
    url_filter,
)
from statline.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
URL_RULES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)


def tokenizer_path(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(parts: int) -> Column:
    """Part of a document by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken of each document when sources weigh 3, 1, 2 in turn and give 150% of all words."""
    mix = mixing.mix_sources(read_table(spark, tables_dir, "documents"), mixing.cycled_weights(3, 1, 2))
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def packed_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token-ID files of all documents, read back: each document's place, length and checksum."""
    path = token_files.write_token_files(read_table(spark, tables_dir, "documents"), tokenizer_path())
    return token_files.read_token_files(spark, path)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages of ten words or more in each document."""
    found = decontaminate.find_leaks(
        read_table(spark, tables_dir, "documents").select("doc_id", "text"), read_table(spark, tables_dir, "benchmark")
    )
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["stop"] - s["start"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page's url by the longest matching rule of ``URL_RULES``."""
    rules = spark.createDataFrame(list(URL_RULES), "rule string, verdict string")
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), rules)


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of each document; one document in seven teaches nothing."""
    scored = language_model.score_texts(read_table(spark, tables_dir, "documents"), _fold(7) == 2)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of equal texts of each document; the largest id stays."""
    return exact_dedup.exact_groups(read_table(spark, tables_dir, "documents"), keep="largest")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 1024 tokens."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_path(), limit=1024)


def common_lines_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document after dropping lines of 40 characters or more that five documents share."""
    kept = line_dedup.drop_common_lines(read_table(spark, tables_dir, "documents"), min_chars=40, min_docs=5)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree by 85% or more."""
    return near_dedup.near_groups(read_table(spark, tables_dir, "documents"), length=3, percent=85)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document by a model fitted on three quarters of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, read_table(spark, tables_dir, "labels"), usable=_fold(4) != 2)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"),
    )


def kept_by_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of each document, and whether it is kept, with cut-offs proven on ``labels`` per language."""
    judged = quality_rules.judge_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
    )


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    return collocations.mine_collocations(read_table(spark, tables_dir, "documents"))
