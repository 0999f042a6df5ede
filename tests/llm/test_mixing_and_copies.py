"""Mixing and near-duplicates where rows tie, repeat or lack an id."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from statline.llm import mixing, near_dedup


def texts_of_equal_size(spark, partitions):
    """Made-up documents whose sources and shards tie everywhere, null among the sources."""
    rows = [(i, " ".join(["word"] * 40), [None, "a", "b", "c"][i % 4]) for i in range(2_000)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string").repartition(partitions)


def test_mix_does_not_depend_on_the_layout(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    found = []
    try:
        for partitions in (3, 4, 11):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            mix = mixing.mix_sources(texts_of_equal_size(spark, partitions), mixing.cycled_weights(3, 1, 2))
            found.append(sorted(map(tuple, mix.select("doc_id", "taken", "target").collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1] == found[2]


def test_mixed_corpus_has_whole_documents_near_the_targets(spark):
    rng = random.Random(1)
    rows = [(i, f"doc{i} " + "x " * rng.choice([3, 30, 300]), rng.choice("abc"), i) for i in range(3_000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, copies int").repartition(4)
    mix = mixing.mix_sources(docs, mixing.cycled_weights(3, 1, 2))
    mixed = mixing.mixed_documents(docs, mix)
    assert mixed.columns == docs.columns
    whole = {r[0]: tuple(r) for r in docs.collect()}
    taken = mixed.collect()
    assert all(tuple(r) == whole[r["doc_id"]] for r in taken)
    for source, target in mix.select("source", "target").distinct().collect():
        words = sum(len(r["text"].split()) for r in taken if r["source"] == source)
        assert abs(words - target) < 1_000 + 0.002 * target


def test_mixed_corpus_of_repeated_and_nameless_rows(spark):
    rows = [(1, "a b c", "s")] * 3 + [(None, "d e", "s")] * 2 + [(2, None, "t"), (3, "", "t")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = mixing.mixed_documents(docs, mixing.mix_sources(docs, mixing.cycled_weights(1), share=2.0))
    assert sorted(map(tuple, mixed.collect()), key=str) == sorted(rows[:5] * 2, key=str)


def test_near_duplicates_with_missing_and_repeated_ids(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(None, text), (5, text), (7, text + " end"), (7, text + " end"), (3, "something else"), (3, "something else"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = near_dedup.near_groups(docs)
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in found.collect()) == [
        (0, 0, True), (0, 0, True), (3, 3, True), (3, 3, True), (5, 5, True), (7, 5, False), (7, 5, False)
    ]
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.where(F.col("doc_id") == 7).count() == 0 and kept.count() == 5
