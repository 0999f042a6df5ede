"""The corpus jobs and the pipeline on the small test tables, against plain Python."""

from __future__ import annotations

import hashlib
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from statline.llm import near_dedup, queries, toxicity
from statline.session import write_table
from statline.sources.tables import read_table
from tests.conftest import data_dir
from tests.llm import test_collocations, test_lexical_search

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@pytest.fixture(scope="module")
def texts(spark):
    return {r["doc_id"]: r["text"] for r in read_table(spark, data_dir("odd"), "documents").collect()}


@pytest.fixture(scope="module")
def items(spark):
    return [tuple(r) for r in read_table(spark, data_dir("odd"), "benchmark").select("item_id", "text").collect()]


def test_benchmark_leaks(spark, texts, items):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    windows: dict[tuple, set] = {}
    for item, text in items:
        words = split(text)
        for i in range(max(len(words) - 9, 1) if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(item)
    lengths = {len(w) for w in windows}
    leaks = 0
    for r in queries.benchmark_leaks(spark, data_dir("odd")).collect():
        words, hit, found = split(texts[r["doc_id"]]), set(), set()
        for size in lengths:
            for i in range(len(words) - size + 1):
                owners = windows.get(tuple(words[i : i + size]))
                if owners:
                    hit.update(range(i, i + size))
                    found |= owners
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        assert tuple(r) == (r["doc_id"], len(words), len(hit), len(found), digest, bool(hit))
        leaks += bool(hit)
    assert leaks


def test_kept_by_quality(spark, texts):
    found = queries.kept_by_quality(spark, data_dir("odd")).collect()
    assert len(found) == len(texts)
    for r in found:
        text = texts[r["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(runs)
        repeated = {p for i, run in enumerate(runs) if often[run] > 1 for p in (i, i + 1, i + 2)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert tuple(r)[1:7] == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed,
        )
        assert not (failed and r["kept"])


def test_benchmark_search(spark, texts, items):
    found = sorted(map(tuple, queries.benchmark_search(spark, data_dir("odd")).collect()))
    assert found == sorted(test_lexical_search.brute_force(list(texts.items()), items, 10))


def test_phrase_collocations(spark):
    rows = read_table(spark, data_dir("odd"), "documents").select("text", "lang").collect()
    found = sorted(map(tuple, queries.phrase_collocations(spark, data_dir("odd")).collect()))
    assert found and found == test_collocations.brute_force([tuple(r) for r in rows], 100, 5, 2000)


def test_toxicity_learns_what_only_pairs_tell(spark):
    """Made-up texts: a text is toxic if an insult word meets a group word, neither of which is alone."""
    first, second = ["insult", "praise"], ["groupname", "weather"]
    rows = [
        (i, f"{first[i % 2]} filler{i % 13} {second[i // 2 % 2]} more{i % 7}", int(i % 4 == 0)) for i in range(1_200)
    ]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id bigint, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id bigint, toxic int")
    model = toxicity.fit_toxicity(docs, labels, usable=F.col("doc_id") < 1_000)
    held = {r["doc_id"]: r["toxicity"] for r in toxicity.score_toxicity(docs, model).where("doc_id >= 1000").collect()}
    assert all((held[i] >= 0.3) == bool(toxic) for i, _, toxic in rows if i in held)


def test_pipeline_accounts_for_every_document(spark):
    """Each stage drops only what it is there to drop, on tables with nulls and repeated rows."""
    path = data_dir("odd")
    docs = read_table(spark, path, "documents")
    before = {r["doc_id"]: r["text"] for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = write_table(stage(spark, docs, path), f"test_{name}")
        assert after.columns == docs.columns
        rows = after.collect()
        found = {r["doc_id"]: r["text"] for r in rows}
        assert found.keys() <= before.keys() and len(found) > 0.5 * len(before)
        gone = before.keys() - found.keys()
        if name == "near_duplicates":
            kept = {r["doc_id"] for r in near_dedup.near_groups(docs).where("kept").collect()}
            assert found.keys() == kept
        elif name == "decontamination":
            assert len(gone) < 10 and all(len((before[i] or "").split()) < 200 for i in gone)
        elif name == "source_mixing":
            assert all(found[i] == before[i] for i in found) and len(rows) <= 2 * len(before)
        else:
            assert all(found[i] == before[i] for i in found)
        docs, before = after, found
    ids = corpus_pipeline.STAGES[-1][1](spark, docs, path).orderBy("start").collect()
    assert len(ids) == docs.count()
    assert [r["start"] for r in ids[1:]] == [r["start"] + r["n_tokens"] for r in ids[:-1]]
