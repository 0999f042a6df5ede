"""The corpus operators on small texts made up for the test, against plain Python."""

import hashlib
import os
import re
import string
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from statline.llm import (
    decontaminate,
    exact_dedup,
    language_model,
    line_dedup,
    mixing,
    near_dedup,
    token_counts,
    token_files,
    toxicity,
    url_filter,
)
from statline.llm.fm_index import FMIndex

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
MENU = "Home | About | Contact | Imprint | Privacy | Terms"
BASE = " ".join(f"w{i}" for i in range(120))
TEXTS = [
    None, "", " \n\t ", "one", "One TWO\nthree", MENU, BASE, BASE, BASE.replace("w60", "x60"), BASE.replace("w5 ", "y5 ").upper(),
    *[f"{MENU}\npage {i} é ñ 漢字  double\r\nspace <|endoftext|> isn't it, no?" for i in range(6)],
    "  " + MENU.upper() + "\t\nlast", "é" * 45, "a b " * 30_000, "x" * 5_000, "1²5 ½, a!b\u00a0\u2003c",
]
SCHEMA = "doc_id bigint, text string, source string, size int, spans string, `key` string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "a", "b", "é"][i % 4], 7, "mine", None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def by_id(df):
    rows = {r["doc_id"]: r for r in df.collect()}
    assert sorted(rows) == list(range(len(TEXTS)))
    return rows


def test_mix_meets_targets(docs):
    mix = by_id(mixing.mix_sources(docs, mixing.cycled_weights(3, 1, 2), block_words=4))
    for i, text in enumerate(TEXTS):
        assert mix[i]["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        assert 0 <= mix[i]["taken"] <= 2 * mix[i]["size"]
    sources = {r["source"]: r for r in mix.values()}
    total = sum(r["size"] for r in mix.values())
    assert sum(r["target"] for r in sources.values()) == pytest.approx(min(1.5 * total, 2 * total))
    for name, row in sources.items():
        taken = sum(r["taken"] for r in mix.values() if r["source"] == name)
        assert abs(taken - row["target"]) <= 8
    copies = mixing.mixed_documents(docs, mixing.mix_sources(docs, mixing.cycled_weights(3, 1, 2)))
    assert copies.columns == docs.columns


def test_apportion_equals_highest_quotients(spark):
    votes = [53.0, 24.0, 23.0, 0.0, 900.5, 1.0]
    parties = spark.createDataFrame([(i, v, 37) for i, v in enumerate(votes)], "party int, votes double, seats bigint")
    won = {r["party"]: r["won"] for r in mixing.apportion(parties, [], "votes", "seats", "won").collect()}
    quotients = sorted(((v / (2 * k + 1), i) for i, v in enumerate(votes) for k in range(37)), reverse=True)[:37]
    assert won == {i: sum(p == i for _, p in quotients) for i in range(len(votes))}


def test_exact_groups(docs):
    found = by_id(exact_dedup.exact_groups(docs, "largest"))
    for i, text in enumerate(TEXTS):
        same = [j for j, other in enumerate(TEXTS) if (other or "") == (text or "")]
        row = found[i]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (max(same), len(same), i == max(same))
        assert row["text_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_tokens_and_files(spark, docs, tokenizer):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer)
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    counts = by_id(token_counts.count_tokens(docs, tokenizer, limit=10))
    stored = by_id(token_files.read_token_files(spark, token_files.write_token_files(docs, tokenizer)))
    start = 0
    for i, expected in enumerate(ids):
        assert (counts[i]["n_tokens"], counts[i]["over_limit"]) == (len(expected), len(expected) > 10)
        whole = np.array([*expected, 0], "<u4")
        assert tuple(stored[i])[1:] == (start, len(whole), zlib.crc32(whole.tobytes()))
        start += len(whole)


@pytest.mark.parametrize("width", [1, 7, 16, 17, 32])
def test_packing_round_trip(width):
    ids = np.random.default_rng(width).integers(0, 2**width, 333)
    packed = token_files.pack(ids, width)
    assert len(packed) == -(-333 * width // 8)
    assert (token_files.unpack(packed, width, 29, 300) == ids[29:300]).all()


def test_index_finds_every_occurrence():
    draw = np.random.default_rng(5)
    symbols = draw.integers(0, 4, 300)
    symbols[-1] = 0
    phrases = sorted({tuple(draw.integers(1, 4, 3).tolist()) for _ in range(20)})
    number, at = FMIndex(symbols, 5).find(np.array(phrases), np.full(len(phrases), 3))
    expected = [(i, j) for i, p in enumerate(phrases) for j in range(298) if tuple(symbols[j : j + 3]) == p]
    assert sorted(zip(number.tolist(), at.tolist(), strict=True)) == expected


def test_leaks(spark, docs):
    items = [(1, BASE[:60]), (2, "three"), (None, "one"), (3, None), (4, ""), (5, "nowhere to be found"), (2, "three")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = by_id(decontaminate.find_leaks(docs, benchmark))
    assert [tuple(s) for s in found[6]["spans"]] == [(0, len(BASE[:60].split()) - 1)] and found[6]["items"] == ["1"]
    assert found[4]["items"] == ["2"] and [tuple(s) for s in found[4]["spans"]] == [(0, 1), (2, 3)]
    assert found[3]["items"] == [] and [tuple(s) for s in found[3]["spans"]] == [(0, 1)]
    assert all(not found[i]["spans"] for i in (0, 1, 2, 5, 12))
    clean = decontaminate.remove_leaks(decontaminate.find_leaks(docs.select("doc_id", "text"), benchmark))
    assert decontaminate.find_leaks(clean, benchmark).where("size(spans) > 0").count() == 0


def test_common_lines(docs):
    key = lambda line: line.strip(" \t\n\v\f\r").translate(LOWER)
    holders = defaultdict(set)
    for i, text in enumerate(TEXTS):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    found = by_id(line_dedup.drop_common_lines(docs))
    for i, text in enumerate(TEXTS):
        lines = (text or "").split("\n")
        stays = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        assert (found[i]["text"], found[i]["n_lines"], found[i]["n_dropped"]) == ("\n".join(stays), len(lines), len(lines) - len(stays))


def test_near_groups(docs):
    sets = []
    for text in TEXTS:
        words = (text or "").translate(LOWER).encode().split()
        n = min(3, len(words))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set())
    root = list(range(len(TEXTS)))
    for _ in TEXTS:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    found = by_id(near_dedup.near_groups(docs, 3, 85))
    assert [(r["n_shingles"], r["component_id"]) for _, r in sorted(found.items())] == [(len(s), r) for s, r in zip(sets, root, strict=True)]


@pytest.mark.parametrize("block_texts", [40, 2_000])
def test_near_groups_without_the_original(spark, monkeypatch, block_texts):
    """Texts made up for the test: copies of one that is missing, each with four other words."""
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", block_texts)
    draw, texts = np.random.default_rng(8), []
    for i in range(300):
        words = [f"w{j}" for j in range(200)]
        for at in draw.choice(200, 4, replace=False):
            words[at] = f"new{i}x{at}"
        texts.append(words)
    sets = [{tuple(t[i : i + 3]) for i in range(198)} for t in texts]
    root = list(range(300))
    for i, a in enumerate(sets):
        for j in range(i):
            if root[i] != root[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_dedup.near_groups(docs, 3, 85).collect()}
    assert len(set(root)) > 1 and [found[i] for i in range(300)] == root


def test_url_verdicts(spark):
    rules = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
    urls = [None, "", "no scheme", "http://", "http://a.NET", "http://a.net/", "https://x.example.net/en/1?q#f", "http://example.net/en",
            "http://notexample.com/de/x", "http://www.example.com/de/x", "ftp://b.org/fr/", "http://b.org?x=/fr/", "http://net/a://b.org/fr/",
            *[f"http://h{i}.{t}/{p}/" for i in range(40) for t in ("net", "org", "com") for p in ("en", "fr")]]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    found = {r["page_id"]: r for r in url_filter.judge_urls(pages, spark.createDataFrame(rules, "rule string, verdict string")).collect()}
    for i, url in enumerate(urls):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = host.translate(LOWER)
        fits = [(len(r), r, v) for r, v in rules for h, p in [r.split("/", 1)] if ("." + host).endswith("." + h) and path.startswith("/" + p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert tuple(found[i]) == (i, host, path, rule, verdict)


def test_language_model(docs):
    found = by_id(language_model.score_texts(docs, F.col("doc_id") % 5 == 3))
    counts = defaultdict(int)
    words = [(t or "").translate(LOWER).encode().split() + [b""] for t in TEXTS]
    for i, own in enumerate(words):
        for w in own if i % 5 != 3 else ():
            counts[w] += 1
    total, distinct = sum(counts.values()), len(counts)
    for i, own in enumerate(words):
        row = found[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        assert row["base_score"] == pytest.approx(sum(np.log10((counts.get(w, 0) + 1) / (total + distinct + 1)) for w in own))
        assert row["score"] < 0


def test_toxicity_learns(spark):
    rows = [(i, f"text number{i % 17} about things " + ("you zorgling" if i % 5 == 0 else "fine day")) for i in range(200)]
    texts = spark.createDataFrame([*rows, (200, None), (201, "a zorglings word"), (202, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([*[(i, int(i % 5 == 0)) for i in range(150)], (150, None)], "doc_id bigint, toxic int")
    found = {r["doc_id"]: r["toxicity"] for r in toxicity.score_toxicity(texts, toxicity.fit_toxicity(texts, labels)).collect()}
    assert all((found[i] >= 0.3) == (i % 5 == 0) for i in range(150, 200))
    assert found[201] >= 0.3 and 0 <= found[200] == found[202] < 0.3


def test_empty_tables(spark, docs, tokenizer):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    rules = spark.createDataFrame([], "rule string, verdict string")
    pages = spark.createDataFrame([], "page_id bigint, url string")
    for result in (
        mixing.mix_sources(none, mixing.cycled_weights(1)), exact_dedup.exact_groups(none), near_dedup.near_groups(none),
        token_files.read_token_files(spark, token_files.write_token_files(none, tokenizer)), token_counts.count_tokens(none, tokenizer),
        decontaminate.find_leaks(none, items), line_dedup.drop_common_lines(none), url_filter.judge_urls(pages, rules),
        language_model.score_texts(none, F.lit(False)), toxicity.score_toxicity(none, toxicity.fit_toxicity(none, labels)),
    ):
        assert result.count() == 0
    assert decontaminate.find_leaks(docs, items).where("size(spans) > 0").count() == 0
