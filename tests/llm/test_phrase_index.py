"""Passages found through the index against a plain scan, on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from segmentkit.llm import phrase_index


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_matches(text, items, size):
    own, hit, names = words(text), set(), set()
    for name, passage in items:
        asked = words(passage)
        n = min(len(asked), size)
        phrases = {tuple(asked[k:k + n]) for k in range(len(asked) - n + 1)} if n else ()
        for k in range(len(own) - n + 1):
            if n and tuple(own[k:k + n]) in phrases:
                hit.update(range(k, k + n))
                names.add(str(name))
    return len(own), len(hit), sorted(names)


def made_up(rnd):
    """Items and texts over few words, so that phrases overlap, repeat and nearly occur."""
    pool = ["a", "The", "é", "ÉA", "x9", "end", "b", "c", "d"]
    items = [(k, " ".join(rnd.choices(pool, k=rnd.randrange(1, 14)))) for k in range(30)]
    items += [(30, None), (31, ""), (32, "..."), (3, "x9 end"), (33, items[5][1])]
    texts = []
    for _ in range(80):
        parts = [rnd.choice(items)[1] or "" if rnd.random() < 0.4 else "; ".join(rnd.choices(pool, k=rnd.randrange(0, 9))) for _ in range(rnd.randrange(5))]
        texts.append(rnd.choice([" ", "\n", "-"]).join(parts))
    return items, texts + [None, "", "...", "a " * 5000]


@pytest.mark.parametrize("segment, chunk", [(1 << 24, 1 << 20), (200, 50)])
def test_matches_a_plain_scan(spark, segment, chunk):
    items, texts = made_up(random.Random(3))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    asked = spark.createDataFrame(items, "item int, text string")
    got = {r["doc_id"]: r for r in phrase_index.phrase_matches(documents, asked, 6, 2, segment, chunk).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        r = got[k]
        assert (r["n_words"], r["n_hit"], r["items"]) == plain_matches(text, items, 6)
        assert set(r["items"]) <= set(r["near"])


def test_near_matches(spark):
    item = "one two three four five six seven eight nine ten"
    texts = [item, item.replace("four", "and four"), item.replace("three four", "four three"), item.replace("two", "2"), item.replace("five", "five a b c d")]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["items"], r["near"]) for r in phrase_index.phrase_matches(documents, spark.createDataFrame([("x", item)], "item string, text string")).collect()}
    assert got == {0: (["x"], ["x"]), 1: ([], ["x"]), 2: ([], ["x"]), 3: ([], []), 4: ([], [])}


def test_odd_rows_and_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b", "u"), (1, "a b", "u"), (None, "A-b", None)], "doc_id long, text string, items string")
    items = spark.createDataFrame([(None, "a b"), ("q", "b")], "item string, text string")
    got = phrase_index.phrase_matches(documents, items).collect()
    assert sorted((r["doc_id"] or 0, r["n_hit"], r["items"]) for r in got) == [(0, 2, ["q"]), (1, 2, ["q"]), (1, 2, ["q"])]
    assert [r["n_hit"] for r in phrase_index.phrase_matches(documents, items.limit(0)).collect()] == [0, 0, 0]
    assert phrase_index.phrase_matches(documents.limit(0), items).collect() == []


def test_contamination_of_the_table(spark, tables):
    documents, items = (spark.read.parquet(f"{tables['sf0.001']}/{t}.parquet").toPandas() for t in ("documents", "benchmark"))
    got = {r["doc_id"]: r for r in phrase_index.document_contamination(spark, tables["sf0.001"]).collect()}
    asked = list(zip(items["item_id"], items["text"]))
    assert len(got) == len(documents)
    for doc, text in zip(documents["doc_id"], documents["text"]):
        n, hit, names = plain_matches(text, asked, 10)
        r = got[doc]
        assert (r["n_words"], r["n_hit"], r["n_items"], r["contaminated"]) == (n, hit, len(names), hit > 0)
        assert r["items_sha256"] == hashlib.sha256(",".join(names).encode()).hexdigest()
    assert sum(r["contaminated"] for r in got.values()) > 0
