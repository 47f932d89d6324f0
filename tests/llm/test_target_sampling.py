"""Scores and draws against a plain computation."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

from segmentkit.llm.target_sampling import documents_like_benchmark, draw_like, gram_buckets


def features(text):
    own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return own, [zlib.crc32(" ".join(own[k:k + n]).encode()) % 10000 for n in (1, 2, 3) for k in range(len(own) - n + 1)]


def plain_draw(documents, target):
    corpus, wanted = (Counter(b for t in texts for b in features(t)[1]) for texts in ([t for _, t in documents], target))
    s, t = sum(corpus.values()), sum(wanted.values())
    rows = []
    for doc, text in documents:
        own, buckets = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (s + 10000) / ((corpus[b] + 1) * (t + 10000)))) for b in buckets)
        h = int(hashlib.sha256(f"42:{doc}".encode()).hexdigest()[:8], 16)
        rows.append([doc, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, len(own)])
    able = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, r in enumerate(able[:5 * len(able) // 100], 1):
        r[4] = rank
    return sorted(tuple(r[:5]) for r in rows)


def test_draw_from_the_table(spark, tables):
    documents, items = (spark.read.parquet(f"{tables['sf0.01']}/{t}.parquet").toPandas() for t in ("documents", "benchmark"))
    got = documents_like_benchmark(spark, tables["sf0.01"]).collect()
    assert sorted(map(tuple, got)) == plain_draw(list(zip(documents["doc_id"], documents["text"])), list(items["text"]))


def test_long_texts_are_scanned_whole():
    text = "Ab-é x9, " * 300 + "ß" * 400 + " end"
    own, buckets = features(text)
    for piece in (1, 7, 100, 1 << 20):
        got, n = gram_buckets(text.encode(), piece)
        assert (sorted(got.tolist()), n) == (sorted(buckets), len(own))


def test_odd_rows_and_empty_tables(spark):
    long = "word " * 30
    documents = spark.createDataFrame([(1, long, 7), (1, long, 7), (None, long, 7), (2, None, 7), (3, "", 7)], "doc_id long, text string, rank int")
    target = spark.createDataFrame([(None,), ("word",)], "text string")
    got = draw_like(documents, target, 50).collect()
    assert sorted((r["doc_id"] or 0, r["n_features"], r["score"] is None, r["rank"] or 0) for r in got) == [
        (0, 87, True, 0), (1, 87, False, 0), (1, 87, False, 1), (2, 0, False, 0), (3, 0, False, 0)]
    assert draw_like(documents.limit(0), target).collect() == []
    assert len(draw_like(documents, target.limit(0)).collect()) == 5
