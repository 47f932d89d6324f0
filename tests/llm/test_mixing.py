"""Targets against step-by-step sharing, and how near the mix comes to them."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from segmentkit.llm.mixing import mix_sources, pivotal_rounding, repeat_by_mix, source_targets


def plain_targets(sizes):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, free, left = {}, set(names), float(sum(sizes.values()))
    while free:
        share = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * share >= 3 * sizes[s]}
        for s in full or free:
            target[s] = 3 * sizes[s] if full else weight[s] * share
        left -= sum(target[s] for s in full)
        free = free - full if full else set()
    return target


def test_targets(spark):
    rnd = random.Random(7)
    for turn in range(4):
        sizes = {s: rnd.choice([0, 3, 50, 900, 20_000]) for s in ["b", "a", "é", "Z", "src10", "src2", None][:7 - turn]}
        table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        got = {r["source"]: r["target"] for r in source_targets(table).collect()}
        assert got == pytest.approx(plain_targets(sizes))


def test_mix_comes_near_its_targets_and_repeats(spark):
    rnd = random.Random(8)
    rows = [(i, "w " * int(rnd.paretovariate(1.2) * 10 % 3000), rnd.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)]
    rows += [(5000, None, "empty"), (5001, "", "empty"), (5002, "one word", "tiny"), (None, "x", "a")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("copies", F.lit(9)).withColumn("size", F.lit("x"))
    got = mix_sources(documents).collect()
    assert len(got) == len(rows)
    taken, target = defaultdict(int), {}
    source = {r[0]: r[2] for r in rows}
    for r in got:
        s = source[r["doc_id"]]
        assert 0 <= r["taken"] <= 3 * r["size"] and r["taken"] == r["copies"] * r["size"]
        taken[s], target[s] = taken[s] + r["taken"], r["target"]
    for s in target:
        assert abs(taken[s] - target[s]) <= max(0.005 * target[s], 2), (s, taken[s], target[s])
    again = mix_sources(documents.repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))
    repeated = repeat_by_mix(documents)
    assert repeated.columns == documents.columns
    assert repeated.count() == sum(r["copies"] for r in got)
    assert mix_sources(documents.limit(0)).collect() == []


def test_ids_that_are_missing_or_in_several_sources(spark):
    words = {"a": 2, "b": 3, "c": 4, None: 5}
    rows = [(i if i % 4 else None, "w " * n, s) for i in range(60) for s, n in words.items()]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    want = Counter()
    for r in mix_sources(documents).collect():
        want[r["doc_id"], r["size"]] += r["copies"]
    assert Counter((r["doc_id"], len(r["text"].split())) for r in repeat_by_mix(documents).collect()) == +want


def test_documents_left_over_by_many_small_blocks_draw_anew(spark):
    items = spark.range(60_000).select(
        F.lit(1).alias("source_no"), F.col("id").alias("doc_id"), F.when(F.col("id") % 10 == 0, 900).otherwise(F.col("id") % 30 + 1).cast("long").alias("size"), F.lit(0.3).alias("part"))
    chosen = pivotal_rounding(items, 10).join(items, ["source_no", "doc_id"])
    short, long = chosen.agg(F.count_if(F.col("size") < 900), F.count_if(F.col("size") == 900)).first()
    assert short / 54_000 == pytest.approx(0.3, abs=0.01) and long / 6_000 == pytest.approx(0.3, abs=0.02)
