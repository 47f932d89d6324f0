"""The whole pipeline on a few texts made up for the test."""

from __future__ import annotations

import random

from corpus_pipeline import run


def test_stages_take_effect(spark, tmp_path):
    rnd = random.Random(11)
    texts = [" ".join(f"word{rnd.randrange(5000)}" for _ in range(120)) for _ in range(12)]
    texts += [texts[0], texts[1] + " " + texts[2][:400], "too short", None, "again and again " * 60]
    rows = [(i, t, "en", f"src{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    got = run(spark, str(tmp_path)).collect()
    assert got and {r["doc_id"] for r in got} <= {*range(12), 13}
    assert all(r["text"] == texts[r["doc_id"]] for r in got if r["doc_id"] < 12)
    assert all(len(r["text"]) < 100 for r in got if r["doc_id"] == 13)
    assert all(len(r["ids"]) >= 4 and r["decoded"] for r in got if r["text"])
