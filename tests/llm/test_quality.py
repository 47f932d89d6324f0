"""Quality counts against a plain count, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from segmentkit.llm.quality import keep_good, quality_verdicts

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if x.strip("\x20\x09\x0a\x0b\x0c\x0d")]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_counts_and_verdicts(spark):
    rnd = random.Random(1)
    texts = [None, "", "\n", " a", "a\na\n a\r\na", "a b c a b c", "é ü # é ü", "x" * 3_000_000]
    texts += ["".join(rnd.choices(["a", "b", "é", " ", "\n", "#"], k=rnd.randrange(90))) for _ in range(300)]
    clean = " ".join(f"word{i}" for i in range(200))
    texts += [clean, clean + "\n" + clean, "\n".join(["the same line again"] * 40), clean.replace(" ", "### ")]
    rows = [(i, t, "other") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    got = {r["doc_id"]: r for r in quality_verdicts(documents).collect()}
    for i, text, _ in rows:
        n_words, *_, repeated = want = plain_counts(text)
        assert tuple(got[i][c] for c in COUNTS) == want, text
        assert got[i]["base_failed"] == (n_words < 50 or 100 * repeated > 50 * n_words)
    assert [got[len(texts) - k]["kept"] for k in (4, 3, 2, 1)] == [True, False, False, False]
    kept = keep_good(documents)
    assert kept.columns == documents.columns and [r["text"] for r in kept.collect()] == [clean]
    assert quality_verdicts(documents.limit(0)).collect() == []
