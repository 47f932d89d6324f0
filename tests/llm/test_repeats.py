"""Removed repeats against a plain scan of all windows, on small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from segmentkit.llm import byte_repeats, word_repeats


def plain_removed(rows, size):
    """Which tokens of each (doc_id, tokens) are covered by a window that also starts earlier."""
    seen, gone = set(), {}
    for doc, tokens in sorted(rows, key=lambda r: r[0]):
        mask = [False] * len(tokens)
        for i in range(len(tokens) - size + 1):
            window = tuple(tokens[i:i + size])
            if window in seen:
                mask[i:i + size] = [True] * size
            seen.add(window)
        gone[doc] = mask
    return gone


def made_up_texts(rnd, pieces, joint, n=60):
    """Texts that share passages of many lengths, some whole copies, some runs of one token."""
    passages = [joint.join(rnd.choices(pieces, k=rnd.randrange(5, 60))) for _ in range(12)]
    texts = []
    for _ in range(n):
        parts = [rnd.choice(passages) if rnd.random() < 0.5 else joint.join(rnd.choices(pieces, k=rnd.randrange(1, 40)))
                 for _ in range(rnd.randrange(1, 8))]
        texts.append(joint.join(parts))
    return texts + texts[:5] + [joint.join([pieces[0]] * 150)] * 2 + [None, "", "a", joint.join([pieces[0]] * 90)]


@pytest.mark.parametrize("group_bytes", [1 << 30, 4000, 300])
def test_bytes_match_a_plain_scan(spark, group_bytes):
    texts = made_up_texts(random.Random(5), ["a", "b", "é", "the ", "\0", "ing"], "")
    rows = [(7 * i % 101, t, "x") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(5).drop("kept")
    gone = plain_removed([(d, (t or "").encode()) for d, t, _ in rows], 100)
    got = byte_repeats.without_repeated_bytes(documents, 100, group_bytes).collect()
    assert len(got) == len(rows) and sum(r["n_removed"] for r in got) > 0
    for r in got:
        text, mask = (dict((d, t) for d, t, _ in rows)[r["doc_id"]] or "").encode(), gone[r["doc_id"]]
        assert bytes(r["kept"]) == bytes(b for b, m in zip(text, mask) if not m)
        runs = np.diff(np.array([0, *mask], int)).clip(0).sum()
        assert (r["n_bytes"], r["n_removed"], r["n_spans"]) == (len(text), sum(mask), runs)


def test_odd_rows_of_bytes(spark):
    rows = [(1, "x" * 50 + "y" * 60), (1, "x" * 50 + "y" * 60), (None, "x" * 50 + "y" * 60), (None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = byte_repeats.without_repeated_bytes(documents).collect()
    assert sorted((r["n_bytes"], r["n_removed"]) for r in got) == [(0, 0), (110, 0), (110, 0), (110, 0)]
    assert byte_repeats.without_repeated_bytes(documents.limit(0)).collect() == []


@pytest.mark.parametrize("group_bytes", [1 << 30, 4000, 500])
def test_words_match_a_plain_scan(spark, group_bytes):
    texts = made_up_texts(random.Random(6), ["a", "the", "é\n", "ing", "of\t", "x."], " ")
    rows = [(7 * i % 101, t) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    gone = plain_removed([(d, (t or "").split()) for d, t in rows], 20)
    got = word_repeats.without_repeated_words(documents, 20, group_bytes).collect()
    assert len(got) == len(rows) and sum(r["n_removed"] for r in got) > 0
    for r in got:
        words, mask = (dict(rows)[r["doc_id"]] or "").split(), gone[r["doc_id"]]
        assert r["kept"].split() == [w for w, m in zip(words, mask) if not m]
        assert (r["n_words"], r["n_removed"]) == (len(words), sum(mask))


def test_odd_rows_of_words_keep_their_columns(spark):
    text = " ".join(f"w{i}" for i in range(30)) + "\n end"
    rows = [(1, text, 5, "a"), (1, text, 5, "a"), (None, text, 5, None), (3, None, None, "b"), (4, "new " + text, 9, "c")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, kept string")
    got = word_repeats.cut_repeats(documents)
    assert got.columns == documents.columns
    assert sorted((r["doc_id"] or 0, r["text"], r["n_chars"]) for r in got.collect()) == [
        (0, text, len(text)), (1, text, len(text)), (1, text, len(text)), (3, "", 0), (4, "new ", 4)]
    assert word_repeats.cut_repeats(documents.limit(0)).collect() == []
