"""Ids and decoded texts against the tokenizers library on whole texts (made up here)."""

from __future__ import annotations

import random

import numpy as np

from segmentkit.llm import bpe

SPECIAL = "<|endoftext|>"


def test_tree_concatenation_equals_encoding_at_once():
    rnd, tokenizer = random.Random(2), bpe.open_tokenizer(bpe.word_tokenizer())
    alphabets = ["the ing er st an".split(), list("ab"), ["a"], ["!", "'s", "'", "s", "1", "x"], ["é", "e", "́", "漢", "😀", "İ", "ß"],
                 [SPECIAL, "a", "<|"], ["Thing", " ", "STE", "9"]]
    for turn in range(400):
        text = "".join(rnd.choices(alphabets[turn % len(alphabets)], k=rnd.randrange(1, 150)))
        want = tokenizer.encode(text, add_special_tokens=False).ids
        assert bpe.encode_long(tokenizer, text, rnd.choice([3, 7, 20]), rnd.choice([1, 4])) == want, repr(text)


def test_round_trip_of_whole_texts(spark):
    rnd, tokenizer = random.Random(3), bpe.open_tokenizer(bpe.word_tokenizer())
    pieces = ["The", "thing's", " ", "\n", " ", "\x1c", " ", "É", "é", "漢字", "😀", SPECIAL, "12", "!!", "\t", " ́x", "\0", "Σ"]
    texts = [None, "", " \n", " ", "x" * 9000, "ab1!" * 5000, "a" * 2001 + " b"]
    texts += ["".join(rnd.choices(pieces, k=rnd.randrange(1, 60))) for _ in range(400)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    result = bpe.encode_and_decode(documents, bpe.word_tokenizer())
    for r in result.collect():
        want = tokenizer.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(r["ids"], "<u4").tolist() == want, repr(texts[r["doc_id"]])
        assert r["decoded"] == tokenizer.decode(want, skip_special_tokens=False)
    assert bpe.encode_and_decode(documents.limit(0), bpe.word_tokenizer()).collect() == []
