"""License scans against a plain word-by-word search, on texts made up for the test."""

from __future__ import annotations

import random
import re

from segmentkit.llm.licenses import BASE, SHORT_FORMS, scan_licenses, signature_rules


def plain_base(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    hits = [(i, BASE[p]) for p in BASE for i in range(len(words)) if words[i:i + len(p.split())] == p.split()]
    starts = [i for i, _ in hits]
    return (len(words), len(hits), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in hits})))


def test_base_phrases_and_odd_texts(spark):
    rnd = random.Random(9)
    pieces = ["CC", "by", " ", "-", "General", "public", "license", "All rights", "reserved", ".\n", " é", "x", "Kcc by", "cc_by", " cc by cc by "]
    texts = [None, "", " ", "no license" * 50_000, "cc by", "ALL RIGHTS  reserved!", "all\0rights\treserved"]
    texts += ["".join(rnd.choices(pieces, k=rnd.randrange(1, 40))) for _ in range(500)]
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    for r in scan_licenses(documents).collect():
        assert tuple(r)[1:6] == plain_base(texts[r["doc_id"]]), repr(texts[r["doc_id"]])
        assert 0 <= r["score"] <= 1 and set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(","))
    assert scan_licenses(documents.limit(0)).collect() == []


def test_stronger_rules_hide_what_they_contain(spark):
    cases = {"Released under the MIT License": "mit", "Licensed under CC BY-NC 4": "cc-by,cc-by-nc",
             "Licensed under the Apache License, Version 2.0": "apache-2.0", "plain words": "",
             "licensed under the GNU General Public License, version 3": "gpl,gpl-3.0",
             "SPDX-License-Identifier: CC0-1.0 or the Unlicense": "cc0-1.0,unlicense"}
    documents = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    got = {r["doc_id"]: r["labels"] for r in scan_licenses(documents).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())
    assert len(signature_rules()) > 200


def example(pattern):
    """A text that ``pattern`` fits: first alternatives, without optional parts."""
    pattern = pattern.replace("[cs]", "s").replace("\\d", "4").replace("\\w+", "book").replace("[a-z ]{0,80}?", "")
    while "(" in pattern:
        pattern = re.sub(r"\(\?(?::|<=)([^()|]*)[^()]*\)(\??)", lambda m: "" if m[2] else m[1], pattern, count=1)
    return re.sub(r".\?", "", pattern.split("|")[0])


def test_every_rule_finds_its_text(spark):
    rules = signature_rules()
    assert len(set(rules)) == len(rules) > 400
    cases = [(label, example(pattern)) for label, _, _, pattern in rules]
    for label, forms in SHORT_FORMS.items():
        cases += [(label, text.format(form)) for form in forms.split(", ") for text in (
            "SPDX-License-Identifier: {}", "// SPDX-License-Identifier: (X-1 OR {})", "Licensed under {}.", "License: {}")]
    cases += [("mit", "Use it under the MIT."), ("bsd-2-clause", "FreeBSD License"), ("0bsd", "Zero Clause BSD License"), ("gpl-3.0", "Released under GPLv3")]
    documents = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(cases)], "doc_id long, text string")
    got = {r["doc_id"]: r["labels"].split(",") for r in scan_licenses(documents).collect()}
    assert [(*case, got[i]) for i, case in enumerate(cases) if case[0] not in got[i]] == []
