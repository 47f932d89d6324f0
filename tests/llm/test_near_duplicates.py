"""SimHash groups against all pairs, and components against union-find, on small made-up rows."""

from __future__ import annotations

import random

import xxhash

from segmentkit.llm.components import component_of
from segmentkit.llm.simhash import close_fingerprints, keep_one_of_each, near_duplicate_groups


def roots(nodes, links):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(5, 5), (7, 6)]
    got = {r["vertex"]: r["component"] for r in component_of(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == roots({n for link in links for n in link}, links)
    assert component_of(spark.createDataFrame([], "a long, b long")).collect() == []


def test_links_connect_exactly_what_is_two_bits_apart(spark):
    rnd = random.Random(3)
    values = {rnd.getrandbits(64) for _ in range(60)}
    for v in list(values):
        for bits in (1, 2, 2, 3, 4):
            for bit in rnd.sample(range(64), bits):
                v ^= 1 << bit
            values.add(v)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    pairs = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2]
    found = [tuple(r) for r in close_fingerprints(spark.createDataFrame([(v,) for v in signed], "fp long")).collect()]
    assert roots(signed, found) == roots(signed, pairs)


def test_groups_match_all_pairs_and_odd_rows(spark):
    rnd = random.Random(4)
    words = [f"w{i}É" for i in range(300)]
    base = [" ".join(rnd.choices(words, k=400)) for _ in range(8)]
    texts = base + [b.upper().replace("É", "É") for b in base[:3]] + [b + " " + rnd.choice(words) for b in base] + \
        [None, "", " \n", "One", "one two", "a b c", "A\tb\nc"]
    rows = [(10 * i + 3, t, 1, "x") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, component_id int, fp string")
    prints = {r[0]: plain_fingerprint((r[1] or "").replace("\t", " ")) for r in rows}
    want = roots(prints, [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2])
    got = near_duplicate_groups(documents).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got} == {
        d: (f"{prints[d]:016x}", want[d]) for d in prints}
    kept = keep_one_of_each(documents)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(want.values()))
    assert near_duplicate_groups(documents.limit(0)).collect() == []


def test_one_row_stays_of_repeated_rows_and_keys(spark):
    rnd = random.Random(5)
    a, b, c, d = (" ".join(rnd.choices([f"w{i}" for i in range(300)], k=200)) for _ in range(4))
    rows = [(3, a), (7, a), (7, b), (7, b), (9, b), (None, c), (None, c), (None, d), (12, d), (None, None), (14, "")]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(3, a), (7, b), (None, c), (12, d), (14, "")], key=str)
