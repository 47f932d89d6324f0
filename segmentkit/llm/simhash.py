"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Documents with the same fingerprint are one node, so a group of copies costs
one entry however large it is. Nodes are linked through an inverted index on
byte positions: two fingerprints of 8 bytes that differ in at most 2 bits
share at least 6 positional bytes. A posting therefore holds one choice of 6
positions with their values, and two fingerprints meet in a posting exactly
if their tally of shared positional bytes reaches that minimum. Members of a
posting differ only in the two open bytes, so it has at most 65,536 of them;
they are verified without pairing all with all: each is entered under its own
two bytes and under each single-bit change of them, and two members meet
there if and only if they differ in at most 2 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit.llm.components import component_of
from segmentkit.session import durable

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
SHINGLE = 3
SEED = 42


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """64-bit SimHash over all word shingles of a text, repeats included; 0 without words."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        part = hashes[at:at + (1 << 14)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, text_hash, fp): each document's fingerprint as a signed long, and a plain hash of its text."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(2)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found)], ["doc_id", "text_hash", "fp"])

    own = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    return own.mapInArrow(batches, "doc_id long, text_hash long, fp long")


def close_fingerprints(nodes: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints ``fp`` (distinct longs) at most 2 bits apart."""
    open_bytes = [255 << 8 * i | 255 << 8 * j for i, j in combinations(range(8), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in open_bytes]
    flips = [[0] + [1 << 8 * k + bit for k in pair for bit in range(8)] for pair in combinations(range(8), 2)]
    flips = [[f - (1 << 64) if f >> 63 else f for f in row] for row in flips]
    masks = F.array(*(F.struct(F.lit(m).cast("long").alias("open"), F.array(*(F.lit(f).cast("long") for f in row)).alias("flips"))
                      for m, row in zip(signed, flips)))
    postings = (nodes.select("fp", F.explode(F.transform(masks, lambda m: m["open"])).alias("open"))
                .groupBy("open", F.col("fp").bitwiseAND(F.bitwise_not("open")).alias("shared"))
                .agg(F.collect_list("fp").alias("members")).where(F.size("members") > 1))
    entries = (postings.select("open", F.explode("members").alias("fp"))
               .select("open", "fp", F.explode(F.filter(masks, lambda m: m["open"] == F.col("open"))[0]["flips"]).alias("flip"))
               .groupBy("open", F.col("fp").bitwiseXOR(F.col("flip")).alias("entry"))
               .agg(F.collect_list("fp").alias("members")).where(F.size("members") > 1))
    return (entries.select(F.explode("members").alias("a"), F.array_min("members").alias("b"))
            .where("a <> b").distinct())


def _grouped(documents: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, text_hash, fp, component, component_id); ``component`` also names groups without any doc_id."""
    found = durable(fingerprints(documents, shingle))
    nodes = durable(found.groupBy("fp").agg(F.min("doc_id").alias("node")))
    groups = component_of(close_fingerprints(nodes.select("fp")))
    linked = nodes.join(groups, nodes["fp"] == groups["vertex"], "left").select(
        "fp", "node", F.coalesce("component", "fp").alias("component"))
    names = linked.groupBy("component").agg(F.min("node").alias("component_id"))
    named = linked.join(names, "component").select(F.col("fp").alias("_fp"), "component", "component_id")
    return found.join(named, found["fp"] == named["_fp"]).drop("_fp")


def near_duplicate_groups(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``documents`` (doc_id, text).

    Documents are linked when their fingerprints differ in at most 2 bits; a
    component is named by its smallest doc_id. Null, empty and wordless texts
    have fingerprint 0 and are linked like any other. A repeated row is
    returned as often as it comes; an empty table gives an empty result.
    """
    return _grouped(documents, shingle).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def near_duplicates(spark: SparkSession, tables_root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_root}/documents.parquet"))


def keep_one_of_each(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``documents`` with one row of each near-duplicate group: that of the smallest doc_id.

    A row without doc_id stays only if its whole group has none. Of rows that
    repeat both doc_id and text one stays; a doc_id that comes with different
    texts is judged text by text.
    """
    rows = _grouped(documents, shingle).groupBy("component", "doc_id", "text_hash").agg(F.count("*").alias("times"))
    first = F.min_by(F.struct("doc_id", "text_hash", "times"), F.struct(F.isnull("doc_id"), "doc_id", "text_hash"))
    chosen = durable(rows.groupBy("component").agg(first.alias("first")).select("first.*"))

    def matching(some: DataFrame) -> DataFrame:
        same = documents["doc_id"].eqNullSafe(some["doc_id"]) & (F.xxhash64(documents["text"]) == some["text_hash"])
        return documents.join(some, same, "left_semi")

    # Only rows that come several times have to meet each other.
    return matching(chosen.where("times = 1")).union(matching(chosen.where("times > 1")).dropDuplicates(["doc_id", "text"]))
