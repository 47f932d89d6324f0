"""Shared steps of finding every window of tokens that also starts earlier in the corpus.

A window is ``size`` consecutive tokens (bytes or words) of one document.
Sorting a suffix for every token would multiply the corpus many times, so only
*anchored* suffixes travel: each window picks, by its content alone, its
lowest-hashed run of ``ANCHOR`` tokens, and neighbouring windows that pick the
same run share one stretch of text. Equal windows pick equal anchors at equal
offsets, so they always meet in the group that holds their anchor's leading
tokens, and two windows are equal exactly if the text before and after their
anchors is. Nothing is sampled away: every window belongs to one stretch.

Groups are sized to memory by the operators. Leading tokens too frequent for
one group are dealt over several; each part settles its own repeats and the
windows left are compared across parts by digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentkit.llm.text_arrays import BASE, mix
from segmentkit.session import durable

GROUP_BYTES = 5_000_000   # text whose suffixes one group holds
FLUSH_BYTES = 8_000_000   # text that a task gathers before it hands its groups on
SAMPLE_BYTES = 8_000_000  # text sampled to place the borders between groups; results do not depend on it
INDEX_BITS = np.uint64((1 << 28) - 1)

STRETCHES = "part int, hot boolean, doc array<long>, payload binary"
FOUND = "doc_id long, start long, end long, digest binary"


def anchored(hashes: np.ndarray, first: np.ndarray, size: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Stretches of a run of documents: document, first and last window start, and anchor position.

    ``hashes`` has one value per token, ``first`` each document's first token
    (and the end); ``anchor`` is a power of two.
    """
    grams, length = hashes, 1
    while length < anchor:
        grams = grams[:-length] * np.uint64(pow(BASE, length, 1 << 64)) + grams[length:]
        length *= 2
    at = np.arange(len(grams), dtype=np.uint64)
    least, length, reach = (mix(grams) & ~INDEX_BITS) | (at & INDEX_BITS), 1, size - anchor + 1
    while 2 * length <= reach:
        least = np.minimum(least[:-length], least[length:])
        length *= 2
    if length < reach:
        least = np.minimum(least[:length - reach], least[reach - length:])
    counts = np.maximum(np.diff(first) - size + 1, 0)
    doc = np.repeat(np.arange(len(counts)), counts)
    starts = np.arange(len(doc)) + np.repeat(first[:-1] - (np.cumsum(counts) - counts), counts)
    chosen = starts + ((least[starts] - starts.astype(np.uint64)) & INDEX_BITS).astype(np.int64)
    new = np.ones(len(doc) + 1, bool)
    new[1:-1] = (chosen[1:] != chosen[:-1]) | (doc[1:] != doc[:-1])
    begin = np.flatnonzero(new[:-1])
    return doc[begin], starts[begin], starts[np.flatnonzero(new[1:])], chosen[begin]


class Gathered:
    """Stretches of a task, handed on as one packed row per group."""

    def __init__(self, joint: bytes):
        self.joint, self.parts, self.size = joint, [], 0

    def add(self, part, hot, ids, start, windows, offset, texts: list[bytes], size: int) -> None:
        self.parts.append((part, hot, ids, start, windows, offset, texts))
        self.size += size

    def rows(self) -> Iterator[pa.RecordBatch]:
        if not self.parts:
            return
        part, hot, ids, start, windows, offset = (np.concatenate([p[k] for p in self.parts]) for k in range(6))
        texts = [t for p in self.parts for t in p[6]]
        self.parts, self.size = [], 0
        order = np.argsort(part, kind="stable")
        pack, out = zstandard.ZstdCompressor(level=3), []
        for rows in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
            if len(rows):
                head = np.stack([start[rows], windows[rows], offset[rows]]).astype(np.int64)
                body = self.joint.join([texts[k] for k in rows])
                raw = len(rows).to_bytes(8, "little") + np.diff(head, prepend=0, axis=1).astype("<i8").tobytes() + body
                out.append((int(part[rows[0]]), bool(hot[rows[0]]), ids[rows], pack.compress(raw)))
        for k in range(0, len(out), 64):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*out[k:k + 64]), (pa.int32(), pa.bool_(), pa.list_(pa.int64()), pa.binary()))], ["part", "hot", "doc", "payload"])


def opened(table: pa.Table, joint: bytes) -> tuple[np.ndarray, ...]:
    """A group's stretches: doc_id, start, windows, anchor offset; and their joined text."""
    heads, bodies = [], []
    for packed in table.column("payload"):
        raw = zstandard.ZstdDecompressor().decompress(packed.as_py())
        n = int.from_bytes(raw[:8], "little")
        heads.append(np.cumsum(np.frombuffer(raw, "<i8", 3 * n, 8).reshape(3, n), axis=1))
        bodies.append(raw[8 + 24 * n:])
    ids = table.column("doc").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return ids, *np.concatenate(heads, axis=1), joint.join(bodies)


def later_windows(ids, start, windows, offset, kinds: Callable[[int], np.ndarray]):
    """(row, window start) of windows with an equal one before them, and of the first of each kind.

    ``kinds(o)`` numbers each row's window that starts ``o`` tokens before the
    anchor: equal numbers for equal text before and after the anchor.
    """
    place = np.lexsort((start + offset, ids))
    later, firsts = [], []
    for o in range(int(offset.max(initial=-1)) + 1):
        rows = place[(offset[place] >= o) & (offset[place] - windows[place] < o)]
        kind = kinds(o)[rows]
        order = np.argsort(kind, kind="stable")
        rows, kind = rows[order], kind[order]
        new = np.ones(len(rows), bool)
        new[1:] = kind[1:] != kind[:-1]
        lead = rows[np.flatnonzero(new)][np.cumsum(new) - 1]  # the earliest of the kind; a repeated row is not later than itself
        same = (ids[rows] == ids[lead]) & ((start + offset)[rows] == (start + offset)[lead])
        for mark, into in ((~same, later), (new, firsts)):
            into.append((rows[mark], (start + offset)[rows[mark]] - o))
    return tuple(tuple(np.concatenate([x[k] for x in found] or [np.zeros(0, np.int64)]) for k in range(2)) for found in (later, firsts))


def covered(ids: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Unions of windows as (doc_id, start, end)."""
    order = np.lexsort((starts, ids))
    ids, starts = ids[order], starts[order]
    new = np.ones(len(ids) + 1, bool)
    new[1:-1] = (ids[1:] != ids[:-1]) | (starts[1:] - starts[:-1] > size)
    return ids[new[:-1]], starts[new[:-1]], starts[new[1:]] + size


def found_rows(ids, later, firsts, size: int, hot: bool, text_of: Callable[[int, int], bytes]) -> pa.Table:
    """A group's repeats; where its leading tokens fill several groups, also digests of the windows left."""
    doc, start, end = covered(ids[later[0]], later[1], size)
    digests = [None] * len(doc)
    if hot:
        doc, start, end = (np.concatenate(x) for x in ((doc, ids[firsts[0]]), (start, firsts[1]), (end, firsts[1] + size)))
        digests += [hashlib.blake2b(text_of(row, at), digest_size=16).digest() for row, at in zip(*firsts)]
    return pa.table([pa.array(doc, pa.int64()), pa.array(start, pa.int64()), pa.array(end, pa.int64()), pa.array(digests, pa.binary())],
                    names=["doc_id", "start", "end", "digest"])


def across_parts(found: DataFrame, any_hot: bool) -> DataFrame:
    """All repeats (doc_id, start, end): those within groups, and of windows that several parts of a hot group hold."""
    if not any_hot:
        return found.select("doc_id", "start", "end")
    found = durable(found)
    same = (found.where("digest is not null").groupBy("digest")
            .agg(F.array_sort(F.collect_set(F.struct("doc_id", "start", "end"))).alias("all")).where("size(all) > 1"))
    later = same.select(F.explode(F.slice("all", 2, F.size("all") - 1)).alias("w")).select("w.*")
    return found.where("digest is null").select("doc_id", "start", "end").union(later)


def text_size(documents: DataFrame) -> int:
    return documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def cut(documents: DataFrame, spans: DataFrame, cutter: Callable[[bytes, np.ndarray], tuple], extra: str, kept: str) -> DataFrame:
    """``documents`` with the result of ``cutter(text, spans)`` in columns ``kept`` and ``extra`` appended.

    Texts travel compressed to meet their spans. A document without doc_id or
    without repeats meets none.
    """
    names, key, packed = documents.columns, "_span_doc", "_packed"
    plain = [c for c in names if c != "text"]
    slim = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema if f.name != "text")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            texts = pa.array([press.compress((t.as_py() or "").encode()) for t in batch.column("text")], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in plain), texts], [*plain, packed])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press, fields = zstandard.ZstdDecompressor(), [x.split()[0] for x in f"{kept}, {extra}".split(", ")]
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch, results = whole.slice(at, 1000), []
                for text, cuts in zip(batch.column(packed), batch.column("_spans")):
                    pairs = cuts.values.flatten() if cuts.is_valid else []
                    pairs = np.stack([x.to_numpy() for x in pairs], 1) if len(pairs) else np.zeros((0, 2), np.int64)
                    results.append(cutter(press.decompress(text.as_py()), pairs[np.argsort(pairs[:, 0], kind="stable")]))
                columns = [pa.array(c) for c in zip(*results)]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in plain), *columns], [*plain, *fields])

    by_document = spans.groupBy(F.col("doc_id").alias(key)).agg(F.collect_list(F.struct("start", "end")).alias("_spans"))
    small = documents.mapInArrow(pack, f"{slim}, {packed} binary")
    joined = small.join(by_document, small["doc_id"] == by_document[key], "left").drop(key)
    return joined.mapInArrow(apply, f"{slim}, {kept}, {extra}")
