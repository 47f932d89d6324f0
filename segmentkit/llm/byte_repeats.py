"""Removing long byte strings that already occurred, through a partitioned suffix array.

Suffixes are range-partitioned by their leading bytes at splitters taken from
a sample. Each bucket sorts its suffixes with a multikey sort (one character
of eight bytes at a time, going on only where suffixes are still equal),
reads repeats off neighbours' common prefixes, and buckets that share their
leading bytes compare what is left across their boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit.llm import repeats
from segmentkit.llm.text_arrays import BYTE_VALUES, mix, slices, text_bytes

SIZE = 100    # bytes of a string that counts as a repeat
ANCHOR = 16


def _stretches(texts: pa.Array, size: int) -> Iterator[tuple]:
    """For a few documents at a time: their range, bytes, stretches and each anchor's 8 leading bytes."""
    data, offsets = text_bytes(texts)
    for first, last in slices(offsets, 1 << 18):
        at = offsets[first:last + 1] - offsets[first]
        own = data[offsets[first]:offsets[last]]
        if len(own) >= size:
            doc, a, b, p = repeats.anchored(BYTE_VALUES[own], at, size, ANCHOR)
            lead = np.ascontiguousarray(sliding_window_view(own, 8)[p]).view(">u8")[:, 0].astype(np.uint64)
            yield first, at, own, doc, a, b, p, lead


def multikey_order(rows: np.ndarray) -> np.ndarray:
    """Order of rows of 8-byte characters: sort by one character, then only within ties by the next."""
    order = np.argsort(rows[:, 0], kind="stable")
    tied = np.arange(len(rows))
    group = np.zeros(len(rows), np.int64)
    for depth in range(rows.shape[1]):
        keys = rows[order[tied], depth]
        if depth:
            turn = np.lexsort((keys, group))
            order[tied], keys = order[tied][turn], keys[turn]
        new = np.ones(len(tied) + 1, bool)
        new[1:-1] = (keys[1:] != keys[:-1]) | (group[1:] != group[:-1])
        more = ~(new[1:] & new[:-1])
        tied, group = tied[more], np.cumsum(new[:-1])[more]
        if not len(tied):
            break
    return order


def _sorted_prefixes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of equally long rows of bytes, and how many leading bytes each shares with the one before it."""
    order = multikey_order(np.ascontiguousarray(text).view(">u8").astype(np.uint64))
    ranked = text[order]
    differs = ranked[1:] != ranked[:-1]
    common = np.where(differs.any(1), differs.argmax(1), text.shape[1])
    return order, np.concatenate([[-1], common]) if len(order) else common


def _bucket(table: pa.Table, size: int) -> pa.Table:
    """Repeats among the suffixes of one bucket."""
    ids, start, windows, offset, body = repeats.opened(table, b"")
    reach = -(-size // 8) * 8
    data = np.frombuffer(bytes(reach) + body + bytes(reach), np.uint8)
    lengths = windows + size - 1
    anchor = reach + np.cumsum(lengths) - lengths + offset
    hot = table.column("hot")[0].as_py()
    run = np.ascontiguousarray(sliding_window_view(data, ANCHOR)[anchor]).view(np.uint64)
    run = mix(run[:, 0]) + run[:, 1]
    ranked = np.sort(run)
    if not hot:  # an anchor seen once has no partner
        keep = np.flatnonzero(np.isin(run, ranked[1:][ranked[1:] == ranked[:-1]]))
        ids, start, windows, offset, anchor = (x[keep] for x in (ids, start, windows, offset, anchor))
    order, common = _sorted_prefixes(sliding_window_view(data, reach)[anchor])
    order_before, common_before = _sorted_prefixes(sliding_window_view(data, reach)[anchor - reach][:, ::-1])

    def kinds(o: int) -> np.ndarray:
        after, before = np.empty(len(ids), np.int64), np.empty(len(ids), np.int64)
        after[order], before[order_before] = np.cumsum(common < size - o), np.cumsum(common_before < o)
        return after * (len(ids) + 1) + before

    later, firsts = repeats.later_windows(ids, start, windows, offset, kinds)

    def text_of(row: int, at: int) -> bytes:
        begin = anchor[row] - offset[row] + at - start[row]
        return data[begin:begin + size].tobytes()

    return repeats.found_rows(ids, later, firsts, size, hot, text_of)


def repeated_byte_spans(documents: DataFrame, size: int = SIZE, group_bytes: int = repeats.GROUP_BYTES) -> DataFrame:
    """(doc_id, start, end): bytes covered by a string of ``size`` bytes that also starts earlier."""
    documents = documents.where("doc_id is not null").select("doc_id", "text")
    total = repeats.text_size(documents)
    buckets = -(-total // group_bytes)

    def leads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *_, lead in _stretches(batch.column(1), size):
                yield pa.RecordBatch.from_arrays([pa.array(lead.view(np.int64))], ["lead"])

    borders = np.zeros(0, np.uint64)
    if buckets > 1:
        sampled = documents.sample(min(1.0, repeats.SAMPLE_BYTES / total), 7).mapInArrow(leads, "lead long").toArrow()
        ranked = np.sort(sampled.column(0).to_numpy().view(np.uint64))
        borders = ranked[np.arange(1, buckets) * len(ranked) // buckets] if len(ranked) else borders
    splitters, times = np.unique(borders, return_counts=True)

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered = repeats.Gathered(b"")
        for batch in batches:
            doc_ids = batch.column(0).to_numpy()
            for first, at, own, doc, a, b, p, lead in _stretches(batch.column(1), size):
                part = np.searchsorted(splitters, lead, "right")
                ids = doc_ids[first + doc]
                near = np.maximum(part - 1, 0)
                hot = (part > 0) & (splitters[near] == lead) & (times[near] > 1) if len(splitters) else np.zeros(len(part), bool)
                if hot.any():  # leading bytes that fill several buckets: dealt over as many, by document
                    spread = mix(ids[hot].astype(np.uint64)) % times[near[hot]].astype(np.uint64)
                    part[hot] = len(splitters) + 1 + (np.cumsum(times) - times)[near[hot]] + spread.astype(np.int64)
                raw = own.tobytes()
                texts = [raw[x:y] for x, y in zip(a.tolist(), (b + size).tolist())]
                gathered.add(part, hot, ids, a - at[doc], b - a + 1, p - a, texts, len(raw))
                if gathered.size > repeats.FLUSH_BYTES:
                    yield from gathered.rows()
        yield from gathered.rows()

    found = documents.mapInArrow(stretches, repeats.STRETCHES).groupBy("part").applyInArrow(
        lambda table: _bucket(table, size), repeats.FOUND)
    return repeats.across_parts(found, bool((times > 1).any()))


def _cut(text: bytes, spans: np.ndarray) -> tuple[bytes, int, int, int]:
    kept, at, runs, stop = [], 0, 0, -1
    for start, end in spans.tolist():
        runs += start > stop
        kept.append(text[at:max(at, start)])
        at = stop = max(stop, end)
    kept = b"".join([*kept, text[at:]])
    return kept, len(text), len(text) - len(kept), runs


def without_repeated_bytes(documents: DataFrame, size: int = SIZE, group_bytes: int = repeats.GROUP_BYTES) -> DataFrame:
    """``documents`` with ``kept`` (the remaining bytes) for ``text``, and n_bytes, n_removed, n_spans.

    Each byte covered by a string of ``size`` bytes that also starts in a
    document of smaller doc_id, or earlier in the same one, goes; the first
    occurrence stays. Strings are judged on the input and never cross
    documents. Null texts are empty; a row without doc_id takes no part and
    stays whole; a repeated row is not its own repeat; an empty table gives an
    empty result.
    """
    return repeats.cut(documents, repeated_byte_spans(documents, size, group_bytes), _cut,
                       "n_bytes long, n_removed long, n_spans long", "kept binary")


def byte_deduplication(spark: SparkSession, tables_root: str) -> DataFrame:
    """What every document keeps after repeated strings of 100 bytes are removed."""
    documents = spark.read.parquet(f"{tables_root}/documents.parquet").select("doc_id", "text")
    return without_repeated_bytes(documents).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
