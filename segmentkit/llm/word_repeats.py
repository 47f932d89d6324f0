"""Removing long runs of words that already occurred, through prefix-partitioned suffix trees.

Suffixes are grouped by their first words: one word where that fits a group,
two, three or four where it does not, so that each group's tree fits memory.
A tree grows from the root one word at a time; a suffix leaves as soon as it
stands alone. Suffixes that still share a node at the depth of a whole window
repeat each other: the deep internal nodes are the maximal repeats. A second
tree over the words before each suffix's start tells apart repeats that begin
earlier.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit.llm import repeats
from segmentkit.llm.text_arrays import mix, slices, span_hashes, split_words, text_bytes

SIZE = 20    # words of a run that counts as a repeat
PREFIX = 4   # most words of a group's prefix; also the anchor of a window


def _stretches(texts: pa.Array, size: int) -> Iterator[tuple]:
    """For a few documents at a time: first row, bytes, words, stretches, and hashes of each anchor's prefixes."""
    data, offsets = text_bytes(texts)
    for first, last in slices(offsets, 1 << 20):
        own = data[offsets[first]:offsets[last]]
        words = split_words(own, offsets[first:last + 1] - offsets[first])
        if len(words.starts) >= size:
            hashes = span_hashes(own, words.starts, words.ends)
            doc, a, b, p = repeats.anchored(hashes, words.first, size, PREFIX)
            prefixes = [mix(hashes[p])]
            for k in range(1, PREFIX):
                prefixes.append(mix(prefixes[-1] + hashes[p + k]))
            yield first, own, words, doc, a, b, p, np.stack(prefixes)


def grow_tree(tokens: np.ndarray) -> np.ndarray:
    """Node of every suffix (row) at every depth of their tree; a suffix alone in a node keeps a number of its own."""
    count, depth = tokens.shape
    nodes = np.zeros((depth + 1, count), np.int64)
    inner, node = np.arange(count), np.zeros(count, np.int64)
    for level in range(depth):
        keys = tokens[inner, level]
        order = np.lexsort((keys, node))
        inner, node, keys = inner[order], node[order], keys[order]
        new = np.ones(len(inner) + 1, bool)
        new[1:-1] = (keys[1:] != keys[:-1]) | (node[1:] != node[:-1])
        node = np.cumsum(new[:-1])
        nodes[level + 1] = count + 1 + np.arange(count)
        nodes[level + 1, inner] = node
        shared = ~(new[1:] & new[:-1])
        nodes[level + 1, inner[~shared]] = count + 1 + inner[~shared]
        inner, node = inner[shared], node[shared]
    return nodes


def _subtree(table: pa.Table, size: int) -> pa.Table:
    """Repeats among the suffixes of one group."""
    ids, start, windows, offset, body = repeats.opened(table, b" ")
    data = np.frombuffer(body, np.uint8)
    words = split_words(data, np.array([0, len(data)]))
    hashes = np.concatenate([np.zeros(size, np.uint64), span_hashes(data, words.starts, words.ends), np.zeros(size, np.uint64)])
    lengths = windows + size - 1
    anchor = size + np.cumsum(lengths) - lengths + offset
    hot = table.column("hot")[0].as_py()
    after = grow_tree(sliding_window_view(hashes, size)[anchor])
    if not hot:  # a suffix alone after its prefix has no partner
        keep = np.flatnonzero(after[PREFIX] <= len(ids))
        ids, start, windows, offset, anchor, after = (x[..., keep] for x in (ids, start, windows, offset, anchor, after))
    before = grow_tree(sliding_window_view(hashes, size - PREFIX)[anchor - size + PREFIX][:, ::-1])
    later, firsts = repeats.later_windows(
        ids, start, windows, offset, lambda o: after[size - o] * (2 * len(ids) + 2) + before[o])

    def text_of(row: int, at: int) -> bytes:
        begin = anchor[row] - offset[row] + at - start[row]
        return hashes[begin:begin + size].tobytes()

    return repeats.found_rows(ids, later, firsts, size, hot, text_of)


def _prefix_groups(sampled: np.ndarray, groups: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Prefixes too frequent for one group at each length, and how many parts the longest ones need."""
    split, times, most = [], np.zeros(0, np.int64), max(1, sampled.shape[1] // groups)
    for length in range(PREFIX):
        found, counts = np.unique(sampled[length], return_counts=True)
        split.append(found[counts > most])
        times = -(-counts[counts > most] // most)
        sampled = sampled[:, np.isin(sampled[length], split[-1])]
    return split, times


def repeated_word_spans(documents: DataFrame, size: int = SIZE, group_bytes: int = repeats.GROUP_BYTES) -> DataFrame:
    """(doc_id, start, end): words covered by a run of ``size`` words that also starts earlier."""
    documents = documents.where("doc_id is not null").select("doc_id", "text")
    total = repeats.text_size(documents)
    groups = max(1, -(-total // group_bytes))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *_, found in _stretches(batch.column(1), size):
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in found], list("abcd"))

    sampled = np.zeros((PREFIX, 0), np.uint64)
    if groups > 1:
        rows = documents.sample(min(1.0, repeats.SAMPLE_BYTES / total), 7).mapInArrow(prefixes, "a long, b long, c long, d long").toArrow()
        sampled = np.stack([c.to_numpy().view(np.uint64) for c in rows.columns])
    split, times = _prefix_groups(sampled, groups)

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered = repeats.Gathered(b" ")
        for batch in batches:
            doc_ids = batch.column(0).to_numpy()
            for first, own, words, doc, a, b, p, found in _stretches(batch.column(1), size):
                prefix, deeper = found[0], np.isin(found[0], split[0])
                for length in range(1, PREFIX):
                    prefix = np.where(deeper, found[length], prefix)
                    deeper &= np.isin(found[length], split[length])
                part, ids = (prefix % np.uint64(groups)).astype(np.int64), doc_ids[first + doc]
                if deeper.any():  # whole prefixes that fill several groups: dealt over as many, by document
                    near = np.searchsorted(split[-1], found[-1][deeper])
                    spread = mix(ids[deeper].astype(np.uint64)) % times[near].astype(np.uint64)
                    part[deeper] = groups + (np.cumsum(times) - times)[near] + spread.astype(np.int64)
                raw = own.tobytes()
                texts = [raw[x:y] for x, y in zip(words.starts[a].tolist(), words.ends[b + size - 1].tolist())]
                gathered.add(part, deeper, ids, a - words.first[doc], b - a + 1, p - a, texts, len(raw))
                if gathered.size > repeats.FLUSH_BYTES:
                    yield from gathered.rows()
        yield from gathered.rows()

    found = documents.mapInArrow(stretches, repeats.STRETCHES).groupBy("part").applyInArrow(
        lambda table: _subtree(table, size), repeats.FOUND)
    return repeats.across_parts(found, bool(len(times)))


def _cut(text: bytes, spans: np.ndarray) -> tuple[str, int, int]:
    if not len(spans):
        return text.decode(), len(text.split()), 0
    words = split_words(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    begins, kept, at, removed = [*words.starts.tolist(), len(text)], [], 0, 0
    for start, end in spans.tolist():
        start = max(start, at)
        if end > start:
            kept.append(text[begins[at] if at else 0:begins[start]])
            removed, at = removed + end - start, end
    kept.append(text[begins[at]:])
    return b"".join(kept).decode(), len(words.starts), removed


def without_repeated_words(documents: DataFrame, size: int = SIZE, group_bytes: int = repeats.GROUP_BYTES) -> DataFrame:
    """``documents`` with ``kept`` (what remains of the text) for ``text``, and n_words, n_removed.

    Each word covered by a run of ``size`` words that also starts in a document
    of smaller doc_id, or earlier in the same one, goes together with the white
    space after it; the first occurrence stays. Runs are judged on the input
    and never cross documents. Null texts are empty; a row without doc_id takes
    no part and stays whole; a repeated row is not its own repeat; an empty
    table gives an empty result.
    """
    return repeats.cut(documents, repeated_word_spans(documents, size, group_bytes), _cut,
                       "n_words long, n_removed long", "kept string")


def word_deduplication(spark: SparkSession, tables_root: str) -> DataFrame:
    """What every document keeps after repeated runs of 20 words are removed."""
    documents = spark.read.parquet(f"{tables_root}/documents.parquet").select("doc_id", "text")
    words = F.trim(F.regexp_replace("kept", r"[\x20\x09-\x0D]+", " "))
    return without_repeated_words(documents).select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def cut_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated passages cut from ``text``, and ``n_chars`` counted anew."""
    names = documents.columns
    own = ["doc_id" if c == "doc_id" else "text" if c == "text" else f"_column{k}" for k, c in enumerate(names)]
    cut = without_repeated_words(documents.toDF(*own))
    values = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return cut.select(*(values.get(c, F.col(o)).alias(c) for c, o in zip(names, own)))
