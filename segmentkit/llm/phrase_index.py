"""Finding test passages in training documents, through a distributed positional inverted index.

Documents are indexed in segments of bounded size. For every word of a segment
the index holds a posting list: the positions at which it stands, counted
through all documents of the segment. A test item is a set of phrases (its
windows of consecutive words). Within a segment the list of a phrase's rarest
word gives the places where the phrase could begin; the lists of its other
words, each shifted by the word's place in the phrase, are then intersected
with these, again from the rarest on.

Only the lists of words that occur in test items leave the stored index. Words
are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit.llm.text_arrays import BETWEEN, LOWER, Words, slices, span_hashes, split_words, text_bytes
from segmentkit.session import durable

SIZE = 10                   # words of a phrase
SLACK = 2                   # words by which each word of a near match may be out of place
SEGMENT_BYTES = 16_000_000  # text of one segment; a longer document has one to itself
CHUNK_WORDS = 1_000_000     # words of test items that are searched together
PLACES = 2_000_000          # candidate places compared at a time
FEW_TERMS = 2_000_000       # up to here the words of all test items (under 50 MB) go to every executor

INDEX = "segment long, term long, positions binary, doc_ids array<long>"
FOUND = ("segment long, place int, doc_id long, n_words long, spans array<struct<start:int,end:int>>, "
         "items array<string>, near array<string>")


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, Words]:
    """Lower-cased words of letters and digits in consecutive texts, as hashes, and where they stand."""
    lower = LOWER[data]
    words = split_words(lower, offsets, BETWEEN)
    return span_hashes(lower, words.starts, words.ends).view(np.int64), words


def _segments(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    segment = TaskContext.get().partitionId() << 32
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        for first, last in slices(offsets, size):
            terms, words = hashed_words(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
            order = np.argsort(terms, kind="stable")
            terms = terms[order]
            begins = np.flatnonzero(np.concatenate([np.ones(min(len(terms), 1), bool), terms[1:] != terms[:-1]]))
            ends = np.concatenate([begins, [len(terms)]]).astype(np.int32) * 4
            lists = pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(ends), pa.py_buffer(order.astype("<u4"))])
            segment += 1
            yield pa.RecordBatch.from_arrays([
                pa.array([segment]), pa.nulls(1, pa.int64()), pa.array([words.first.astype("<u4").tobytes()], pa.binary()),
                pa.array([batch.column(0)[first:last].to_pylist()], pa.list_(pa.int64()))], ["segment", "term", "positions", "doc_ids"])
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(begins), segment)), pa.array(terms[begins]), lists, pa.nulls(len(begins), pa.list_(pa.int64()))],
                ["segment", "term", "positions", "doc_ids"])


def positional_index(documents: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """(segment, term, positions, doc_ids) for all words of ``documents`` (doc_id, text).

    ``positions`` are little-endian 32-bit numbers in rising order. Each
    segment has one row without a term, which lists its documents in order
    and the position of each one's first word, and at last the number of
    words. Write it as a table to search it again later.
    """
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _segments(batches, segment_bytes), INDEX)


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        terms, words = hashed_words(data[offsets[0]:offsets[-1]], offsets - offsets[0])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(words.first.astype(np.int32), terms)], ["item", "words"])


def _phrases(items: list[np.ndarray], size: int) -> tuple[np.ndarray, ...]:
    """Phrases of all items: words, each word's place, and item. A short item's only phrase repeats its first word at place 0."""
    words, places, owner = [], [], []
    for k, item in enumerate(items):
        whole = min(len(item), size)
        if whole:
            own = sliding_window_view(item, whole)
            pad = np.zeros(size, np.int64)
            pad[:whole] = np.arange(whole)
            words.append(own[:, pad])
            places.append(np.broadcast_to(pad, (len(own), size)))
            owner.append(np.full(len(own), k))
    return tuple(np.concatenate(x) if x else np.zeros(shape, np.int64) for x, shape in ((words, (0, size)), (places, (0, size)), (owner, 0)))


class Lists:
    """The posting lists of some terms of one segment, as one sorted array of (term number, position)."""

    def __init__(self, terms: np.ndarray, lists: list[bytes], first: np.ndarray):
        order = np.argsort(terms)
        self.terms, self.first = terms[order], first
        self.lengths = np.array([len(lists[k]) // 4 for k in order], np.int64)
        self.begins = np.cumsum(self.lengths) - self.lengths
        positions = np.frombuffer(b"".join([lists[k] for k in order]), "<u4").astype(np.int64)
        entries = (np.repeat(np.arange(len(order)), self.lengths) << 32) | positions
        self.entries = np.append(entries, np.iinfo(np.int64).max)

    def _holds(self, term: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether each term stands somewhere from position ``low`` to ``high``."""
        return self.entries[np.searchsorted(self.entries, (term << 32) | low)] <= ((term << 32) | high)

    def matches(self, words: np.ndarray, places: np.ndarray, slack: int) -> Iterator[tuple[np.ndarray, ...]]:
        """(phrase, start, exact) of every place where each word of a phrase stands within ``slack`` words of its own place."""
        number = np.minimum(np.searchsorted(self.terms, words), max(len(self.terms) - 1, 0))
        known = np.flatnonzero((self.terms[number] == words).all(1)) if len(self.terms) else np.zeros(0, np.int64)
        rare = np.argsort(self.lengths[number[known]], axis=1, kind="stable")
        number, places = (np.take_along_axis(x[known], rare, 1) for x in (number, places))
        counts = self.lengths[number[:, 0]]
        upto = np.concatenate([[0], np.cumsum(counts)])
        for a, b in slices(upto, PLACES):
            phrase = np.repeat(np.arange(a, b), counts[a:b])
            entry = self.begins[number[phrase, 0]] + np.arange(len(phrase)) - (upto[phrase] - upto[a])
            stands = self.entries[entry] & 0xFFFFFFFF
            doc = np.searchsorted(self.first, stands, "right") - 1
            start, low, high = stands - places[phrase, 0], self.first[doc], self.first[doc + 1] - 1
            for k in range(1, words.shape[1]):
                at = start + places[phrase, k]
                near = self._holds(number[phrase, k], np.maximum(at - slack, low), np.minimum(at + slack, high))
                phrase, start, low, high = (x[near] for x in (phrase, start, low, high))
            exact = start >= low
            for k in range(words.shape[1]):
                at = np.maximum(start + places[phrase, k], 0)
                exact &= (at <= high) & self._holds(number[phrase, k], at, at)
            yield known[phrase], np.maximum(start, low), exact


def _by_document(doc: np.ndarray, item: np.ndarray, names: list[str | None]) -> dict[int, list[str]]:
    """The named items of each document."""
    listed: dict[int, set[str]] = {}
    for d, k in np.unique(np.stack([doc, item], 1), axis=0).tolist():
        if names[k] is not None:
            listed.setdefault(d, set()).add(names[k])
    return {d: sorted(x) for d, x in listed.items()}


def _search(table: pa.Table, size: int, slack: int) -> pa.Table:
    """What one segment's documents hold of one chunk of test items."""
    head, lists = table.filter(pc.is_null(table["term"])), table.filter(pc.is_valid(table["term"]))
    first = np.frombuffer(head["positions"][0].as_py(), "<u4").astype(np.int64)
    ids, asked = head["doc_ids"][0].values, head["phrases"][0]
    names, items = [], []
    if asked.is_valid:
        names, all_words = asked.values.field(0).to_pylist(), asked.values.field(1)
        items = np.split(all_words.flatten().to_numpy(), np.cumsum(all_words.value_lengths().to_numpy())[:-1])
    words, places, owner = _phrases(items, size)
    postings = Lists(lists["term"].to_numpy(), lists["positions"].to_pylist(), first)
    found = [np.concatenate(x) for x in zip(*postings.matches(words, places, slack))] or [np.zeros(0, np.int64)] * 2 + [np.zeros(0, bool)]
    phrase, start, exact = found
    doc = np.searchsorted(first, start, "right") - 1
    near = _by_document(doc, owner[phrase], names)
    whole = _by_document(doc[exact], owner[phrase[exact]], names)

    edges = np.zeros(first[-1] + 1, np.int32)
    np.add.at(edges, start[exact], 1)
    np.add.at(edges, start[exact] + places[phrase[exact]].max(1, initial=0) + 1, -1)
    hit = np.cumsum(edges) > 0
    begins, ends = hit.copy(), hit[:-1].copy()  # hit[-1] is past the last word
    begins[1:] &= ~hit[:-1] | np.isin(np.arange(1, len(hit)), first)
    ends &= ~hit[1:] | np.isin(np.arange(1, len(hit)), first)
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    spans: dict[int, list[dict]] = {}
    for d, a, b in zip((np.searchsorted(first, begins, "right") - 1).tolist(), begins.tolist(), ends.tolist()):
        spans.setdefault(d, []).append({"start": a - int(first[d]), "end": b - int(first[d])})

    shown = np.arange(len(ids)) if table["chunk"][0].as_py() == 0 else np.array(sorted({*spans, *near}), np.int64)
    columns = [
        pa.repeat(head["segment"][0], len(shown)), pa.array(shown, pa.int32()), ids.take(pa.array(shown)), pa.array(np.diff(first)[shown]),
        *(pa.array([x.get(d, []) for d in shown.tolist()], kind) for x, kind in (
            (spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), (whole, pa.list_(pa.string())), (near, pa.list_(pa.string()))))]
    return pa.table(columns, ["segment", "place", "doc_id", "n_words", "spans", "items", "near"])


def phrase_matches(documents: DataFrame, items: DataFrame, size: int = SIZE, slack: int = SLACK,
                   segment_bytes: int = SEGMENT_BYTES, chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """(doc_id, n_words, n_hit, spans, items, near) for every row of ``documents`` (doc_id, text).

    ``items`` has (item, text). Its phrases are all runs of ``size`` words of
    an item; an item of fewer words is one phrase. ``spans`` are the runs of a
    document's words that phrases cover exactly and ``n_hit`` their number of
    words; ``items`` lists the items, as sorted strings, with such a phrase.
    ``near`` lists those with a phrase of which every word stands within
    ``slack`` words of its place, exact ones included.

    Null and empty texts have no words and no phrases. Rows that repeat a
    doc_id, or have none, each get a result of their own; items that share a
    name count once, and a phrase of an item without a name is found but not
    listed. Empty tables give no rows, or rows without matches.
    """
    index = durable(positional_index(documents, segment_bytes))
    asked = durable(items.select(F.col("item").cast("string"), "text").mapInArrow(_item_words, "item string, words array<long>"))
    total = asked.agg(F.sum(F.size("words"))).first()[0] or 0
    chunks = max(1, -(-total // chunk_words))
    asked = asked.withColumn("chunk", F.pmod(F.xxhash64("item", "words"), F.lit(chunks)).cast("int"))
    terms = asked.select("chunk", F.explode("words").alias("term")).distinct()
    together = asked.groupBy("chunk").agg(F.collect_list(F.struct("item", "words")).alias("phrases"))

    lists = index.where("term is not null").join(F.broadcast(terms) if total <= FEW_TERMS else terms, "term")
    heads = index.where("term is null").withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)))).join(together, "chunk", "left")
    found = heads.unionByName(lists, allowMissingColumns=True).groupBy("segment", "chunk").applyInArrow(
        lambda table: _search(table, size, slack), FOUND)

    def all_of(name: str) -> Column:
        return F.array_sort(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)

    merged = found.groupBy("segment", "place").agg(F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), all_of("spans"), all_of("items"), all_of("near"))
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")), lambda s, x: F.struct(
        (s["n"] + F.greatest(x["end"] - F.greatest(x["start"], s["upto"]), F.lit(0))).alias("n"), F.greatest(s["upto"], x["end"]).alias("upto")))["n"]
    return merged.select("doc_id", "n_words", covered.cast("long").alias("n_hit"), "spans", "items", "near")


def document_contamination(spark: SparkSession, tables_root: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how much of each they make up."""
    documents = spark.read.parquet(f"{tables_root}/documents.parquet")
    items = spark.read.parquet(f"{tables_root}/benchmark.parquet").withColumnRenamed("item_id", "item")
    return phrase_matches(documents, items).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), F.size("near").cast("long").alias("n_near"))
