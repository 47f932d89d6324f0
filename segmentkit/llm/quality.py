"""Quality rules on a text's form: length, symbols, and how much of it repeats itself.

Every document is measured as a whole. Words are hashed once and the hashes
are rolled into n-gram hashes of several lengths; sorting them finds the
n-grams that a document holds more than once. A document is dropped when too
many of its characters lie in repeated n-grams or lines. All counts are made
in numpy over an Arrow batch at a time; no row leaves its partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit.llm.text_arrays import WHITE, mix, slices, span_hashes, split_words, text_bytes

SYMBOLS = np.zeros(256, bool)
SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True

# Largest share of a text's word characters that may lie in repeats of n words.
REPEAT_LIMITS = {5: 0.20, 8: 0.18, 10: 0.15}
DUP_LINE_CHARS = 0.20   # characters in lines that repeat an earlier one
SYMBOLS_PER_WORD = 0.10
MIN_WORDS = 50
MEAN_WORD = (2.0, 25.0)  # shortest and longest mean word length in characters

MEASURES = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, dup_line_chars long, repeat_chars array<long>")


def _window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of n consecutive word hashes, rolled word by word."""
    rolled = hashes[:len(hashes) - n + 1].copy()
    for k in range(1, n):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + hashes[k:len(hashes) - n + 1 + k]
    return rolled


def _covered(mark: np.ndarray, n: int, size: int) -> np.ndarray:
    """Words that lie in a marked window of n words."""
    steps = np.zeros(size + 1, np.int32)
    at = np.flatnonzero(mark)
    np.add.at(steps, at, 1)
    np.add.at(steps, at + n, -1)
    return np.cumsum(steps[:-1]) > 0


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks of keys found twice or more, and of those with an equal one before them."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = ranked[1:] == ranked[:-1]
    twice, later = np.empty(len(keys), bool), np.empty(len(keys), bool)
    twice[order], later[order] = same[1:] | same[:-1], same[:-1]
    return twice, later


def measure(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """The counts of ``MEASURES`` for each text."""
    data, offsets = text_bytes(texts)
    parts = []
    for first, last in slices(offsets):
        at = offsets[first:last + 1] - offsets[first]
        own = data[offsets[first]:offsets[last]]
        words = split_words(own, at)
        points = np.concatenate([[0], np.cumsum((own & 0xC0) != 0x80)])
        inside = np.concatenate([[0], np.cumsum(~WHITE[own] & ((own & 0xC0) != 0x80))])
        symbols = np.concatenate([[0], np.cumsum(SYMBOLS[own])])
        lengths = points[words.ends] - points[words.starts]
        count, n_words = len(words.starts), words.per_document()
        doc = np.repeat(np.arange(last - first), n_words)
        hashes = span_hashes(own, words.starts, words.ends)
        salt = mix(np.arange(1, last - first + 1, dtype=np.uint64))

        def per_document(values: np.ndarray, doc=doc, n=last - first) -> np.ndarray:
            return np.bincount(doc, values, n).astype(np.int64)

        repeats = []
        for n in (3, *REPEAT_LIMITS):
            cover = np.zeros(count, bool)
            if count >= n:
                whole = np.flatnonzero(doc[:count - n + 1] == doc[n - 1:])
                twice, later = _repeats(_window_hashes(hashes, n)[whole] ^ salt[doc[whole]])
                cover = _covered(np.bincount(whole[twice if n == 3 else later], minlength=count) > 0, n, count)
            repeats.append(per_document(cover if n == 3 else cover * lengths))

        breaks = np.flatnonzero(own == 0x0A)
        full = at[:-1][at[:-1] < at[1:]]
        begins = np.unique(np.concatenate([full, breaks + 1]))
        begins = begins[begins < len(own)]
        stops = np.minimum(np.append(breaks, len(own))[np.searchsorted(breaks, begins)],
                           at[np.searchsorted(at, begins, "right")])
        keep = inside[stops] > inside[begins]
        begins, stops = begins[keep], stops[keep]
        line_doc = np.searchsorted(at, begins, "right") - 1
        _, later = _repeats(span_hashes(own, begins, stops) ^ salt[line_doc])
        parts.append([
            n_words, inside[at[1:]] - inside[at[:-1]], symbols[at[1:]] - symbols[at[:-1]],
            per_document(later, line_doc), repeats[0],
            per_document(later * (inside[stops] - inside[begins]), line_doc), np.stack(repeats[1:], 1),
        ])
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 6 + [np.zeros((0, 1), np.int64)]
    lists = pa.ListArray.from_arrays(
        np.arange(len(ids) + 1, dtype=np.int32) * columns[-1].shape[1], pa.array(columns[-1].ravel(), pa.int64()))
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "dup_line_chars", "repeat_chars"]
    return pa.RecordBatch.from_arrays([ids.cast(pa.int64()), *(pa.array(c, pa.int64()) for c in columns[:-1]), lists], names)


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield measure(batch.column(0), batch.column(1))


def _judged(found: DataFrame) -> DataFrame:
    """``found`` (with the counts of ``MEASURES``) and the columns base_failed and kept."""
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    poor = (F.col("dup_line_chars") > DUP_LINE_CHARS * chars) | (F.col("n_symbols") > SYMBOLS_PER_WORD * F.col("n_words"))
    poor |= ~(chars / F.greatest(F.col("n_words"), F.lit(1))).between(*MEAN_WORD)
    for k, limit in enumerate(REPEAT_LIMITS.values()):
        poor |= F.col("repeat_chars")[k] > limit * chars
    return found.withColumn("base_failed", failed).withColumn("kept", ~(failed | poor))


def quality_verdicts(documents: DataFrame) -> DataFrame:
    """Counts, ``base_failed`` and ``kept`` for every row of ``documents`` (doc_id, text).

    A null or empty text has no words: all counts are 0, the basic rule fails
    and it is not kept. Repeated rows are judged one by one; other columns are
    ignored; an empty table gives an empty result.
    """
    return _judged(documents.select("doc_id", "text").mapInArrow(_measure_batches, MEASURES))


def document_quality(spark: SparkSession, tables_root: str) -> DataFrame:
    """Form and repetition of every document, and whether the quality rules keep it."""
    return quality_verdicts(spark.read.parquet(f"{tables_root}/documents.parquet"))


def keep_good(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that pass the rules, with all their columns unchanged."""
    names = documents.columns
    numbered = [f"_column{k}" for k in range(len(names))]
    own = documents.toDF(*numbered)
    ids, texts = names.index("doc_id"), names.index("text")

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = measure(batch.column(ids), batch.column(texts))
            yield pa.RecordBatch.from_arrays([*batch.columns, *found.columns], [*numbered, *found.schema.names])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in own.schema)
    kept = _judged(own.mapInArrow(batches, f"{schema}, {MEASURES}")).where("kept")
    return kept.select(*(F.col(o).alias(c) for o, c in zip(numbered, names)))
