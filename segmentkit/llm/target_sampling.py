"""Drawing documents that resemble a target set, by importance resampling over hashed n-grams.

Texts are lower-cased and all that separates words is collapsed to single
spaces, so that one regular expression per n-gram length, scanned with
overlapping matches, gives every n-gram. Each is counted in the bucket of its
CRC. A bucket's gain is the log ratio of its share in the target set to its
share in the corpus; a document's weight is the sum over its n-grams. Adding
Gumbel noise to the weights and keeping the highest draws without replacement,
in proportion to the weights' exponentials.

The texts are scanned once: the buckets of all n-grams are kept, two bytes
each, for counting and then for weighing.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit.llm.text_arrays import BETWEEN, LOWER
from segmentkit.session import durable

BUCKETS = 10_000      # at most 65,536
LONGEST = 3           # words of the longest n-gram
LEAST_WORDS = 20      # documents with fewer are not drawn
PERCENT = 5           # of the others that is drawn
SEED = 42
PIECE = 1 << 20       # characters scanned at a time

COLLAPSED = bytes(np.where(BETWEEN, ord(" "), LOWER).astype(np.uint8))
# Every match begins at a space, which is not part of the n-gram, and ends before one or at the end.
GRAMS = [regex.compile(b" (" + b" ".join([b"[^ ]++"] * n) + b")") for n in range(1, LONGEST + 1)]


def gram_buckets(text: bytes, piece: int = PIECE) -> tuple[np.ndarray, int]:
    """Buckets of all runs of 1 to 3 words of a UTF-8 text, and its number of words."""
    text, found, words = b" ".join([b"", *text.translate(COLLAPSED).split()]), [], 0
    begin = 0
    while begin < len(text):
        cut = text.find(b" ", begin + piece) % (len(text) + 1)  # not found: the end
        end = cut
        for n, pattern in enumerate(GRAMS, 1):
            grams = pattern.findall(text, begin, end, overlapped=True)
            words += len(grams) if n == 1 else 0
            found.append(np.fromiter(map(zlib.crc32, grams), np.uint32, len(grams)) % BUCKETS)
            end = text.find(b" ", end + 1) % (len(text) + 1) if end < len(text) else end  # a longer run may end one word later
        begin = cut
    return np.concatenate(found or [np.zeros(0)]).astype("<u2"), words


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, len(whole), 1000):
            batch = whole.slice(at, 1000)
            buckets, words = zip(*(gram_buckets((t.as_py() or "").encode()) for t in batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.int64()), pa.array([b.tobytes() for b in buckets], pa.binary())],
                                             ["doc_id", "n_words", "buckets"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for cell in batch.column(0):
            total += np.bincount(np.frombuffer(cell.as_buffer(), "<u2"), minlength=BUCKETS)
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])


def _bucket_counts(scanned: DataFrame) -> np.ndarray:
    """How many n-grams each bucket holds."""
    rows = scanned.select("buckets").mapInArrow(_counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS)
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of every bucket's share in the target to that in the corpus, one added to each count."""
    ratio = (target + 1) * (corpus.sum() + BUCKETS) / ((corpus + 1) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def resemblance(documents: DataFrame, target: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_features, weight) for every row of ``documents`` (doc_id, text); ``target`` has texts."""
    kind = "doc_id long, n_words long, buckets binary"
    scanned = durable(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_scanned, kind))
    wanted = target.select(F.lit(None).cast("long").alias("doc_id"), "text").mapInArrow(_scanned, kind)
    gains = bucket_gains(_bucket_counts(scanned), _bucket_counts(wanted))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = [np.frombuffer(cell.as_buffer(), "<u2") for cell in batch.column(2)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array([len(b) for b in buckets], pa.int64()),
                pa.array([int(gains[b].sum()) for b in buckets], pa.int64())], ["doc_id", "n_words", "n_features", "weight"])

    return scanned.mapInArrow(weighed, "doc_id long, n_words long, n_features long, weight long")


def draw_like(documents: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every row of ``documents`` (doc_id, text).

    ``rank`` numbers the drawn documents from 1, highest score first and ties
    by doc_id; it is null for the others. Of the documents with at least
    ``least_words`` words, ``percent`` % are drawn, rounded down. The noise is
    a hash of ``seed`` and doc_id, so reruns agree and ``score`` does not
    depend on how rows are dealt. Null and empty texts have no n-grams and
    weight 0. Rows without doc_id have no score and are not drawn; rows that
    repeat a doc_id are drawn each. An empty table gives no rows; an empty
    target still gives weights, from the counts of one.
    """
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296)))
    open_ = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
    scored = resemblance(documents, target).select(
        "doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score"), open_.alias("open"))

    # Sorted across partitions; a row's place is its place within its partition after those of earlier partitions.
    ordered = durable(scored.orderBy(F.desc("open"), F.desc("score"), "doc_id"))
    part, place = F.shiftright(F.monotonically_increasing_id(), 33), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    ordered = ordered.withColumn("part", part).withColumn("place", place)
    sizes = sorted(ordered.groupBy("part").agg(F.count("*"), F.count_if("open")).collect())
    before = np.cumsum([0, *(n for _, n, _ in sizes)]).tolist()
    drawn = sum(n for *_, n in sizes) * percent // 100
    starts = documents.sparkSession.createDataFrame([(p, b) for (p, *_), b in zip(sizes, before)], "part long, before long")
    rank = F.col("before") + F.col("place") + 1
    return ordered.join(F.broadcast(starts), "part").select(
        "doc_id", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank"))


def documents_like_benchmark(spark: SparkSession, tables_root: str) -> DataFrame:
    """The documents drawn for their likeness to the benchmark, with every document's score."""
    return draw_like(spark.read.parquet(f"{tables_root}/documents.parquet"), spark.read.parquet(f"{tables_root}/benchmark.parquet"))
