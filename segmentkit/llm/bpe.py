"""Encoding texts as BPE token ids, and decoding them, with a given tokenizer file.

The tokenizer never merges across white space, so a text's ids are those of
its white-space-separated parts end to end; each part is encoded once per
task and then looked up. Parts without a split for thousands of characters
would take the encoder ever longer, so they are encoded by tree concatenation:
halves (of halves) are encoded side by side, and at each join a window around
it is encoded again and widened until its tokens equal those of both sides.
BPE is local: tokens whose neighbours all fit together are the whole text's.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

LONG = 2_000       # characters of an unsplit part that is encoded in pieces
WINDOW = 32        # characters on either side of a join that are encoded again at first
AGREE = 3          # tokens in a row that a window must share with a side
CACHED = 400_000   # parts remembered by a task before it starts afresh
TOGETHER = 500     # parts encoded as one text
MARK = "0"         # stands between them; a digit is always a token of its own

Token = tuple[int, int, int]  # id, first character, end


def open_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _tokens(tokenizer: Tokenizer, texts: list[str], shifts: list[int]) -> list[list[Token]]:
    found = tokenizer.encode_batch(texts, add_special_tokens=False)
    return [[(i, a + s, b + s) for i, (a, b) in zip(e.ids, e.offsets)] for e, s in zip(found, shifts)]


def _shared(side: list[Token], window: list[Token], last: bool) -> tuple[int, int] | None:
    """Where ``AGREE`` tokens in a row stand in both: the last such place of the side, or the first."""
    at = {t: k for k, t in enumerate(window)}
    places = range(len(side) - AGREE, -1, -1) if last else range(len(side) - AGREE + 1)
    for k in places:
        if last and side[k][2] < window[0][1] or not last and side[k][1] > window[-1][2]:
            return None
        m = at.get(side[k])
        if m is not None and window[m:m + AGREE] == side[k:k + AGREE]:
            return k, m
    return None


def encode_long(tokenizer: Tokenizer, text: str, piece: int = LONG, window: int = WINDOW) -> list[int]:
    """Token ids of a long text by tree concatenation; equal to encoding it at once."""
    cuts = list(range(0, len(text), piece)) or [0]
    parts = _tokens(tokenizer, [text[c:c + piece] for c in cuts], cuts)
    cuts.append(len(text))
    while len(parts) > 1:
        merged: list[list[Token] | None] = [None] * (len(parts) // 2)
        reach = window
        while open_joins := [j for j, m in enumerate(merged) if m is None]:
            spans = [(max(cuts[2 * j], cuts[2 * j + 1] - reach), min(cuts[2 * j + 2], cuts[2 * j + 1] + reach)) for j in open_joins]
            again = _tokens(tokenizer, [text[a:b] for a, b in spans], [a for a, _ in spans])
            for j, (a, b), middle in zip(open_joins, spans, again):
                left, right = parts[2 * j], parts[2 * j + 1]
                whole_left, whole_right = a == cuts[2 * j], b == cuts[2 * j + 2]
                head = (0, 0) if whole_left else _shared(left, middle, True) if middle else None
                tail = (len(right), len(middle)) if whole_right else _shared(right, middle, False) if middle else None
                if head and tail and head[1] <= tail[1]:
                    merged[j] = left[:head[0]] + middle[head[1]:tail[1]] + right[tail[0]:]
            reach *= 2
        odd = len(parts) % 2
        parts = merged + parts[len(parts) - odd:]
        cuts = cuts[:-1 - odd:2] + cuts[len(cuts) - 1 - odd:]
    return [t[0] for t in parts[0]]


class Codec:
    """Looks up the ids and the decoded text of white-space-separated parts.

    Each task has its own, so that a worker's later tasks have the memory.
    """

    def __init__(self, definition: str):
        self.tokenizer, self.known = open_tokenizer(definition), {}
        self.mark, = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.mark_text = self.tokenizer.decode([self.mark], skip_special_tokens=False)

    def _one_by_one(self, parts: list[bytes]) -> None:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast([p.decode() for p in parts], add_special_tokens=False)]
        self._remember(parts, ids)

    def _remember(self, parts: list[bytes], ids: list[list[int]]) -> None:
        texts = self.tokenizer.decode_batch(ids, skip_special_tokens=False)
        self.known.update(zip(parts, ((np.array(i, "<u4").tobytes(), t) for i, t in zip(ids, texts))))

    def _together(self, parts: list[bytes]) -> None:
        """Encode parts as one text, told apart by a mark that none of them holds."""
        ids = self.tokenizer.encode_batch_fast([f" {MARK} ".join([p.decode() for p in parts])], add_special_tokens=False)[0].ids
        texts = self.tokenizer.decode(ids, skip_special_tokens=False).split(f" {self.mark_text} ")
        packed = np.array(ids, "<u4")
        at = (4 * np.flatnonzero(packed == self.mark)).tolist()
        if len(texts) == len(at) + 1 == len(parts):
            packed = packed.tobytes()
            self.known.update(zip(parts, zip([packed[a:b] for a, b in zip([0, *(x + 4 for x in at)], [*at, len(packed)])], texts)))
        else:  # a part without tokens
            self._one_by_one(parts)

    def learn(self, parts: set[bytes]) -> None:
        new = [p for p in parts if p not in self.known]
        if len(self.known) + len(new) > CACHED:
            self.known.clear()
            new = list(parts)
        long, short = [p for p in new if len(p) > LONG], [p for p in new if len(p) <= LONG]
        plain = [p for p in short if MARK.encode() not in p]
        for k in range(0, len(plain), TOGETHER):
            self._together(plain[k:k + TOGETHER])
        self._one_by_one([p for p in short if MARK.encode() in p])
        self._remember(long, [encode_long(self.tokenizer, p.decode()) for p in long])

    def round_trip(self, parts: list[bytes]) -> tuple[bytes, str]:
        """Ids as little-endian 32-bit integers, and the text decoded from them."""
        found = [self.known[p] for p in parts]
        return b"".join([f[0] for f in found]), " ".join([f[1] for f in found if f[0]])


def encode_and_decode(documents: DataFrame, definition: str) -> DataFrame:
    """``documents`` with ``ids`` (binary, little-endian 32-bit) and ``decoded`` appended.

    ``definition`` is a tokenizer's JSON whose pre-tokenizer drops white space
    and splits off digits, and which joins tokens by a space when decoding. Null and empty texts have
    no ids and decode to an empty text; repeated rows are encoded each;
    existing columns named ids or decoded are replaced.
    """
    documents = documents.drop("ids", "decoded")
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)
        for whole in rows:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                texts = [(t.as_py() or "").encode().split() for t in batch.column("text")]
                codec.learn(set().union(*texts))
                ids, decoded = zip(*map(codec.round_trip, texts))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                    [*batch.schema.names, "ids", "decoded"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return documents.mapInArrow(batches, f"{schema}, ids binary, decoded string")


def word_tokenizer(folder: str | None = None) -> str:
    """Definition of the 49k-word tokenizer in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def document_tokens(spark: SparkSession, tables_root: str) -> DataFrame:
    """Token count and digests of every document's ids and decoded text."""
    documents = spark.read.parquet(f"{tables_root}/documents.parquet").select("doc_id", "text")
    return encode_and_decode(documents, word_tokenizer()).select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
