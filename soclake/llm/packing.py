"""Packing tokenised documents into fixed-length sequences along a space-filling curve.

Each document's hashed token counts are projected to a few dimensions, and its place on a Hilbert curve
through them becomes its sort key, so that documents with similar words end up near each other. The
documents are then laid end to end along the curve and cut at every full sequence, which leaves padding in
the last sequence only.
"""

from __future__ import annotations

import struct
import zlib
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from soclake.llm.staging import staged
from soclake.llm.words import mixed

DIMENSIONS, BITS = 4, 10
SLOTS = 1024


def hilbert_key(points: np.ndarray, bits: int) -> np.ndarray:
    """Distance along the Hilbert curve of rows of coordinates below 2**bits (Skilling's transform)."""
    x = points.astype(np.int64).copy()
    n = x.shape[1]
    level = 1 << (bits - 1)
    while level > 1:
        below = level - 1
        for i in range(n):
            up = (x[:, i] & level) > 0
            swap = np.where(up, 0, (x[:, 0] ^ x[:, i]) & below)
            x[:, 0] ^= np.where(up, below, swap)
            x[:, i] ^= swap
        level >>= 1
    for i in range(1, n):
        x[:, i] ^= x[:, i - 1]
    flip = np.zeros(len(x), dtype=np.int64)
    level = 1 << (bits - 1)
    while level > 1:
        flip ^= np.where((x[:, n - 1] & level) > 0, level - 1, 0)
        level >>= 1
    x ^= flip[:, None]
    key = np.zeros(len(x), dtype=np.int64)
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[:, i] >> bit & 1)
    return key


def _axes() -> np.ndarray:
    return np.random.RandomState(11).standard_normal((SLOTS, DIMENSIONS))


def _curve_keys(counts: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sort keys: place on the curve, then a hash of the row number that spreads equal documents."""
    unit = counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)
    spread = 1 / (1 + np.exp(-1.7 * (unit @ _axes())))
    place = hilbert_key((spread * ((1 << BITS) - 1)).astype(np.int64), BITS)
    return place << 22 | (mixed(rows.astype(np.uint64)) >> np.uint64(42)).astype(np.int64)


#: How byte-level tokenizers spell bytes: printable ones as themselves, the others as letters from U+0100 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}


class WordTokens(dict):
    """The ids of words between blanks as bytes, looked up once; emptied when ``most`` words are held.

    For tokenizers that drop white space and never join words across it. Where the tokenizer also separates
    closing punctuation and ignores case, as a few samples show, words are taken apart first, and plain
    ones go to the tokenizer's model directly.
    """

    SAMPLES = ("word", "Word", "word,", "Interesting...", "zqxv;", "UPPER?!", "a.", "Été", "größer:")

    def __init__(self, vocabulary: str, end: int, most: int = 1_000_000):
        from tokenizers import Tokenizer
        self.tokenizer, self.most = Tokenizer.from_str(vocabulary), most
        self.code = "H" if max(self.tokenizer.get_vocab_size(), end + 1) <= 1 << 16 else "I"
        self.kind, self.end = f"<u{struct.calcsize(self.code)}", struct.pack("<" + self.code, end)
        self.apart = True
        self.apart = all(self[w] == self._whole(w) for w in self.SAMPLES)
        self.clear()

    def _whole(self, word: str) -> bytes:
        return self._packed(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def _packed(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self.code}", *ids)

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(",.;:!?")
        if self.apart and stem != word and stem[-1:].isalpha():
            ids = self[stem] + self[word[len(stem):]]
        elif self.apart and word.isalpha() and (word.isascii() or "Σ" not in word and is_normalized("NFC", word)):
            low = word.lower()
            if low != word:
                ids = self[low]
            else:
                spelled = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_LETTERS)
                ids = self._packed([t.id for t in self.tokenizer.model.tokenize(spelled)])
        else:
            ids = self._whole(word)
        self[word] = ids
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian numbers of ``kind``, with the end id last."""
        if len(self) > self.most:
            self.clear()
        return [b"".join(map(self.__getitem__, t.replace("\n", " ").split(" "))) + self.end for t in texts]


_loaded: dict = {}


def _tokenised(vocabulary: str, end: int):
    """A function that gives each text's sort key, number of ids, ids, and bytes per id."""

    def run(batches):
        if (end, len(vocabulary)) not in _loaded:  # kept while Spark reuses this Python process
            _loaded.clear()
            _loaded[end, len(vocabulary)] = WordTokens(vocabulary, end)
        words = _loaded[end, len(vocabulary)]
        width = np.dtype(words.kind).itemsize
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = words.encode([t or "" for t in part.column(1).to_pylist()])
                counts = np.array([np.bincount(np.frombuffer(x, words.kind) % SLOTS, minlength=SLOTS) for x in ids])
                rows = np.array([i or 0 for i in part.column(0).to_pylist()], dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(_curve_keys(counts, rows)), pa.array([len(x) // width for x in ids], pa.int64()),
                     pa.array(ids, pa.binary()), pa.array([width] * len(ids), pa.int32())], names=["doc", "curve", "n", "ids", "width"])

    return run


def _ranged(df: DataFrame, bounds: list[int]) -> DataFrame:
    """``df`` with the number of the range between ``bounds`` that its column curve falls in."""
    schema = StructType([*df.schema, *StructType.fromDDL("range int")])

    def run(batches):
        for batch in batches:
            at = np.searchsorted(bounds, batch.column("curve").to_numpy(zero_copy_only=False), side="right")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(at, pa.int32())], names=schema.names)

    return df.mapInArrow(run, schema)


PIECES = "doc long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def _cut(starts: dict[int, int], length: int):
    """A function that lays documents end to end from their range's start and cuts them at full sequences."""

    def run(batches):
        current, at = None, 0
        for batch in batches:
            out = []
            for range_, doc, ids, width in zip(*(c.to_pylist() for c in batch.columns)):
                if range_ != current:
                    current, at = range_, starts[range_]
                ids = np.frombuffer(ids, f"<u{width}").astype("<u4").tobytes()
                n, done = len(ids) // 4, 0
                while done < n:
                    size = min(n - done, length - at % length)
                    out.append((doc, done, size, zlib.crc32(ids[4 * done:4 * (done + size)]), n, at // length, at % length))
                    done, at = done + size, at + size
            columns = zip(*out) if out else [()] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=[x.split()[0] for x in PIECES.split(", ")])

    return run


def pack(df: DataFrame, vocabulary_file: str, key: str = "doc_id", text: str = "text", length: int = 2048, end: int = 1) -> DataFrame:
    """The pieces of all documents of ``df`` in sequences of ``length`` tokens, one row for each piece.

    A document is its text's ids by the tokenizer in ``vocabulary_file`` and then the id ``end``; a null text
    is only that. A piece has its document's key, its start there, length and checksum (CRC-32 of its ids as
    little-endian 32-bit numbers), the document's number of ids, its sequence and its offset there. Only the
    last sequence needs padding. Rows that repeat a key are packed as documents of their own.
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = f.read()
    docs = df.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    tokens = staged(docs.mapInArrow(_tokenised(vocabulary, end), "doc long, curve long, n long, ids binary, width int"), "tokens")
    ranges = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = tokens.agg(F.percentile_approx("curve", [i / ranges for i in range(1, ranges)], 10 * ranges)).first()[0] or []
    totals = dict(_ranged(tokens.select("curve", "n"), bounds).groupBy("range").agg(F.sum("n")).collect())
    starts, at = {}, 0
    for r in sorted(totals):
        starts[r], at = at, at + totals[r]
    along = _ranged(tokens, bounds).repartition("range").sortWithinPartitions("range", "curve", "doc")
    return along.select("range", "doc", "ids", "width").mapInArrow(_cut(starts, length), PIECES).withColumnRenamed("doc", key)
