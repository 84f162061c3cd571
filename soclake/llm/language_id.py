"""Language identification by the nearest of several centroids per language.

A text becomes a normalised TF-IDF vector of hashed letter trigrams. Each language has a few centroids,
found by clustering its sample texts, so that differing kinds of text (prose, lists, headlines) keep a
centroid each. The closest centroid by cosine gives the language; a text that is farther than
``max_distance`` from every centroid is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from soclake.llm.words import as_bytes, in_blocks

UNDETERMINED = "und"
DIMENSIONS = 4096

# Letters a-z have codes 1 to 26, bytes of other letters 27 to 63, everything else is one separator.
_CODES = np.zeros(256, dtype=np.uint32)
_CODES[97:123] = _CODES[65:91] = np.arange(1, 27)
_CODES[128:] = 27 + np.arange(128) % 37


def _vectors(texts: list[bytes]) -> np.ndarray:
    """A row of trigram counts for each text; runs of separators count nothing."""
    codes = _CODES[np.frombuffer(b" ".join([b"", *texts, b""]), dtype=np.uint8)]
    grams = codes[:-2] << 12 | codes[1:-1] << 6 | codes[2:] if len(codes) > 2 else codes[:0]
    slots = (grams * np.uint32(2654435761) >> np.uint32(32 - 12)).astype(np.int64)
    counted = (codes[1:-1] > 0) if len(codes) > 2 else np.zeros(0, bool)
    out = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
    at = 0
    for i, t in enumerate(texts):
        part = slice(at, at + len(t))
        out[i] = np.bincount(slots[part][counted[part]], minlength=DIMENSIONS)
        at += len(t) + 1
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _has_letter(text: bytes) -> bool:
    return any(c.isalpha() for c in text.decode("utf-8", "ignore"))  # ends at the first letter


def _clustered(rows: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centroids of unit rows by cosine; starts from rows that are far from each other."""
    picked = [_unit(rows.mean(axis=0, keepdims=True))[0]]
    while len(picked) < min(k, len(rows)):
        picked.append(rows[np.argmin((rows @ np.array(picked).T).max(axis=1))])
    centroids = np.array(picked)
    for _ in range(rounds):
        nearest = (rows @ centroids.T).argmax(axis=1)
        centroids = _unit(np.array([rows[nearest == j].mean(axis=0) if (nearest == j).any() else c for j, c in enumerate(centroids)]))
    return centroids


@dataclass
class LanguageModel:
    """``languages[i]`` is the language of ``centroids[i]``."""

    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray
    max_distance: float

    def predict(self, df: DataFrame, text: str = "text") -> DataFrame:
        """``df`` without ``text``, and with lang_pred, score and rejected.

        ``score`` is the cosine with the nearest centroid, 0 to 1. Null texts and texts without a letter
        get ``und``, score 0, and are rejected. A text that is far from every centroid is rejected too, but
        still names its nearest language. Clashing input columns are replaced.
        """
        names = ("lang_pred", "score", "rejected")
        rest = df.select(*[F.col(f"`{c}`") for c in df.columns if c != text and c.lower() not in names], F.col(text).alias("text_"))
        schema = StructType([*rest.schema][:-1] + [*StructType.fromDDL("lang_pred string, score double, rejected boolean")])
        model = self

        def run(batches):
            for batch in batches:
                texts = as_bytes(batch.column(batch.num_columns - 1))
                kept = [batch.column(i) for i in range(batch.num_columns - 1)]
                yield pa.RecordBatch.from_arrays([*kept, *model._judged(texts)], names=[f.name for f in schema])

        return rest.mapInArrow(run, schema)

    def accept(self, df: DataFrame, text: str = "text") -> DataFrame:
        """The rows of ``df`` whose text ``predict`` doesn't reject, with all columns."""
        at, model = df.columns.index(text), self

        def run(batches):
            for batch in batches:
                rejected = model._judged(as_bytes(batch.column(at)))[2]
                yield batch.filter(pc.invert(rejected))

        return df.mapInArrow(run, df.schema)

    def _judged(self, texts: list[bytes]) -> tuple[pa.Array, pa.Array, pa.Array]:
        if not self.languages:
            return pa.array([UNDETERMINED] * len(texts), pa.string()), pa.array([0.0] * len(texts), pa.float64()), pa.array([True] * len(texts), pa.bool_())
        best, close = [], []
        for _, block in in_blocks(texts):
            for at in range(0, len(block), 512):
                cosines = _unit(_vectors(block[at:at + 512]) * self.weights) @ self.centroids.T
                best += cosines.argmax(axis=1).tolist()
                close += cosines.max(axis=1).clip(0, 1).tolist()
        lettered = [c > 0.5 or _has_letter(t) for t, c in zip(texts, close)]
        return (pa.array([self.languages[b] if x else UNDETERMINED for b, x in zip(best, lettered)], pa.string()),
                pa.array([float(c) if x else 0.0 for c, x in zip(close, lettered)], pa.float64()),
                pa.array([not x or 1 - c > self.max_distance for c, x in zip(close, lettered)], pa.bool_()))


def fit(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", sample_rows: int = 2000,
        centroids: int = 4, max_distance: float = 0.93) -> LanguageModel:
    """Learn from rows with a language; rows without text, key or language are left out.

    Fits on at most ``sample_rows`` rows, the same number for each language, picked by a hash of the key.
    A model without any labelled row knows no language and rejects every text.
    """
    usable = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull() & F.col(key).isNotNull())
    counts = {r[0]: r[1] for r in usable.groupBy(lang).count().orderBy(F.desc("count")).limit(sample_rows).collect()}
    if not counts:
        return LanguageModel([], np.zeros((0, DIMENSIONS), np.float32), np.ones(DIMENSIONS, np.float32), max_distance)
    each = max(1, sample_rows // len(counts))
    ids = _picked(usable, key, lang, counts, each)
    sample = usable.where(F.col(key).isin(ids)).select(F.col(lang).alias("lang"), F.col(text).alias("text"))

    def run(batches):
        for batch in batches:
            rows = [_vectors([t])[0].astype(np.float32).tobytes() for t in as_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], names=["lang", "counts"])

    found = sorted((r[0], bytes(r[1])) for r in sample.mapInArrow(run, "lang string, counts binary").collect())
    counted = np.array([np.frombuffer(c, dtype=np.float32) for _, c in found])
    weights = (np.log((1 + len(counted)) / (1 + (counted > 0).sum(axis=0))) + 1).astype(np.float32)
    rows, of = _unit(counted * weights), np.array([x for x, _ in found])
    groups = [(name, _clustered(rows[of == name], centroids)) for name in sorted(set(of))]
    return LanguageModel([str(name) for name, c in groups for _ in c], np.concatenate([c for _, c in groups]).astype(np.float32), weights, max_distance)


def _picked(usable: DataFrame, key: str, lang: str, counts: dict[str, int], each: int) -> list:
    """Keys of up to ``each`` rows of every language, the lowest by hash."""
    low = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1_000_000)) / 1_000_000
    share: Column = F.lit(0.0)
    for name, n in counts.items():
        share = F.when(F.col(lang) == name, F.lit(min(1.0, 1.5 * each / n + 20 / n))).otherwise(share)
    rank = F.row_number().over(Window.partitionBy(lang).orderBy("low_", key))
    near = usable.select(key, lang, low.alias("low_")).where(F.col("low_") <= share)
    return [r[0] for r in near.withColumn("rank_", rank).where(F.col("rank_") <= each).select(key).collect()]
