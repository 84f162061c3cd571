"""Scoring texts with a word n-gram model smoothed by deleted interpolation.

Words and pairs of adjacent words are counted over all training texts. A word's share among all that follow the
word before it is mixed with a coarser estimate, which also covers pairs that never occurred: there, the most
frequent words have symbols of their own, all others share one, and each of these is predicted by its own count
among them. Pairs of symbols give maximum-likelihood estimates of one and two symbols, which are mixed in turn.
All weights depend on how often the context occurs. Expectation-maximisation finds them: each half of the
training texts is held out while the other half gives the estimates.

Most pairs are rare, so a table of them would be larger than the texts. Instead, texts are held in blocks. Each block
sends its distinct pairs to where they are added up, and gets back only their counts, in the order of its own pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soclake.llm.staging import discard, staged
from soclake.llm.words import as_bytes, in_blocks, mixed, word_keys

#: Key of the token that ends every text.
END = np.uint64(0xB7E151628AED2A6B)

#: The half of texts that the model doesn't learn from.
UNLEARNED = 2


def in_text_blocks(rows: DataFrame, size: int = 1 << 22) -> DataFrame:
    """``rows`` (half, id, text) in blocks: id and text are arrays of whole texts of one half that hold about ``size`` bytes."""

    def whole(half, parts):
        columns = map(pa.concat_arrays, zip(*(p.columns[1:] for p in parts)))
        lists = (pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns)
        return pa.RecordBatch.from_arrays([pa.array([half], pa.int32()), *lists], names=["half", "id", "text"])

    def run(batches):
        parts, held = ([], [], []), [0, 0, 0]
        for batch in batches:
            for half in range(3):
                own = batch.filter(pc.equal(batch.column(0), half))
                for first, texts in in_blocks(as_bytes(own.column(2)), size):
                    parts[half].append(own.slice(first, len(texts)))
                    held[half] += len(texts) + sum(map(len, texts))
                    if held[half] > size // 2:
                        yield whole(half, parts[half])
                        parts[half].clear()
                        held[half] = 0
        for half in range(3):
            if parts[half]:
                yield whole(half, parts[half])

    kinds = dict(rows.dtypes)
    return rows.mapInArrow(run, f"half int, id array<{kinds['id']}>, text array<{kinds['text']}>")


@dataclass
class Tokens:
    """The words of a block's texts by key, each text followed by END; the bounds of the texts."""

    keys: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        parts = [word_keys(block) for _, block in in_blocks(as_bytes(texts), 1 << 17)]
        ends = np.cumsum(np.concatenate([np.diff(bounds) for _, bounds in parts]))
        return cls(np.insert(np.concatenate([keys for keys, _ in parts]), ends, END), np.append(0, ends + np.arange(1, len(ends) + 1)))

    @classmethod
    def of_blocks(cls, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Tokens]]:
        """Every block: (its number and half, its tokens)."""
        for batch in batches:
            for i, block in enumerate(batch.select(["block", "half"]).to_pylist()):
                yield block, cls.of(batch.column("text").slice(i, 1).flatten())

    def before(self, values: np.ndarray) -> np.ndarray:
        """Of one value for each token, the one before it; a text starts after the end of another."""
        before = np.roll(values, 1)
        before[self.bounds[:-1]] = values[-1]
        return before

    def pairs(self) -> np.ndarray:
        """A key for each token with the one before it."""
        return mixed(self.before(self.keys) + np.uint64(1)) + self.keys


def count_words(blocks: DataFrame) -> DataFrame:
    """(word, n, first): how often each token occurs in all of ``blocks`` and in half 0."""

    def run(batches):
        for block, tokens in Tokens.of_blocks(batches):
            words, n = np.unique(tokens.keys, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n), pa.array(n * (block["half"] == 0))], names=["word", "n", "first"])

    return blocks.mapInArrow(run, "word long, n long, first long").groupBy("word").agg(F.sum("n").alias("n"), F.sum("first").alias("first"))


@dataclass
class FrequentWords:
    """The most frequent words by key, their counts in all and in half 0, and their symbols (0 outside the vocabulary)."""

    keys: np.ndarray
    counts: np.ndarray
    first: np.ndarray
    symbols: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame, cached: int, vocabulary: int) -> FrequentWords:
        top = counts.orderBy(F.desc("n"), "word").limit(cached).toArrow()
        keys, n, first = top.column("word").to_numpy().view(np.uint64), top.column("n").to_numpy(), top.column("first").to_numpy()
        symbols = np.where(np.arange(len(keys)) < vocabulary - 1, np.arange(len(keys)) + 1, 0)
        order = np.argsort(keys)
        return cls(keys[order], n[order], first[order], symbols[order])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(count, count in half 0, symbol) of each key; zeros for words that are not among these."""
        if not len(self.keys):
            return tuple(np.zeros((3, len(keys)), np.int64))
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        here = self.keys[at] == keys
        return tuple(np.where(here, values[at], 0) for values in (self.counts, self.first, self.symbols))


def count_pairs(blocks: DataFrame, words: FrequentWords, size: int) -> np.ndarray:
    """[half, context, symbol]: pair counts over ``blocks``; ``size`` symbols."""

    def run(batches):
        total = np.zeros(2 * size * size, dtype=np.int64)
        for block, tokens in Tokens.of_blocks(batches):
            symbols = words.find(tokens.keys)[2]
            cells, n = np.unique((block["half"] * size + tokens.before(symbols)) * size + symbols, return_counts=True)
            total[cells] += n
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], names=["cell", "n"])

    found = blocks.mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(2 * size * size, dtype=np.int64)
    pairs[found.column("cell").to_numpy()] = found.column("n").to_numpy()
    return pairs.reshape(2, size, size)


def _estimates(pairs: np.ndarray, context: np.ndarray, symbol: np.ndarray) -> np.ndarray:
    """Maximum-likelihood estimates of each symbol by two, one and no symbols."""
    of_context, of_symbol = pairs.sum(axis=1), pairs.sum(axis=0)
    return np.stack([pairs[context, symbol] / np.maximum(of_context[context], 1), of_symbol[symbol] / max(of_symbol.sum(), 1),
                     np.full(len(symbol), 1 / len(pairs))])


def _buckets(pairs: np.ndarray) -> np.ndarray:
    """Each context's bucket: the binary magnitude of its frequency."""
    return np.ceil(np.log2(pairs.sum(axis=1) + 1)).astype(np.int64)


def mixture_weights(pairs: np.ndarray, rounds: int = 30) -> np.ndarray:
    """[estimate, bucket]: weights that make each half of the texts most likely by the other half's estimates."""
    weights, held_out = np.full((3, 64), 1 / 3), []
    for half in (0, 1):
        context, symbol = np.nonzero(pairs[half])
        held_out.append((pairs[half][context, symbol], _estimates(pairs[1 - half], context, symbol), _buckets(pairs[1 - half])[context]))
    n, estimates, bucket = (np.concatenate(x, axis=-1) for x in zip(*held_out))
    for _ in range(rounds):
        shares = weights[:, bucket] * estimates
        shares *= n / np.maximum(shares.sum(axis=0), 1e-300)
        got = np.stack([np.bincount(bucket, weights=s, minlength=64) for s in shares])
        weights = np.where(got.sum(axis=0) > 0, got / np.maximum(got.sum(axis=0), 1e-300), weights)
    return weights


def symbol_scores(pairs: np.ndarray) -> np.ndarray:
    """[context, symbol]: log10 of the interpolated probability."""
    weights, both = mixture_weights(pairs), pairs.sum(axis=0)
    bucket, out = _buckets(both), np.empty(both.shape, dtype=np.float32)
    single, even = both.sum(axis=0) / max(both.sum(), 1), np.full(len(both), 1 / len(both))
    for context in range(len(both)):
        mixed = weights[:, bucket[context]] @ np.stack([both[context] / max(both[context].sum(), 1), single, even])
        out[context] = np.log10(np.maximum(mixed, 1e-30))
    return out


def _rare(tokens: Tokens, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What a block has to ask for: its distinct pairs and words that are not ``known``; where each of these words, then each pair, is there."""
    return np.unique(np.concatenate([tokens.keys[~known], tokens.pairs()]), return_inverse=True)


def count_for_blocks(blocks: DataFrame, words: FrequentWords) -> DataFrame:
    """(half, block, share, n, other): counts in all texts and in the half that isn't the block's of all that ``_rare`` has for it.

    The keys are dealt into shares by their size; a block's counts are whole when its shares are joined in order.
    """
    bits = max((blocks.count() - 1).bit_length() - 2, 0)
    starts = np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)

    def ask(batches):
        for block, tokens in Tokens.of_blocks(batches):
            keys, which = _rare(tokens, words.find(tokens.keys)[0] > 0)
            bounds = pa.array(np.append(np.searchsorted(keys, starts), len(keys)), pa.int32())
            lists = (pa.ListArray.from_arrays(bounds, pa.array(x)) for x in (keys.view(np.int64), np.bincount(which).astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(starts), block["block"])), pa.array(np.full(len(starts), block["half"], np.int32)), pa.array(np.arange(len(starts), dtype=np.int32)), *lists],
                names=["block", "half", "share", "keys", "n"])

    def add_up(asked: pa.Table) -> pa.Table:
        keys, n = (asked.column(c).combine_chunks() for c in ("keys", "n"))
        sizes = keys.value_lengths().to_numpy()
        half, n = np.repeat(asked.column("half").to_numpy(), sizes), n.flatten().to_numpy()
        _, which = np.unique(keys.flatten().to_numpy(), return_inverse=True)
        first, second = (np.bincount(which, weights=n * (half == h))[which].astype(np.int64) for h in (0, 1))
        bounds = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
        lists = (pa.ListArray.from_arrays(bounds, pa.array(x)) for x in (first + second, np.where(half == 0, second, first)))
        return pa.table([asked.column("half"), asked.column("block"), asked.column("share"), *lists], names=["half", "block", "share", "n", "other"])

    asked = blocks.mapInArrow(ask, "block long, half int, share int, keys array<long>, n array<int>")
    return asked.groupBy("share").applyInArrow(add_up, "half int, block long, share int, n array<long>, other array<long>")


@dataclass
class Counted:
    """How often each token of a block, the one before it, and both together occur; the tokens' symbols.

    Counts are [column, token], with the columns n and other of ``count_for_blocks``, or only n.
    """

    words: np.ndarray
    contexts: np.ndarray
    pairs: np.ndarray
    symbols: np.ndarray

    @classmethod
    def of(cls, tokens: Tokens, half: int, words: FrequentWords, counts: pa.Table) -> Counted:
        """``counts``: the block's rows of ``count_for_blocks`` without ``half``."""
        n, first, symbols = words.find(tokens.keys)
        _, which = _rare(tokens, n > 0)
        found = np.stack([c.combine_chunks().flatten().to_numpy()[which] for c in counts.sort_by("share").columns[2:]])
        of_words, rare = np.stack([n, n - first if half == 0 else first])[:len(found)], int((n == 0).sum())
        of_words[:, n == 0] = found[:, :rare]
        return cls(of_words, np.stack([tokens.before(x) for x in of_words]), found[:, rare:], symbols)


def _magnitude(n: np.ndarray) -> np.ndarray:
    """As ``_buckets``, for counts."""
    return np.ceil(np.log2(n + 1)).astype(np.int64)


def pair_weights(gains: DataFrame, counts: DataFrame, rounds: int = 100) -> np.ndarray:
    """[bucket of the context]: the weight of word pairs that makes each half most likely by the other half's pairs.

    gains (bucket, step, held): how many tokens follow a context of that bucket, in a pair that the other half has too
    and that makes them likelier than the coarser estimate does by so many sixteenths of a power of two.
    counts: of all words, as each is a context as often as it occurs.
    """
    n, first = F.col("n"), F.col("first")
    halves = F.inline(F.array(F.struct(first.alias("held"), (n - first).alias("of")), F.struct((n - first).alias("held"), first.alias("of"))))
    bucket = F.greatest(F.ceil(F.log2(F.col("of") + 0.5)), F.lit(0)).cast("int")
    total = np.zeros(64)
    for r in counts.select(halves).groupBy(bucket.alias("bucket")).agg(F.sum("held").alias("held")).collect():
        total[r.bucket] = r.held
    hits = gains.groupBy("bucket", "step").agg(F.sum("held").alias("held")).toArrow()
    bucket, ratio, held = hits.column("bucket").to_numpy(), 2.0 ** (hits.column("step").to_numpy() / 16), hits.column("held").to_numpy()
    weights = np.full(64, 0.5)
    for _ in range(rounds):
        by_pair = weights[bucket] * ratio
        weights = np.bincount(bucket, weights=held * by_pair / (by_pair + 1 - weights[bucket]), minlength=64) / (total + 1)
    for b in range(1, 64):
        if not total[b]:
            weights[b] = weights[b - 1]
    return weights


def score_texts(df: DataFrame, training: Column, key: str = "doc_id", text: str = "text", vocabulary: int = 1024, cached: int = 1 << 18) -> DataFrame:
    """``key``, n_tokens, n_known, train_tokens, base_score and score for every row of ``df``.

    Learns from the rows for which ``training`` holds. A text's tokens are its words (runs of anything but
    space and tab to carriage return, A-Z lower-cased) and one end; a null text is empty. ``base_score`` is the
    log10 probability by word counts alone with half a count added to each word and one for all unseen ones,
    ``score`` the model's. The ``cached`` most frequent words are looked up in each task, all others and all pairs are
    counted for each block of texts, so there can be any number of them. ``vocabulary`` is the number of symbols of
    the coarser estimate.
    """
    half = F.when(training, F.pmod(F.xxhash64(key, text), F.lit(2))).otherwise(UNLEARNED)
    rows = df.select(half.cast("int").alias("half"), F.col(key).alias("id"), F.col(text).alias("text"))
    blocks = staged(in_text_blocks(rows).withColumn("block", F.monotonically_increasing_id()), "text_blocks")
    learned = blocks.where(F.col("half") != UNLEARNED)
    counts = staged(count_words(learned), "word_counts")
    total, distinct = (int(x or 0) for x in counts.agg(F.sum("n"), F.count("*")).first())
    words = FrequentWords.of(counts, cached, vocabulary)
    model = symbol_scores(count_pairs(learned, words, vocabulary))
    named = words.symbols > 0
    base_log = float(np.log10(total + 0.5 * (distinct + 1)))
    rest_log = float(np.log10(total - words.counts[named].sum() + 0.5 * (distinct - named.sum() + 1)))
    found = staged(count_for_blocks(blocks, words), "block_counts")

    def counted(texts, counts):
        (row, tokens), = Tokens.of_blocks(texts.combine_chunks().to_batches())
        block = Counted.of(tokens, row["half"], words, counts)
        logs = np.log10(block.words[0] + 0.5)
        return tokens, block, logs, model[tokens.before(block.symbols), block.symbols] + np.where(block.symbols == 0, logs - rest_log, 0.0)

    def gains(texts, counts):
        _, block, _, lower = counted(texts, counts)
        at = block.pairs[1] > 0
        seen, of = block.pairs[1][at], block.contexts[1][at]
        step = np.round(16 * (np.log2(seen / of) - lower[at].astype(np.float32) * np.log2(10))).astype(np.int64)
        cells, held = np.unique((_magnitude(of) << 16) + (1 << 15) + step, return_counts=True)
        return pa.table([cells >> 16, (cells & 0xFFFF) - (1 << 15), held], names=["bucket", "step", "held"])

    def scores(texts, counts):
        tokens, block, logs, lower = counted(texts, counts)
        weight = weights[_magnitude(block.contexts[0])]
        gain = np.log10(1 + weight / (1 - weight) * block.pairs[0] / np.maximum(block.contexts[0], 1) / 10.0 ** lower.astype(np.float32).astype(float))
        model = lower + np.log10(1 - weight) + gain.astype(np.float32)
        sums = [np.add.reduceat(x, tokens.bounds[:-1]) for x in ((block.words[0] > 0).astype(np.int64), logs - base_log, model)]
        return pa.table([texts.column("id").combine_chunks().flatten(), np.diff(tokens.bounds), *sums], names=["id", "n_tokens", "n_known", "base_score", "score"])

    by_block = learned.groupBy("block").cogroup(found.where(F.col("half") != UNLEARNED).drop("half").groupBy("block"))
    weights = pair_weights(staged(by_block.applyInArrow(gains, "bucket long, step long, held long"), "pair_gains"), counts)
    discard(counts)
    by_block = blocks.groupBy("block").cogroup(found.drop("half", "other").groupBy("block"))
    return by_block.applyInArrow(scores, f"id {dict(df.dtypes)[key]}, n_tokens long, n_known long, base_score double, score double").select(
        F.col("id").alias(key), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
