"""Linking documents whose sets of word n-grams have a high Jaccard similarity, and grouping them.

The join keeps a token-group matrix: documents that resemble each other form groups, and the matrix lists
for each token (an n-gram's 64-bit key) the groups in whose union it occurs. A document is compared with a
group only where a shared token still allows an overlap large enough for a link.

1. Tokens get one order, rare ones first by a count sketch of fixed size that covers all documents. Two
   sets can only be linked if they share one of their first tokens, so the matrix needs only those. The
   order affects speed, never results.
2. Documents with equal sets become one. Each document is compared with the leader of every token it
   shares: the document that has the fewest rarer tokens. Links to leaders form the groups.
3. Each document is held against the groups it doesn't belong to. Where the bound allows a link with a
   group's union, the group is opened and its members that share the token are compared one by one.

A large group of near copies therefore costs a comparison with its leader for each document, not all pairs,
and pairs are left out only where they cannot link or are connected already.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soclake.llm.components import components
from soclake.llm.staging import discard, staged
from soclake.llm.words import as_bytes, in_blocks, mixed, shingle_sets

SKETCH_BITS = 18


def _sketch_slots(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def token_sketch(texts: DataFrame, width: int) -> np.ndarray:
    """How many documents hold a token of each of 2**18 hash slots, over all of ``texts`` (one column)."""

    def run(batches):
        total = np.zeros(1 << SKETCH_BITS, dtype=np.int64)
        for batch in batches:
            for _, block in in_blocks(as_bytes(batch.column(0))):
                for tokens in shingle_sets(block, width):
                    np.add.at(total, _sketch_slots(tokens), 1)
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total[slots])], names=["slot", "n"])

    found = texts.mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    sketch = np.zeros(1 << SKETCH_BITS, dtype=np.int64)
    sketch[found.column("slot").to_numpy()] = found.column("n").to_numpy()
    return sketch


def _first_tokens(sketch: np.ndarray, width: int, percent: int) -> Callable:
    """A function that gives each text's set size, a key of the whole set, and its first tokens in order."""

    def run(batches):
        for batch in batches:
            sizes, wholes, firsts = [], [], []
            for _, block in in_blocks(as_bytes(batch.column(1))):
                for tokens in shingle_sets(block, width):
                    n = len(tokens)
                    order = np.lexsort((tokens, sketch[_sketch_slots(tokens)]))[:n - (percent * n + 99) // 100 + 1]
                    sizes.append(n)
                    wholes.append(int(mixed(tokens ^ np.uint64(n)).sum(dtype=np.uint64).view(np.int64)))
                    firsts.append(tokens[order].view(np.int64))
            bounds = np.cumsum([0, *map(len, firsts)])
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *firsts])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(wholes, pa.int64()), lists],
                                             names=["doc", "n", "whole", "tokens"])

    return run


def _can_link(n: str, left: str, other_n: str, other_left: str, percent: int) -> Column:
    """Whether sets of n and other_n tokens can link if they share none before the last ``left`` ones of each."""
    most = F.least(F.col(left), F.col(other_left))
    return most * (100 + percent) >= (F.col(n) + F.col(other_n)) * percent


def _compared(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose whole sets reach the similarity."""

    def run(batches):
        for batch in batches:
            keep = []
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                for a, b in zip(shingle_sets(as_bytes(part.column(2)), width), shingle_sets(as_bytes(part.column(3)), width)):
                    same = len(np.intersect1d(a, b, assume_unique=True))
                    keep.append(100 * same >= percent * (len(a) + len(b) - same) > 0)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    with_a = pairs.join(texts.toDF("a", "text_a"), "a")
    with_both = with_a.join(texts.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b")
    return with_both.mapInArrow(run, "a long, b long")


def ngram_components(df: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """``key``, n_shingles and component_id for every row of ``df``.

    Words are runs of anything but space and tab to carriage return, with A-Z lower-cased. A row's set
    holds its distinct runs of ``width`` words, or all its words as one run where it has fewer; it is empty
    for a null or wordless text, which links with nothing. Rows link when the intersection of their sets is
    at least ``percent`` hundredths of the union. component_id is the smallest key that links lead to, the
    row's own included. Rows that repeat a key count as one document in links; a null key keeps a null
    component. Other columns of ``df`` are not read.
    """
    docs = df.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    sketch = token_sketch(docs.select("text"), width)
    sets = staged(docs.mapInArrow(_first_tokens(sketch, width, percent), "doc long, n long, whole long, tokens array<long>"), "token_sets")

    # Rows with equal sets become one; it stands for all of them.
    filled = sets.where("n > 0 and doc is not null")
    same = staged(filled.groupBy("whole", "n").agg(F.min("doc").alias("first"), F.count("*").alias("copies")), "equal_sets")
    copies = staged(filled.select("doc", "whole", "n").join(same.where("copies > 1"), ["whole", "n"]).select(F.col("doc").alias("a"), F.col("first").alias("b")), "copies")
    distinct = filled.join(same.select("whole", "n", F.col("first").alias("doc")), ["whole", "n", "doc"], "left_semi")
    tokens = distinct.select("doc", "n", F.posexplode("tokens").alias("at", "token")).select("token", "doc", "n", (F.col("n") - F.col("at")).alias("left"))

    # The leader of a token: the document with the most tokens left after it, and so the fewest rarer ones.
    leaders = staged(tokens.groupBy("token").agg(F.count("*").alias("holders"), F.max(F.struct("left", (-F.col("doc")).alias("minus"), "n")).alias("top"))
                     .where("holders > 1").select("token", (-F.col("top.minus")).alias("leader"), F.col("top.n").alias("leader_n"), F.col("top.left").alias("leader_left")), "leaders")
    shared = staged(tokens.join(leaders, "token"), "shared_tokens")
    sizes = staged(sets.select("doc", "n"), "set_sizes")
    discard(sets, same, leaders)
    to_leaders = staged(shared.where("doc != leader").where(_can_link("n", "left", "leader_n", "leader_left", percent))
                        .select(F.col("doc").alias("a"), F.col("leader").alias("b")).distinct(), "leader_pairs")
    held = shared.select("doc").distinct()
    texts = staged(docs.join(held, "doc", "left_semi").dropDuplicates(["doc"]), "shared_texts")
    linked = staged(_compared(to_leaders, texts, width, percent), "leader_links")
    groups = staged(components(linked), "groups")

    others = staged(_pairs_across_groups(shared, groups, percent).join(to_leaders, ["a", "b"], "left_anti"), "group_pairs")
    discard(shared, groups, to_leaders)
    across = staged(_compared(others, texts, width, percent), "group_links")
    discard(texts, others)
    found = components(linked.union(across).union(copies)).select(F.col("node").alias("doc"), "component")
    return sizes.join(staged(found.distinct(), "components"), "doc", "left").select(
        F.col("doc").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id"))


def _pairs_across_groups(shared: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents of different groups that share a first token and can still link."""
    rows = shared.select("token", "doc", "n", "left").join(groups.toDF("doc", "component"), "doc", "left")
    rows = staged(rows.select("token", "doc", "n", "left", F.coalesce("component", "doc").alias("of")), "matrix_rows")
    matrix = rows.groupBy("token", "of").agg(F.max("left").alias("most_left"), F.min("n").alias("least_n"))
    several = matrix.groupBy("token").agg(F.count("*").alias("groups")).where("groups > 1")
    matrix = staged(matrix.join(several.select("token"), "token", "left_semi"), "token_groups")
    query = rows.join(matrix.select("token").distinct(), "token", "left_semi")
    opened = query.join(matrix.withColumnRenamed("of", "group"), "token").where("of != group").where(
        _can_link("n", "left", "least_n", "most_left", percent)).select("token", "doc", "n", "left", "group")
    member = rows.select("token", F.col("of").alias("group"), F.col("doc").alias("member"), F.col("n").alias("member_n"), F.col("left").alias("member_left"))
    pairs = opened.join(member, ["token", "group"]).where(_can_link("n", "left", "member_n", "member_left", percent))
    return pairs.select(F.greatest("doc", "member").alias("a"), F.least("doc", "member").alias("b")).distinct()
