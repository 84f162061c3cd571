"""How much the sources of a corpus differ in the words they use, language by language.

Texts are counted as whitespace chunks ("word," and "word" are two), a block of documents at a time. Each chunk
that occurs anywhere is split into its terms once; the terms are then joined back to the blocks' counts. So the
expensive splitting depends on the number of different chunks, and what is shuffled on the number of different
chunks in a block, not on the length of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from soclake.llm.staging import discard, staged

#: Runs of letters: A-Z, a-z and everything beyond ASCII.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"

#: Shares are whole numbers of this part.
PARTS = 1_000_000_000
#: Added to every count, so that a term that a source lacks has a share too.
ADDED = 5
#: Cells (term and source) that one task compares at a time.
CELLS = 4_000_000

_BLOCK = pa.schema([("block", pa.int64()), ("lang", pa.string()), ("chunk", pa.string()), ("documents", pa.int64()), ("docs", pa.list_(pa.int16())),
                    ("sources", pa.list_(pa.string())), ("counts", pa.list_(pa.int64()))])


def _lists(starts: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)), pa.int32()), values)


def _block_counts(block: int, lang: pa.Array, source: pa.Array, text: pa.Array, listed: int) -> pa.RecordBatch:
    """A row for each language and chunk in the block, with its count in each source."""
    chunks = pc.ascii_split_whitespace(pc.ascii_lower(text))
    coded = chunks.flatten().dictionary_encode()
    lang, source = lang.dictionary_encode(), source.dictionary_encode()
    lang_of, source_of = lang.indices.to_numpy(), source.indices.to_numpy()
    order = np.lexsort((source_of, lang_of))  # documents by language and source, so that a chunk's are too
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    keys, times = np.unique(coded.indices.to_numpy().astype(np.int64) * len(order) + np.repeat(place, pc.list_value_length(chunks).to_numpy()), return_counts=True)
    chunk, doc = keys // len(order), order[keys % len(order)]
    filled = np.array([len(c) > 0 for c in coded.dictionary.to_pylist()], bool)[chunk] if len(keys) else np.zeros(0, bool)
    chunk, doc, times = chunk[filled], doc[filled], times[filled]

    row_starts = np.ones(len(chunk), bool)
    row_starts[1:] = (chunk[1:] != chunk[:-1]) | (lang_of[doc[1:]] != lang_of[doc[:-1]])
    item_starts = row_starts.copy()
    item_starts[1:] |= source_of[doc[1:]] != source_of[doc[:-1]]
    rows, items = np.flatnonzero(row_starts), np.flatnonzero(item_starts)
    in_items = np.searchsorted(items, rows)
    documents = np.diff(np.append(rows, len(chunk)))
    few = documents < listed
    docs = doc[np.repeat(few, documents)].astype(np.int16)
    sums = np.add.reduceat(times, items) if len(items) else times
    return pa.RecordBatch.from_arrays([
        pa.array(np.full(len(rows), block, np.int64)), lang.dictionary.take(pa.array(lang_of[doc[rows]])), coded.dictionary.take(pa.array(chunk[rows])),
        pa.array(documents, pa.int64()), _lists(np.cumsum(few * documents) - few * documents, pa.array(docs)), _lists(in_items, source.dictionary.take(pa.array(source_of[doc[items]]))), _lists(in_items, pa.array(sums.astype(np.int64)))],
        schema=_BLOCK)


def chunk_counts(df: DataFrame, text: str, listed: int, block_bytes: int = 32 << 20) -> DataFrame:
    """(block, lang, chunk, documents, docs, sources, counts) for blocks of rows that hold about ``block_bytes`` of text.

    ``docs`` numbers the rows within their block if they are fewer than ``listed``, and is empty otherwise.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            lang, source, texts = (pc.fill_null(c, "").cast(pa.string()) for c in batch.columns)
            reach = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64))
            first = 0
            while first < len(texts):
                held = reach[first - 1] if first else 0
                end = min(max(int(np.searchsorted(reach, held + block_bytes)), first + 1), first + 30_000)
                part = slice(first, end)
                yield _block_counts(block, lang[part], source[part], texts[part], listed)
                first, block = end, block + 1

    schema = "block long, lang string, chunk string, documents long, docs array<short>, sources array<string>, counts array<long>"
    return df.select("lang", "source", text).mapInArrow(run, schema)


def term_counts(df: DataFrame, text: str = "text", least_documents: int = 30) -> DataFrame:
    """(lang, source, term, n): how often each term occurs, for terms in ``least_documents`` documents of their language.

    A term is in at least as many documents as any of its chunks, and in at most as many as all of them together. Only
    where that leaves the question open are its distinct documents counted. Each row of ``df`` is a document; null
    counts as empty. Only A-Z is lower-cased.
    """
    chunks = staged(chunk_counts(df, text, least_documents), "chunk_counts")
    in_langs = chunks.select("chunk", "lang", "documents").repartition("chunk").groupBy("chunk", "lang").agg(F.sum("documents").alias("documents"))
    split = in_langs.groupBy("chunk").agg(F.collect_list(F.struct("lang", "documents")).alias("langs")).select(
        "chunk", "langs", F.explode(F.regexp_extract_all("chunk", F.lit(TERM), F.lit(0))).alias("term"))
    terms = staged(split.select("chunk", "term", F.inline("langs")), "chunk_terms")
    bounds = terms.groupBy("lang", "term").agg(F.sum("documents").alias("most"), F.max("documents").alias("least")).where(F.col("most") >= least_documents)
    frequent = terms.join(bounds, ["lang", "term"]).select("lang", "chunk", "term", (F.col("least") >= least_documents).alias("sure"))
    found = staged(chunks.join(frequent, ["lang", "chunk"]).select("block", "lang", "term", "sure", F.when(~F.col("sure"), F.col("docs")).alias("docs"), "sources", "counts"), "found_terms")
    discard(chunks, terms)

    distinct = found.where("not sure").groupBy("block", "lang", "term").agg(F.size(F.array_distinct(F.flatten(F.collect_list("docs")))).alias("documents"))
    enough = distinct.groupBy("lang", "term").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= least_documents)
    kept = found.where("sure").unionByName(found.where("not sure").join(enough.select("lang", "term"), ["lang", "term"], "left_semi"))
    each = kept.select("lang", "term", F.explode(F.arrays_zip("sources", "counts")).alias("item"))
    counts = staged(each.groupBy("lang", F.col("item.sources").alias("source"), "term").agg(F.sum("item.counts").alias("n")), "term_counts")
    discard(found)
    return counts


def _share(n: Column, total: Column, terms: Column) -> Column:
    """1 + floor(PARTS * (n + ADDED) / (total + ADDED * terms)), exact beyond 64 bits; 0 without terms."""
    above = F.lit(PARTS).cast("decimal(10,0)") * (n + ADDED).cast("decimal(20,0)")
    below = (total + ADDED * terms).cast("decimal(20,0)")
    return F.when(terms > 0, 1 + F.call_function("div", above, below)).otherwise(F.lit(0).cast("long"))


def _distances(cells: pa.Table) -> pa.Table:
    """The summed differences of every two sources' shares over the terms of one bucket.

    A row without a term holds a source's share of the terms that it lacks.
    """
    base = pc.is_null(cells["term"])
    own = cells.filter(base).sort_by("source")
    sources, given = own["source"].combine_chunks(), cells.filter(pc.invert(base))
    term = given["term"].combine_chunks().dictionary_encode()
    shares = np.repeat(own["share"].to_numpy()[:, None], len(term.dictionary), axis=1)
    shares[pc.index_in(given["source"], value_set=sources).to_numpy(), term.indices.to_numpy()] = given["share"].to_numpy()
    n = len(sources)
    sums = np.array([np.abs(shares - s).sum(axis=1) for s in shares]).reshape(n, n)
    left, right = np.nonzero(~np.eye(n, dtype=bool))
    return pa.table({"lang": pa.array([cells["lang"][0].as_py()] * len(left), pa.string()), "source": sources.take(pa.array(left)), "item": sources.take(pa.array(right)),
                     "value": pa.array(sums[left, right], pa.int64())})


def source_divergence(df: DataFrame, text: str = "text", least_documents: int = 30, top: int = 50) -> DataFrame:
    """lang, source, part, item, value and rank: which sources of a language differ, and by which terms.

    A source's share of a term is its smoothed part of all kept terms, in ``PARTS``. In the part ``pair``, item is
    another source of the language and value the sum of the differences of their shares. In the part ``term``, item is
    one of the ``top`` terms that the source has more of than its language, and value the difference.

    ``df`` has the columns lang, source and ``text``; null counts as empty in each, and other columns don't matter.
    Repeated rows count as documents of their own. Equal values rank by item. A source without kept terms is compared
    like any other; a language's only source has no pairs, and an empty table gives no rows.
    """
    df = df.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"), F.col(text).alias("text"))
    counts = term_counts(df, "text", least_documents)
    totals = df.select("lang", "source").distinct().join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
    totals = totals.withColumn("total", F.coalesce("total", F.lit(0).cast("long")))
    in_lang = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    langs = totals.groupBy("lang").agg(F.count("*").alias("sources"), F.sum("total").alias("lang_total")).join(
        in_lang.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left").withColumn("terms", F.coalesce("terms", F.lit(0).cast("long")))
    groups = staged(totals.join(langs, "lang").withColumn("buckets", F.ceil((F.col("terms") * F.col("sources") + 1) / CELLS)), "source_totals")

    shares = counts.join(groups, ["lang", "source"]).withColumn("share", _share(F.col("n"), F.col("total"), F.col("terms")))
    cells = shares.select("lang", F.pmod(F.xxhash64("term"), "buckets").alias("bucket"), "term", "source", "share")
    lacking = groups.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("buckets") - 1)).alias("bucket"), F.lit(None).cast("string").alias("term"), "source",
                            _share(F.lit(0).cast("long"), F.col("total"), F.col("terms")).alias("share"))
    distances = cells.union(lacking).groupBy("lang", "bucket").applyInArrow(_distances, "lang string, source string, item string, value long")
    pairs = distances.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.withColumn("rank", F.row_number().over(by_value))

    more = shares.join(in_lang, ["lang", "term"]).select("lang", "source", F.col("term").alias("item"), (F.col("share") - _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))).alias("value"))
    telling = more.where("value > 0").withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top)
    columns = "lang", "source", "part", "item", "value", "rank"
    return pairs.withColumn("part", F.lit("pair")).select(*columns).union(telling.withColumn("part", F.lit("term")).select(*columns))
