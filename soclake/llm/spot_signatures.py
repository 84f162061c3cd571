"""Fingerprints of documents from chains of content words that follow common words.

Common words ("the", "of") are spread evenly through prose but are rare in menus and boilerplate. Each one
starts a signature: the next two content words. A document's fingerprint is its set of signatures as hashes,
so a change touches only the signatures around it. Where common words are missing, every pair of words is a
signature, so that tables, lists and other languages are read whole. Fingerprints are compared by Jaccard similarity, and
only where their sizes allow the wanted value. Only built-in DataFrame functions run on the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "a an and are as at be but by for from had has have he her his i in is it its not of on or that the their they this to was were which will with you "
    "als auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für hat ich im ist mit nach nicht sich sie sind so um und von vor wie wird zu zum zur "
    "au aux avec ce cette dans de du elle en est et il ils la le les leur mais ne nous on ou par pas plus pour que qui sa se ses son sont sur un une vous "
    "al como con del el ella ellos era esta este fue ha hay las lo los más me muy no o para pero por según ser si sin su sus también tiene y ya"
).split()

#: Stands for a common word; no text has it after its words were taken apart.
MARK = "\u0001"
CHAIN = rf"{MARK}(?=[{MARK} ]*([^{MARK} ]+[{MARK} ]+[^{MARK} ]+))"

#: Stands at both ends of a text.
EDGE = "\u0002"

#: Two words in a row, wherever they begin in a stretch without common words.
PAIR = rf"(?<![^{MARK}{EDGE} ])(?=([^{MARK}{EDGE} ]+ [^{MARK}{EDGE} ]+))"

#: A stretch at an end of the text, or one of more than eight words.
READ_WHOLE = f"{EDGE}|^(?:[^ ]+ ){{8}}"


def _chains_and_pairs(marked: Column) -> Column:
    """The signatures in a text whose common words are replaced by MARK."""
    chains = F.regexp_extract_all(F.concat(F.lit(f"{MARK} "), marked), F.lit(CHAIN), F.lit(1))
    stretches = F.split(F.concat(F.lit(EDGE), marked, F.lit(EDGE)), f" ?{MARK}[{MARK} ]*")
    bare = F.filter(stretches, lambda s: s.rlike(READ_WHOLE))
    return F.concat(chains, F.regexp_extract_all(F.array_join(bare, MARK), F.lit(PAIR), F.lit(1)))


def signatures(text: Column) -> Column:
    """The distinct hashes (below 2**32) of a text's signatures.

    The start of a text counts as a common word. All pairs of words are signatures before a text's first common
    word, after its last, and between common words that are more than eight words apart. A text with fewer than
    two content words has one signature, all its words; a text without letters and digits has none, and neither
    has null.
    """
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+", " "))
    marked = F.array_join(F.transform(F.split(plain, " "), lambda w: F.when(w.isin(*COMMON_WORDS), MARK).otherwise(w)), " ")
    # Bound as the one element of an array, so that it is computed once for both kinds of signature.
    found = F.flatten(F.transform(F.array(marked), _chains_and_pairs))
    hashed = F.array_distinct(F.transform(found, lambda c: F.xxhash64(c).bitwiseAND(F.lit(0xFFFFFFFF))))
    whole = F.when(plain == "", F.array().cast("array<long>")).otherwise(F.array(F.xxhash64(plain).bitwiseAND(F.lit(0xFFFFFFFF))))
    return F.when(F.size(hashed) > 0, hashed).otherwise(whole)


def fingerprint(signature_set: Column) -> Column:
    """A set of signatures as text: sorted hexadecimal numbers."""
    return F.array_join(F.transform(F.array_sort(signature_set), F.hex), " ")


def likeness(a: Column, b: Column, at_least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets; 0 where their sizes alone rule out ``at_least``.

    Two empty sets are alike (1).
    """
    same = F.size(F.array_intersect(a, b))
    apart = F.least(F.size(a), F.size(b)) < at_least * F.greatest(F.size(a), F.size(b))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).when(apart, 0.0).otherwise(same / (F.size(a) + F.size(b) - same))


def with_next(df: DataFrame, key: str, column: str) -> tuple[DataFrame, Window]:
    """``df`` dealt into ranges of descending ``key``, and the window in which the next row follows.

    Every range ends with a copy of the row that follows it (``is_copy``), so no row needs another range;
    the first row follows the last. A null key comes last. Among rows that repeat a key, a hash of
    ``column`` decides.
    """
    order = F.coalesce(F.col(key), F.lit(-(2**63))).cast("long")
    ranges = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = df.agg(F.percentile_approx(order, [i / ranges for i in range(1, ranges)] or [0.5], 100 * ranges)).first()[0]
    bounds = F.array(*[F.lit(b).cast("long") for b in sorted(set(found or []))]).cast("array<long>")
    dealt = df.withColumn("order", order).withColumn("range", F.size(F.filter(bounds, lambda b: b > F.col("order"))))
    firsts = [tuple(r) for r in dealt.groupBy("range").agg(F.max("order")).orderBy("range").collect()]
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    copies = dealt.where(F.col("order").isin(list(before)))
    if before:
        table = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])
        copies = copies.withColumn("range", F.element_at(table, F.col("order")))
    both = dealt.withColumn("is_copy", F.lit(False)).unionByName(copies.withColumn("is_copy", F.lit(True)))
    return both, Window.partitionBy("range").orderBy("is_copy", F.desc("order"), F.xxhash64(column))


def edited_fingerprints(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How each document's fingerprint changes when its last third is replaced by the next document's start.

    Gives ``key``, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next for every
    row. The next document is the one with the next smaller key, and the first after the last. Null counts as
    empty.
    """
    docs, following = with_next(df.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")), "id", "text")
    sets = docs.withColumn("next", F.lead("text").over(following)).withColumn("own", signatures(F.col("text")))
    sets = sets.withColumn("next_own", F.lead("own").over(following)).where("not is_copy")
    n = F.length("text")
    third = F.floor(n / 3).cast("int")
    edited = sets.withColumn("edited", F.concat(F.substring("text", F.lit(1), n - third), F.substring("next", F.lit(1), third)))
    edited = edited.withColumn("edited_own", signatures(F.col("edited")))
    return edited.select(
        F.col("id").alias(key), n.cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprint(F.col("own")).alias("fingerprint"), fingerprint(F.col("edited_own")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited_own")).alias("near_edited"), likeness(F.col("own"), F.col("next_own")).alias("near_next"))
