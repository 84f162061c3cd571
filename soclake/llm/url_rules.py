"""Allowing and blocking URLs by host and path rules, as a sort-merge range join.

A rule names a host and the beginning of a path, and fits that host and all its subdomains. Each URL asks
once for its host and once for every parent domain. A question's key is the reversed host and then the path
(``org.example/es/12``), so the questions that a rule fits are one interval of the sorted keys, and the
intervals of two rules are nested or apart. One range-partitioned sort brings rules and questions together;
a sweep over each range then keeps a stack of the open rules and answers with the innermost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from soclake.llm.staging import staged

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """The host between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty where there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _reversed_host(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def _sort_key(reversed_host: Column, path: Column) -> Column:
    """Bytes that sort by host, then path; a NUL ends the host so that no host is another's prefix."""
    return F.concat(reversed_host.cast("binary"), F.unhex(F.lit("00")), path.cast("binary"))


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url", default: str = "allow") -> DataFrame:
    """``key``, host, path, rule and verdict for every row of ``pages``.

    ``rules`` has the columns host, path and verdict. Of the rules that fit a URL, the longest (host and path
    together) wins; of equal ones, the one with the longer host, then ``block`` before ``allow``. Without a
    fitting rule, rule is null and the verdict is ``default``. A null URL or one without ``://`` has an empty
    host and path and fits no rule. Rules with a null host, path or verdict are left out. Rows may repeat
    their key or URL; each gets its own answer.
    """
    asked = staged(pages.select(F.col(key).alias("id"), F.monotonically_increasing_id().alias("row"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path")), "urls")
    labels = F.reverse(F.split("host", r"\."))
    depth = F.sequence(F.lit(1), F.size(labels))
    questions = asked.where("host != ''").select("row", "path", F.explode(F.transform(depth, lambda n: F.array_join(F.slice(labels, 1, n), "."))).alias("domain"))
    usable = rules.select("host", "path", "verdict").where("host is not null and path is not null and verdict is not null").distinct()
    bounds = usable.withColumn("rule_key", _sort_key(_reversed_host(F.col("host")), F.col("path")))

    # step 1 opens a rule, 2 asks, 3 closes; a rule's interval ends before the first key that it doesn't begin.
    none = F.lit(None)
    events = questions.select(_sort_key(F.col("domain"), F.col("path")).alias("at"), F.lit(2).alias("step"), "row", *[none.cast("string").alias(c) for c in ("host", "path", "verdict")])
    for step, end in ((1, ""), (3, "FF")):
        events = events.union(bounds.select(F.concat("rule_key", F.unhex(F.lit(end))), F.lit(step), none.cast("long"), "host", "path", "verdict"))
    spread = events.withColumn("tie", F.xxhash64("row"))
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = staged(spread.repartitionByRange(parts, "at", "step", "tie").withColumn("range", F.spark_partition_id()), "url_ranges")

    # A rule is opened again at the start of every range that its interval reaches.
    marks = ranged.where("step != 2")
    reach = marks.groupBy("host", "path", "verdict").agg(F.min("range").alias("first"), F.max("range").alias("last"), F.min("at").alias("at"), F.max("at").alias("end"))
    opened = reach.withColumn("range", F.explode(F.sequence("first", "last")))
    again = opened.select("at", F.lit(1).alias("step"), none.cast("long").alias("row"), "host", "path", "verdict", "range").union(
        opened.select("end", F.lit(3), none.cast("long"), "host", "path", "verdict", "range"))
    swept = ranged.where("step = 2").select(again.columns).union(again)

    so_far = Window.partitionBy("range").orderBy("at", "step", F.col("verdict")).rowsBetween(Window.unboundedPreceding, 0)
    change = F.when(F.col("step") == 1, 1).when(F.col("step") == 3, -1).otherwise(0)
    stacked = swept.withColumn("height", F.sum(change).over(so_far))
    level = Window.partitionBy("range", "height").orderBy("at", "step", F.col("verdict")).rowsBetween(Window.unboundedPreceding, 0)
    top = F.last(F.when(F.col("step") == 1, F.struct("host", "path", "verdict")), ignorenulls=True).over(level)
    found = stacked.withColumn("top", top).where("step = 2 and height > 0").select("row", "top")
    longest = F.struct(F.length(F.concat("top.host", "top.path")).alias("size"), F.length("top.host").alias("host_size"), (F.col("top.verdict") == "block").alias("blocks"), F.col("top"))
    best = staged(found.groupBy("row").agg(F.max(longest).alias("best")), "url_answers")
    return asked.join(best, "row", "left").select(
        F.col("id").alias(key), "host", "path", F.concat("best.top.host", "best.top.path").alias("rule"), F.coalesce("best.top.verdict", F.lit(default)).alias("verdict"))
