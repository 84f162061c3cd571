"""Mixing documents so that domains get wanted shares of the tokens.

A classifier learned from a labelled table gives each document a probability for every domain. Documents
then get rates between 0 and 1 (the chance to be kept) whose expected tokens per domain come as close as
possible to the targets, by projected gradient descent on the squared relative error. Each step reads one
small written table and brings one number per domain to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from soclake.llm.staging import staged

TOKEN = r"[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}\s]+"
#: Stands among a text's features where most of its tokens repeat earlier ones.
REPETITIVE = "\u0001repetitive"
#: Stands among every text's features; it adds what is known before any word is read.
START = "\u0001any"
#: Words of at least this length also count by their beginning, since endings vary. No token mixes
#: letters with other characters, so none looks like a marked beginning.
STEM = 5
STEM_MARK = "\u0001begins"


def _with_features(texts: DataFrame, telling: list[str] | None = None) -> DataFrame:
    """``texts`` with its column ``text`` replaced by n_tokens and words.

    ``words`` holds the distinct tokens (lower-cased words and runs of other characters; none for null), the
    beginnings of long ones, START, and REPETITIVE where most tokens repeat; only those in ``telling``, if it is given.
    """
    tokens = F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(TOKEN), F.lit(0))
    cut = texts.withColumn("tokens", tokens).withColumns({"n_tokens": F.size("tokens").cast("long"), "whole": F.array_distinct("tokens")})
    cut = cut.withColumn("begun", F.transform("whole", lambda w: F.substring(w, 1, STEM)))
    if telling is None:
        whole, begun = F.col("whole"), F.array_distinct(F.filter("begun", lambda w: F.length(w) == STEM))
    else:
        none = F.array().cast("array<string>")
        begun, whole = (F.array_intersect(c, F.array(*[F.lit(w) for w in known]) if known else none) for c, known in (
            ("begun", [w.removesuffix(STEM_MARK) for w in telling if w.endswith(STEM_MARK)]), ("whole", [w for w in telling if not w.endswith(STEM_MARK)])))
    marks = F.when(F.size("whole") * 4 < F.size("tokens"), F.array(F.lit(START), F.lit(REPETITIVE))).otherwise(F.array(F.lit(START)))
    words = F.concat(whole, F.transform(begun, lambda w: F.concat(w, F.lit(STEM_MARK))), marks)
    return cut.withColumn("words", words).drop("text", "tokens", "whole", "begun")


def _sum(columns: list[Column]) -> Column:
    return reduce(Column.__add__, columns)


@dataclass
class DomainModel:
    """A logistic regression over which of a bounded number of telling words a document has.

    ``change`` says what a word adds to the logarithm of each domain's chance; every text has the word START.
    """

    domains: list[str]
    change: dict[str, list[float]]

    def probabilities(self, df: DataFrame, key: str, text: str) -> DataFrame:
        """``key``, n_tokens, and p0, p1, ... (the probability of each domain) for every row of ``df``."""
        table = df.sparkSession.createDataFrame([(w, *c) for w, c in self.change.items()], ", ".join(["word string", *[f"s{i} double" for i in range(len(self.domains))]]))
        texts = df.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("id"), F.col(text).alias("text"))
        # Every text has START. Before explode, Spark would filter out empty arrays, and split each text again for that.
        words = _with_features(texts, list(self.change)).select("row", "id", "n_tokens", F.explode_outer("words").alias("word"))
        logs = [F.col(f"s{i}") for i in range(len(self.domains))]
        scored = words.join(F.broadcast(table), "word").groupBy("row", "id", "n_tokens").agg(*[F.sum(x).alias(f"s{i}") for i, x in enumerate(logs)])
        top = F.array_max(F.array(*logs))
        return scored.select(F.col("id").alias(key), "n_tokens", *[(F.exp(x - top) / _sum([F.exp(y - top) for y in logs])).alias(f"p{i}") for i, x in enumerate(logs)])


def _regression(has: np.ndarray, domain: np.ndarray, weight: np.ndarray, penalty: float, steps: int = 400) -> np.ndarray:
    """[word, domain]: what each word adds, fitted by accelerated gradient descent with a step size for each word.

    ``has`` says which texts (rows) have which words, the first being START, which alone has no ``penalty``.
    """
    decay = np.full((has.shape[1], 1), penalty)
    decay[0] = 0.0
    size = 0.5 * (has.T @ (weight * has.sum(axis=1)))[:, None] + decay
    wanted, change = np.eye(domain.max() + 1)[domain], np.zeros((has.shape[1], domain.max() + 1))
    ahead = change
    for step in range(steps):
        logs = has @ ahead
        chance = np.exp(logs - logs.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        before, change = change, ahead - (has.T @ (weight[:, None] * (chance - wanted)) + decay * ahead) / size
        ahead = change + step / (step + 3) * (change - before)
    return change


def fit_domains(texts: DataFrame, labelled: DataFrame, key: str = "doc_id", text: str = "text", domain: str = "domain",
                language: str | None = None, sample_rows: int = 4000, words: int = 200, least_gain: float = 6.0, penalty: float = 0.5) -> DomainModel:
    """Learn domains from the texts whose keys the table ``labelled`` (``key``, ``domain``) lists.

    Fits on at most ``sample_rows`` labelled rows, dealt evenly over domains and languages, chosen by a hash of
    the key, and weighted by their domain's share of the labels. ``language`` names the column of ``texts`` that tells
    languages apart; without it, or where it is null, texts count as one language. Each language keeps the ``words``
    words that tell most about the domain, if they reach ``least_gain`` (half of the G statistic), since some words
    among many seem telling by chance. Rows with a null key or domain are left out; without any other, the model
    has no domains.
    """
    spoken = F.coalesce(F.col(language).cast("string"), F.lit("")) if language else F.lit("")
    usable = labelled.where(F.col(key).isNotNull() & F.col(domain).isNotNull()).select(F.col(key).alias("id"), F.col(domain).cast("string").alias("domain"))
    known = texts.select(F.col(key).alias("id"), spoken.alias("spoken")).join(usable, "id").distinct()
    turn = F.row_number().over(Window.partitionBy("domain", "spoken").orderBy(F.xxhash64("id"), "id"))
    picked = known.withColumn("turn", turn).where(F.col("turn") <= sample_rows).orderBy("turn", F.xxhash64("id"), "id", "domain", "spoken").limit(sample_rows).drop("turn").collect()
    if not picked:
        return DomainModel([], {})
    labels = {r[0]: r[1] for r in known.groupBy("domain").count().collect()}
    names = sorted({r["domain"] for r in picked})
    sample = texts.sparkSession.createDataFrame(picked, known.schema)
    bodies = texts.where(F.col(key).isin(list({r["id"] for r in picked}))).select(F.col(key).alias("id"), spoken.alias("spoken"), F.col(text).alias("text"))
    rows = staged(_with_features(bodies.join(F.broadcast(sample), ["id", "spoken"]).dropDuplicates(["id", "domain", "spoken"])), "labelled_words")
    per_domain = [F.count(F.when(F.col("domain") == d, 1)).alias(f"n{i}") for i, d in enumerate(names)]
    n = [F.col(f"n{i}") for i in range(len(names))]
    sizes = rows.groupBy("spoken").agg(*per_domain).select("spoken", *[(x / _sum(n)).alias(f"e{i}") for i, x in enumerate(n)])
    found = rows.select("id", "domain", "spoken", F.explode("words").alias("word"))
    gain = _sum([F.when(x > 0, x * F.log(x / (_sum(n) * F.col(f"e{i}")))).otherwise(0.0) for i, x in enumerate(n)])
    place = F.row_number().over(Window.partitionBy("spoken").orderBy(F.desc("gain"), "word"))
    compared = found.where(F.col("word") != START).groupBy("spoken", "word").agg(*per_domain).join(F.broadcast(sizes), "spoken").withColumn("gain", gain)
    telling = compared.where(F.col("gain") >= least_gain).withColumn("place", place).where(F.col("place") <= words)
    chosen = [START, *sorted(r[0] for r in telling.select("word").distinct().collect())]
    at = {w: i for i, w in enumerate(chosen)}
    examples = rows.select("domain", F.array_intersect("words", F.array(*[F.lit(w) for w in chosen])).alias("words")).collect()
    has = np.zeros((len(examples), len(chosen)))
    for i, r in enumerate(examples):
        has[i, [at[w] for w in r["words"]]] = 1.0
    of = np.array([names.index(r["domain"]) for r in examples])
    drawn = np.bincount(of, minlength=len(names))
    weight = np.array([labels[d] for d in names]) / np.maximum(drawn, 1)
    change = _regression(has, of, (weight * len(of) / (weight @ drawn))[of], penalty)
    return DomainModel(names, {w: [float(x) for x in change[i]] for w, i in at.items()})


def mixing_rates(df: DataFrame, model: DomainModel, targets: dict[str, float], key: str = "doc_id", text: str = "text",
                 steps: int = 60, tolerance: float = 1e-4) -> DataFrame:
    """``key``, n_tokens, p_<domain> for each domain, rate and kept for every row of ``df``.

    ``targets`` gives the wanted share of each domain in all tokens of ``df``; a domain that is not named gets
    none. If the domain with the largest target holds less than that, all targets shrink alike, so that the kept
    tokens still have the wanted shares. A rate lies between 0 and 1: of any other domain that holds less than its
    target, everything is kept. A row is kept with the chance of its rate, drawn from a hash of its key: repeated
    runs, and rows that repeat a key, decide alike. A model without domains keeps all rows. Null and empty texts have
    no tokens and take the rate of the domain they resemble.
    """
    if not model.domains:
        return _with_features(df.select(key, F.col(text).alias("text"))).select(key, "n_tokens", F.lit(1.0).alias("rate"), F.lit(True).alias("kept"))
    scored = staged(model.probabilities(df, key, text), "domains")
    p = [F.col(f"p{i}") for i in range(len(model.domains))]

    def expected(rate: Column) -> list[float]:
        return [x or 0.0 for x in scored.agg(*[F.sum(F.col("n_tokens") * x * rate) for x in p]).first()]

    has = expected(F.lit(1.0))
    shares = [targets.get(d, 0.0) for d in model.domains]
    largest, held = max(zip(shares, has))
    scale = min(sum(has), held / largest) if largest and held else sum(has)
    wanted = [share * scale for share in shares]
    # The sum of all gradients so far; rates are projected onto 0 to 1 anew from it in each step.
    moved, now = [0.0] * len(p), has
    for _ in range(steps):
        miss = [(a - b) / s if s else 0.0 for a, b, s in zip(now, wanted, has)]
        moved = [m + x for m, x in zip(moved, miss)]
        rate = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.lit(1.0) - _sum([x * m for x, m in zip(p, moved)])))
        before, now = now, expected(rate)
        if max(abs(a - b) for a, b in zip(now, before)) <= tolerance * sum(has):
            break
    drawn = F.pmod(F.xxhash64(F.col(key), F.lit("mix")), F.lit(1 << 30)) / (1 << 30)
    return scored.select(key, "n_tokens", *[x.alias(f"p_{d}") for x, d in zip(p, model.domains)], rate.alias("rate")).withColumn("kept", drawn < F.col("rate"))
