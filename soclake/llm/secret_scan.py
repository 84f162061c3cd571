"""Finding secrets in texts: known patterns, and strings that look random.

Two Markov models of characters, learned from labelled samples, tell how likely a string is among random keys and
among ordinary words and identifiers. Long strings are compared by the log-likelihood ratio of the two; those that
fit random keys much better are reported beside the matches of the known patterns. Only built-in DataFrame
functions run on the texts, and each match is a row of its own, so that a text may hold any number of them.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from soclake.llm.staging import staged

#: In the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
LONG_RUN = r"(?<![A-Za-z0-9+/_])[A-Za-z0-9+/_]{12,}"
LEAST_VALUE = 6

CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_"

#: Ordinary names from programs, addresses and paths, beside which the corpus's own words are learned.
IDENTIFIERS = """
authentication_token access_control_list application_name background_color configuration_file content_type created_at_timestamp
customer_address_id database_connection default_value_2 environment_variables get_user_by_id http_response_code image_width_1024
is_enabled_by_default last_modified_date max_retry_count message_queue_size number_of_items order_number_2024 page_index_v2
read_only_memory request_body_length server_name_or_ip session_timeout_ms start_date_time string_to_integer total_price_usd
update_user_profile version_1_2_3 addEventListener applicationContext backgroundColor BufferedInputStream ConcurrentHashMap
createElement DataFrameWriter defaultCharset documentFragment getElementById getResourceAsStream HttpServletRequest
IllegalArgumentException innerHTML isInstanceOf JavaScriptObject LinkedHashMap NullPointerException numberFormatter
onClickListener parseInteger querySelectorAll RuntimeException setAttribute StringBuilder toLowerCase toString UserProfileController
XMLHttpRequest utf8Encoder base64Decoder sha256Checksum /usr/local/share/applications /home/user/documents/report_2023
/etc/systemd/system /var/log/messages /api/v1/users/profile /images/2024/01/header_image application/json text/javascript
MAX_BUFFER_SIZE DEFAULT_TIMEOUT_SECONDS HTTP_STATUS_OK INTERNAL_SERVER_ERROR README LICENSE 20240131 1234567890 0000000000 1700000000
""".split()


def _matches(text: Column, pattern: str, kind: str, value_group: int = 0) -> Column:
    """The pattern's matches in order: how many characters lie before each since the last, its length and value."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = found if value_group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    pieces = F.slice(F.arrays_zip(found.alias("found"), value.alias("value"), gaps.alias("gap")), F.lit(1), F.size(found))
    rows = F.transform(pieces, lambda p, i: F.struct(F.lit(KINDS.index(kind)).alias("kind"), i.alias("i"), p["gap"].alias("gap"), F.length(p["found"]).alias("length"), p["value"].alias("value")))
    return F.when(text.rlike(pattern), rows).otherwise(F.array().cast("array<struct<kind:int,i:int,gap:int,length:int,value:string>>"))


def random_strings(spark: SparkSession, n: int = 2000) -> DataFrame:
    """(value, is_random): ``n`` made-up keys in each of six alphabets, the same in every run."""
    key = F.base64(F.unhex(F.sha2(F.col("id").cast("string"), 256)))
    key = F.substring(key, 1, 42)
    plain = F.translate(key, "+/", "xY")
    letters = F.translate(plain, "0123456789", "qWzXjKvPgB")
    kinds = key, plain, F.lower(plain), F.upper(plain), letters, F.lower(letters)
    return spark.range(n).select(F.explode(F.array(*kinds)).alias("value"), F.lit(True).alias("is_random"))


def ordinary_strings(runs: DataFrame, most: int = 20_000) -> DataFrame:
    """(value, is_random): ``IDENTIFIERS``, and up to ``most`` of the long words and numbers in ``runs`` (value), chosen by hash."""
    spark = runs.sparkSession
    known = spark.createDataFrame([(x,) for x in IDENTIFIERS for _ in range(10)], "value string")
    words = runs.where(F.col("value").rlike("^([A-Z]?[a-z]{1,40}|[A-Z]{1,40}|[0-9]{1,40})$")).select("value").distinct().orderBy(F.xxhash64("value"), "value").limit(most)
    return known.union(words).withColumn("is_random", F.lit(False))


def _pairs() -> Column:
    """Each two neighbouring characters of ``value``."""
    chars, n = F.split("value", ""), F.length("value") - 1
    return F.explode(F.arrays_zip(F.slice(chars, F.lit(1), n).alias("a"), F.slice(chars, F.lit(2), n).alias("b"))).alias("pair")


def pair_weights(samples: DataFrame, added: float = 0.5) -> DataFrame:
    """(a, b, weight): the log-likelihood ratio of each of ``CHARACTERS`` after each other, learned from ``samples``.

    ``added`` counts are given to every pair.
    """
    counts = samples.select("is_random", _pairs()).groupBy("is_random", "pair.a", "pair.b").agg(F.count("*").alias("n"))
    counted = {(r.is_random, r.a, r.b): r.n for r in counts.collect()}  # two for each pair of characters at most
    after = {(kind, a): sum(counted.get((kind, a, b), 0) for b in CHARACTERS) + added * len(CHARACTERS) for kind in (True, False) for a in CHARACTERS}

    def chance(kind: bool, a: str, b: str) -> float:
        return (counted.get((kind, a, b), 0) + added) / after[kind, a]

    return samples.sparkSession.createDataFrame([(a, b, log(chance(True, a, b) / chance(False, a, b))) for a in CHARACTERS for b in CHARACTERS], "a string, b string, weight double")


def likelihood_ratios(strings: DataFrame, keys: list[str], weights: DataFrame) -> DataFrame:
    """``keys`` and ratio, the summed weights of each string's pairs; ``strings`` has the unique ``keys`` and value."""
    pairs = strings.select(*keys, _pairs()).select(*keys, "pair.a", "pair.b")
    return pairs.join(F.broadcast(weights), ["a", "b"]).groupBy(*keys).agg(F.sum("weight").alias("ratio"))


def find_secrets(df: DataFrame, key: str = "doc_id", text: str = "text", least_ratio: float = 10.0, least_mean: float = 0.5) -> DataFrame:
    """``key``, n_assign, n_access, n_hex, base_sha256, spans and n_random for every row of ``df``.

    The known patterns are assignments of six or more characters to a password, secret, token or API key,
    access keys, and runs of 24 or more hexadecimal digits. Matches of one pattern don't overlap. ``random``
    spans are runs of 12 or more letters and digits that no known match touches, whose log-likelihood ratio is at
    least ``least_ratio``, and ``least_mean`` for each character. ``spans`` lists ``kind:start:end`` in characters,
    end exclusive, by start and then kind; ``base_sha256`` is the hash of such a list of the known matches. Null
    counts as empty; rows may repeat, and an empty table gives no rows.
    """
    content = F.coalesce(F.col("text_"), F.lit(""))
    patterns = _matches(content, ASSIGN, "assign", 1), _matches(content, ACCESS, "access"), _matches(content, HEX, "hex"), _matches(content, LONG_RUN, "random")
    read = df.select(F.col(key).alias("id"), F.col(text).alias("text_")).select(F.monotonically_increasing_id().alias("row"), "id", F.concat(*patterns).alias("found"))
    read = staged(read, "secret_matches")

    matches = read.select("row", F.inline("found"))
    weights = pair_weights(random_strings(df.sparkSession).union(ordinary_strings(matches.where("kind = 3"))))
    so_far = Window.partitionBy("row", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = matches.withColumn("end", F.sum(F.col("gap") + F.col("length").cast("long")).over(so_far)).withColumn("start", F.col("end") - F.col("length"))
    known = F.col("kind") < KINDS.index("random")
    runs = matches.where(~known).select("row", "i", "value", F.length("value").alias("size"))
    random = likelihood_ratios(runs, ["row", "i", "size"], weights).where((F.col("ratio") >= least_ratio) & (F.col("ratio") >= least_mean * F.col("size")))
    likely = placed.where(known & ((F.col("kind") > 0) | (F.length("value") >= LEAST_VALUE))).unionByName(placed.where(~known).join(random.select("row", "i"), ["row", "i"], "left_semi"))

    before = Window.partitionBy("row").rowsBetween(Window.unboundedPreceding, -1)  # frames that run on to the end take quadratic time
    reached = F.max(F.when(known, F.col("end"))).over(before.orderBy("start", "kind"))
    following = F.min(F.when(known, F.col("start"))).over(before.orderBy(F.desc("start"), F.desc("kind")))
    free = ~F.coalesce(reached > F.col("start"), F.lit(False)) & ~F.coalesce(following < F.col("end"), F.lit(False))
    spans = likely.select("row", "kind", "start", "end", (known | free).alias("kept")).where("kept")
    listed = spans.groupBy("row").agg(*[F.count(F.when(F.col("kind") == i, 1)).alias(f"n_{k}") for i, k in enumerate(KINDS)], F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("all"))
    listed = staged(listed, "secret_spans")

    every = F.coalesce("all", F.array().cast("array<struct<start:long,kind:int,end:long>>"))
    result = read.select("row", "id").join(listed, "row", "left").select(
        F.col("id").alias(key), *[F.coalesce(f"n_{k}", F.lit(0).cast("long")).alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(_listed(F.filter(every, lambda m: m["kind"] < 3)).cast("binary"), 256).alias("base_sha256"),
        _listed(every).alias("spans"), F.coalesce("n_random", F.lit(0).cast("long")).alias("n_random"))
    return result


def _listed(matches: Column) -> Column:
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(matches, lambda m: F.concat_ws(":", F.element_at(kinds, m["kind"] + 1), m["start"], m["end"])), ",")
