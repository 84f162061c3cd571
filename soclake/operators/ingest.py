"""Ingest: parse raw alert bodies, normalize, quarantine and deduplicate.

The inbox is read once; every body is parsed once with an explicit schema, and
the fields later operators need are plain columns of one projection.
Deduplication is built from a partial hash aggregate (min seq per alert id)
and joins on (alert_id, seq), so a single id redelivered a billion times is
reduced map-side instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soclake.functions import payload as P
from soclake.functions.risk import normalized_severity
from soclake.functions.text import is_blank, strip_ws


def parse_inbox(inbox: DataFrame, fields=P.SUPERSET_FIELDS) -> DataFrame:
    """Inbox rows with ``malformed`` and the requested payload fields as text.

    The body is parsed inside a one-element ``explode``: a generator output
    cannot be inlined, so filters on parsed fields (quarantine, dedup) are not
    rewritten into repeated ``from_json`` calls and each body is parsed once.
    """
    staged = inbox.select("*", F.explode(F.array(P.parse_payload(F.col("payload")))).alias("_p")).withColumn(
        "malformed", P.is_malformed(F.col("payload"), F.col("_p"))
    )
    return staged.select(
        *inbox.columns, "malformed",
        *[F.when(~F.col("malformed"), F.col("_p")[0][f]).alias(f) for f in fields],
    )


def alert_parse(inbox: DataFrame) -> DataFrame:
    p = parse_inbox(inbox.select("seq", "payload"), P.CORE_FIELDS)
    return p.select("seq", "malformed", *P.CORE_FIELDS)


def alert_normalize(parsed: DataFrame) -> DataFrame:
    """Severity upper-cased as given (white space kept), 'NONE' when null."""
    return parsed.select(
        "seq", "alert_id", "alert_type", normalized_severity(F.col("severity")).alias("severity"),
        "source_ip", "attacker_ip",
    )


def quarantine_reasons(malformed: Column, alert_id: Column, alert_type: Column, source_ip: Column) -> Column:
    """Reasons a row cannot be stored; empty when it may go on."""
    return F.when(malformed, F.array(F.lit("malformed"))).otherwise(
        F.array_compact(
            F.array(
                F.when(alert_id.isNull(), F.lit("missing alert_id")),
                F.when(alert_type.isNull(), F.lit("missing alert_type")),
                F.when(source_ip.isNull(), F.lit("missing source_ip")),
            )
        )
    )


def with_reasons(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn(
        "reasons",
        quarantine_reasons(F.col("malformed"), F.col("alert_id"), F.col("alert_type"), F.col("source_ip")),
    )


def alert_quarantine(parsed: DataFrame) -> DataFrame:
    """Rejected rows with their reasons (parsed must carry received_at, payload)."""
    return with_reasons(parsed).filter(F.size("reasons") > 0).select("seq", "received_at", "payload", "reasons")


def candidates(parsed: DataFrame) -> DataFrame:
    """Rows that pass quarantine and go on to deduplication."""
    return parsed.filter(
        ~F.col("malformed") & F.col("alert_id").isNotNull() & F.col("alert_type").isNotNull()
        & F.col("source_ip").isNotNull()
    )


def first_per_id(cands: DataFrame, stored_alerts: DataFrame) -> DataFrame:
    """One row per candidate alert id: first seq, row count, and whether it is stored.

    The aggregate is partial (map-side), so hot ids shrink before the shuffle;
    the stored ids are reduced to distinct keys on the same hash partitioning.
    """
    firsts = cands.groupBy("alert_id").agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("copies"))
    stored = stored_alerts.select("alert_id").distinct().withColumn("stored", F.lit(True))
    return firsts.join(stored, "alert_id", "left").select(
        "alert_id", "first_seq", "copies", F.coalesce("stored", F.lit(False)).alias("stored")
    )


def kept_rows(cands: DataFrame, firsts: DataFrame) -> DataFrame:
    """Candidate rows kept by deduplication: the first copy of an id not yet stored.

    The semi join is on (alert_id, seq), whose hash spreads a hot id evenly.
    """
    keys = firsts.filter(~F.col("stored")).select("alert_id", F.col("first_seq").alias("seq"))
    return cands.join(keys, ["alert_id", "seq"], "left_semi")


def alert_dedup(cands: DataFrame, stored_alerts: DataFrame) -> DataFrame:
    """Outcome per candidate row: kept, duplicate or already_stored."""
    firsts = first_per_id(cands, stored_alerts)
    joined = cands.select("seq", "alert_id").join(firsts, "alert_id", "inner")
    outcome = (
        F.when(F.col("stored"), F.lit("already_stored"))
        .when(F.col("seq") == F.col("first_seq"), F.lit("kept"))
        .otherwise(F.lit("duplicate"))
    )
    return joined.select("seq", "alert_id", outcome.alias("outcome"))


def ingest_alerts(inbox: DataFrame) -> DataFrame:
    """Typed superset columns for every inbox row; malformed bodies keep their text."""
    p = parse_inbox(inbox.select("seq", "received_at", "payload"))
    cols = []
    for f in P.SUPERSET_FIELDS:
        if f == "failed_attempts":
            cols.append(P.int_text(F.col(f)).alias(f))
        else:
            cols.append(F.col(f))
        if f == "timestamp":
            cols.append(P.iso_timestamp(F.col("timestamp")).alias("event_ts"))
    return p.select("seq", "received_at", "malformed", *cols, F.col("payload").alias("raw"))


def dialect_unify(inbox: DataFrame) -> DataFrame:
    """Bring second-dialect alerts (event_type, src_ip, target_user) to the main shape."""
    fields = ("alert_id", "alert_type", "severity", "source_ip", "attacker_ip", "user_account",
              "event_type", "src_ip", "target_user")
    p = parse_inbox(inbox.select("seq", "payload"), fields).filter(~F.col("malformed"))
    second = (
        (P.has_key(F.col("payload"), F.lit(False), "event_type") | P.has_key(F.col("payload"), F.lit(False), "src_ip"))
        & ~P.has_key(F.col("payload"), F.lit(False), "alert_type")
    )
    return p.select(
        "seq",
        F.when(second, F.lit("second")).otherwise(F.lit("main")).alias("dialect"),
        "alert_id",
        F.coalesce("alert_type", "event_type").alias("alert_type"),
        "severity",
        F.coalesce("source_ip", "src_ip").alias("source_ip"),
        "attacker_ip",
        F.coalesce("user_account", "target_user").alias("user_account"),
    )


CONTRACT_RULES = (
    "malformed", "missing_alert_id", "missing_timestamp", "missing_alert_type", "missing_severity",
    "missing_source_ip", "missing_status", "bad_timestamp", "bad_severity", "duplicate_id",
)


def contract_check(inbox: DataFrame) -> DataFrame:
    """Violations of the alert contract, one row per rule (all rules always present).

    Per-row flags are summed in one partial aggregate; duplicate ids come from a
    second partial aggregate per id, so no row-level join is needed.
    """
    ing = ingest_alerts(inbox)
    ok = ~F.col("malformed")
    flags = {"malformed": F.col("malformed")}
    for f in ("alert_id", "timestamp", "alert_type", "severity", "source_ip", "status"):
        flags[f"missing_{f}"] = ok & is_blank(F.col(f))
    flags["bad_timestamp"] = ok & ~is_blank(F.col("timestamp")) & F.col("event_ts").isNull()
    sev = F.lower(F.upper(strip_ws(F.col("severity"))))
    flags["bad_severity"] = ok & ~is_blank(F.col("severity")) & ~sev.isin("low", "medium", "high", "critical")
    row_counts = ing.agg(*[F.count_if(c).alias(k) for k, c in flags.items()])
    dup = (
        ing.filter(ok & F.col("alert_id").isNotNull())
        .groupBy("alert_id").agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("duplicate_id"))
    )
    wide = row_counts.crossJoin(dup)
    stack = ", ".join(f"'{r}', cast(`{r}` as bigint)" for r in CONTRACT_RULES)
    return wide.selectExpr(f"stack({len(CONTRACT_RULES)}, {stack}) as (rule, violations)")


def ioc_extract(inbox: DataFrame) -> DataFrame:
    """One row per distinct (kind, value) indicator found in each alert body."""
    ing = ingest_alerts(inbox).filter(~F.col("malformed"))
    url = strip_ws(F.col("malicious_url"))
    domain = F.lower(F.regexp_extract(F.col("malicious_url"), r"://([^/?#:]*)", 1))

    def item(kind: str, value: Column) -> Column:
        return F.when(~is_blank(value), F.struct(F.lit(kind).alias("kind"), value.alias("value")))

    items = F.array_compact(
        F.array(
            *[item("ip", strip_ws(F.col(c))) for c in ("attacker_ip", "source_ip", "destination_ip", "src_ip")],
            item("url", url),
            item("domain", domain),
            item("email", F.lower(strip_ws(F.col("sender_email")))),
            item("host", strip_ws(F.col("hostname"))),
            item("hash", F.lower(strip_ws(F.col("file_hash")))),
        )
    )
    return ing.select(
        "seq", "alert_id", F.explode(F.array_distinct(items)).alias("ioc"), "failed_attempts"
    ).select("seq", "alert_id", "ioc.kind", "ioc.value", "failed_attempts")
